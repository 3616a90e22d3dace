"""Stored tables whose update cost scales with the new rows rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablepulse.operators.merge import conform_to_schema
from tablepulse.sources.store import StoredTable


@dataclass(frozen=True, kw_only=True)
class LayeredTable(StoredTable):
    """A table that uses size-tiered compaction to keep its folder count logarithmic.

    Each append adds a layer. Once a layer is no larger than all newer layers combined, they are
    compacted into one, so a row is rewritten only when the surrounding data has doubled in size.

    Attributes:
        key: Sort columns for compacted layers, which let readers skip files.
    """

    key: Sequence[str]

    def append(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Append a layer, then compact the newest layers if needed."""
        self._add_layer(rows, notes)
        version = self._latest()
        sizes = [(self.location / "data" / name).size() for name in version.folders]
        for i, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[i + 1 :]):
                retained, to_compact = version.folders[:i], version.folders[i:]
                merged = self._merged(
                    [self._read(version, [name]) for name in to_compact]
                )
                return self._publish(
                    version, rows, retained + self._write(merged), version.notes
                )
        return self

    def _add_layer(self, rows: DataFrame, notes: dict[str, Any]) -> None:
        super().append(rows, **notes)

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, layers).orderBy(*self.key)


@dataclass(frozen=True, kw_only=True)
class SummedTable(LayeredTable):
    """A merge-on-read aggregate table with one row per ``key``.

    Rows are appended without reading existing data. Reads re-aggregate only the keys present in
    delta layers; all other base rows pass through unchanged. Columns missing from the latest write
    are dropped, and columns missing from older layers are null.

    Attributes:
        combine: Maps each metric column to its aggregate function. Other columns take their value
            from the latest row for the key.
        clock: Timestamp column whose maximum is stored in the notes for :meth:`high_mark`.
    """

    combine: Mapping[str, str]
    clock: str

    def high_mark(self) -> datetime | None:
        """Return the high watermark: the maximum value of the ``clock`` column."""
        if "high_mark" not in (notes := self.notes()):
            return (
                self.read().agg(F.max(self.clock)).first()[0] if self.exists() else None
            )
        return notes["high_mark"] and datetime.fromisoformat(notes["high_mark"])

    def read(self, since: None = None) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        version = self._latest()
        if len(version.folders) < 2:
            return self._read(version, version.folders)
        layers = [self._read(version, [name]) for name in version.folders]
        return _query_layers(self._current_rows_sql, layers)

    def rows_sql(self, build_relation: Callable[[Sequence[str]], str]) -> str:
        """Build SQL for the current snapshot; ``build_relation`` maps folders to a SQL relation."""
        version = self._latest()
        layers = [build_relation([name]) for name in version.folders]
        return self._current_rows_sql(layers, self._read(version, []).columns)

    def overwrite(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Overwrite the table with ``rows``, which must have unique keys."""
        folders, watermark_note = self._write_marking(rows, None)
        return self._publish(self._latest(), rows, folders, notes | watermark_note)

    def _add_layer(self, rows: DataFrame, notes: dict[str, Any]) -> None:
        base = self._latest()
        folders, watermark_note = self._write_marking(rows, self.high_mark())
        self._publish(base, rows, base.folders + folders, notes | watermark_note)

    def _write_marking(
        self, rows: DataFrame, watermark: datetime | None
    ) -> tuple[list[str], dict]:
        observation = Observation()
        folders = self._write(
            rows.observe(observation, F.max(self.clock).cast("string").alias("mark"))
        )
        candidates = filter(
            None, [observation.get["mark"], watermark and str(watermark)]
        )
        return folders, {
            "high_mark": max(candidates, key=datetime.fromisoformat, default=None)
        }

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        return _query_layers(self._combined_sql, layers)

    def _current_rows_sql(self, layers: Sequence[str], columns: Sequence[str]) -> str:
        base, *deltas = layers
        if not deltas:
            return f"SELECT * FROM {base}"
        keys = " UNION ALL ".join(
            f"SELECT {', '.join(self.key)} FROM {layer}" for layer in deltas
        )
        join_condition = " AND ".join(
            f"base.{name} <=> later.{name}" for name in self.key
        )
        unmatched, matched = (
            f"(SELECT * FROM {base} base {join_type} JOIN ({keys}) later ON {join_condition})"
            for join_type in ("ANTI", "SEMI")
        )
        return (
            f"{unmatched} UNION ALL {self._combined_sql([matched, *deltas], columns)}"
        )

    def _combined_sql(self, layers: Sequence[str], columns: Sequence[str]) -> str:
        def select_expr(name: str) -> str:
            if name in self.combine:
                return f"{self.combine[name]}({name}) AS {name}"
            return name if name in self.key else f"max_by({name}, _layer) AS {name}"

        selects = (
            f"SELECT *, {i} AS _layer FROM {layer}" for i, layer in enumerate(layers)
        )
        return (
            f"SELECT {', '.join(map(select_expr, columns))} FROM ({' UNION ALL '.join(selects)})"
            f" GROUP BY {', '.join(self.key)}"
        )


def _query_layers(
    build_sql: Callable[..., str], layers: Sequence[DataFrame]
) -> DataFrame:
    """Run a query over layers. Using SQL lets a catalog view serve the same rows to other tools."""
    relations = {f"layer{i}": layer for i, layer in enumerate(layers)}
    statement = build_sql([f"{{{name}}}" for name in relations], layers[0].columns)
    return conform_to_schema(
        layers[0].sparkSession.sql(statement, **relations), layers[0].schema
    )
