"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablepulse.sources.files import Location


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table that supports a single writer and concurrent readers.

    Plain Parquet supports neither merges nor overwrites during reads. Each write therefore goes
    to a new folder and is committed by a small manifest, written last, that lists the folders in
    the new version. If a run fails before the commit, the previous version remains current.

    Each version also stores commit metadata in ``notes``, such as the writer's input offset. Notes
    are committed atomically with the data, so a restarted job can avoid double counting.

    Data is never deleted; :meth:`superseded_folders` lists what a retention job can remove.
    """

    location: Location
    partition_by: str | None = None

    def exists(self) -> bool:
        return self._latest().number > 0

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the latest version."""
        return self._latest().notes

    def read(self, since: date | None = None) -> DataFrame:
        """Read a snapshot isolated from later writes, pruning any partitions before ``since``."""
        version = self._latest()
        folders = [
            name
            for name in version.folders
            if not since or _is_on_or_after(name, since)
        ]
        return self._read(version, folders)

    def read_if_present(self) -> DataFrame | None:
        """Read the table, or return ``None`` if it has never been written."""
        return self.read() if self.exists() else None

    def overwrite(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Overwrite the table with ``rows``."""
        return self._publish(self._latest(), rows, self._write(rows), notes)

    def append(self, rows: DataFrame, **notes: Any) -> StoredTable:
        """Append rows without rewriting existing data."""
        base = self._latest()
        return self._publish(base, rows, base.folders + self._write(rows), notes)

    def replace_partitions(
        self, rows: DataFrame, since: date | None = None, **notes: Any
    ) -> StoredTable:
        """Overwrite the partitions present in ``rows`` and all partitions on or after ``since``."""
        if not self.partition_by:
            raise ValueError(f"{self.location.path} is not partitioned")
        base = self._latest()
        new_folders = self._write(rows)
        replaced = {_partition_value(name) for name in new_folders}
        retained_folders = [
            name
            for name in base.folders
            if _partition_value(name) not in replaced
            and not (since and _is_on_or_after(name, since))
        ]
        return self._publish(base, rows, retained_folders + new_folders, notes)

    def compact(self) -> StoredTable:
        """Compact small appends into a single folder. Call only while no job is writing."""
        return self.overwrite(self.read(), **self.notes())

    def superseded_folders(self) -> list[str]:
        """List data folders not in the current version. Call only while no job is writing."""
        data_dir = self.location / "data"
        referenced = {name.split("/")[0] for name in self._latest().folders}
        return [
            (data_dir / name).path
            for name in data_dir.children()
            if name not in referenced
        ]

    def folders(self) -> list[str]:
        """List the current version's folders under ``data``, oldest first."""
        return self._latest().folders

    def rows_sql(self, build_relation: Callable[[Sequence[str]], str]) -> str:
        """Build SQL for the current snapshot; ``build_relation`` maps folders to a SQL relation."""
        return f"SELECT * FROM {build_relation(self.folders())}"

    def _latest(self) -> _Version:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        versions_dir = self.location / "versions"
        number = 0
        step = 1
        while step:
            if (versions_dir / _file_name(number + step)).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return _Version()
        return _Version(**json.loads((versions_dir / _file_name(number)).read_text()))

    def _read(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"nothing is stored at {self.location.path}")
        spark = self.location.spark
        data_dir = self.location / "data"
        schema = StructType.fromJson(version.schema).toNullable()
        if not folders:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option("basePath", data_dir.path)
        return reader.parquet(*((data_dir / name).path for name in folders)).to(schema)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = f"write=w{uuid4().hex}"
        target = self.location / "data" / folder
        if not self.partition_by:
            rows.write.parquet(target.path)
            return [folder]
        # Rebalance to write one file per small partition and split skewed ones across tasks.
        rebalanced = rows.hint("rebalance", self.partition_by)
        rebalanced.write.partitionBy(self.partition_by).parquet(target.path)
        prefix = f"{self.partition_by}="
        return [
            f"{folder}/{name}" for name in target.children() if name.startswith(prefix)
        ]

    def _publish(
        self, base: _Version, rows: DataFrame, folders: list[str], notes: dict[str, Any]
    ) -> StoredTable:
        version = _Version(base.number + 1, rows.schema.jsonValue(), folders, notes)
        versions_dir = self.location / "versions"
        versions_dir.publish_text(
            _file_name(version.number), json.dumps(asdict(version))
        )
        return self


def _file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[-1]


def _is_on_or_after(folder: str, since: date) -> bool:
    return _partition_value(folder) >= since.isoformat()
