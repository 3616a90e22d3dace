"""Table-backed state that tracks rows from a feed's previous micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablepulse.models.log import in_query_id_range
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.files import Location
from tablepulse.sources.layers import LayeredTable
from tablepulse.streaming.sink import append_idempotent


@dataclass(frozen=True)
class Ledger:
    """An append-only table of rows with a ``query_id``, each tagged with its batch ID.

    Used when a feed must retain multiple rows per query indefinitely. Joining columnar files is
    much cheaper per row than using a state store, and a skewed query can be split across tasks.
    """

    table: LayeredTable

    @classmethod
    def at(cls, folder: Location) -> Ledger:
        """Open the ledger in ``folder``. Batches are auto-compacted and sorted by ``query_id``."""
        return cls(LayeredTable(folder, key=["query_id"]))

    def earlier_rows(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows recorded before ``batch_id`` for the queries in ``df``.

        A replayed batch does not see rows written by its own previous attempt.
        """
        if not self.table.exists():
            return df.limit(0)
        history = self.table.read().where(
            (col("batch") < batch_id) & in_query_id_range(df)
        )
        query_ids = df.select("query_id").distinct()
        return lookup_join(history, query_ids, ["query_id"], "left_semi").drop("batch")

    def record(self, df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            self.table, df.withColumn("batch", lit(batch_id).cast("bigint")), batch_id
        )
