"""Write streams to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablepulse.sources.scratch import materialized
from tablepulse.sources.store import StoredTable

# The full set of query IDs exceeds the heap. RocksDB keeps it on disk and uploads only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame and the function that writes its micro-batches to a stored table.

    Spark replays the in-flight batch after a restart. ``store`` must therefore commit the batch ID
    as the ``batch`` note atomically with the data, so that committed batches can be skipped. The
    checkpoint is kept in the table's folder because neither is valid without the other.
    ``present`` adds any values that must be computed at read time.
    """

    rows: DataFrame
    table: StoredTable
    store: Callable[[DataFrame, int], object]
    output_mode: str = "append"
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def merging(
        cls,
        stream: DataFrame,
        table: StoredTable,
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
        output_mode: str = "append",
    ) -> Feed:
        """Build a feed that overwrites the table with ``merge(existing rows or None, batch)``."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            table.overwrite(merge(table.read_if_present(), batch), batch=batch_id)

        return cls(stream, table, write_batch, output_mode)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the stream with a trigger interval like ``"5 minutes"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.outputMode(self.output_mode).trigger(**trigger)
        writer = writer.option(
            "checkpointLocation", (self.table.location / "checkpoint").path
        )
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return writer.foreachBatch(self._take_batch).start()

    def catch_up(self) -> DataFrame:
        """Process all input available since the last checkpoint and return the result."""
        self.start().awaitTermination()
        if not self.table.exists():
            self.store(self.rows.sparkSession.createDataFrame([], self.rows.schema), -1)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot and apply ``present``."""
        return self.present(self.table.read())

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so streaming state is updated once however often a merge reads it,
        # and so the merge runs in the caller's session, where adaptive query execution is enabled.
        with materialized(batch, self.rows.sparkSession) as df:
            if not _is_batch_committed(self.table, batch_id):
                self.store(df, batch_id)


def append_idempotent(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    """Append a batch to the table unless a previous attempt already committed it."""
    if not _is_batch_committed(table, batch_id):
        table.append(df, batch=batch_id)


def deduplicate_query_stream(queries: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``query_id``, regardless of how late duplicates arrive."""
    return _deduplicate_arrow_batches(queries).dropDuplicates(["query_id"])


def _deduplicate_arrow_batches(queries: DataFrame) -> DataFrame:
    """Deduplicate by ``query_id`` within each Arrow batch.

    Streaming ``dropDuplicates`` does no map-side aggregation before its shuffle, so a burst of
    duplicates of one query would otherwise all be sent to a single task.
    """

    def deduplicate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = batch.column("query_id")
            yield batch.take(pc.index_in(pc.unique(query_ids), query_ids))

    return queries.mapInArrow(deduplicate, queries.schema)


def _is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    return table.exists() and table.notes()["batch"] >= batch_id


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB for streams started in the block, without overriding existing config."""
    defaults = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
