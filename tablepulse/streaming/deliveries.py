"""Streaming ingestion of query listener events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tablepulse.functions.general import total
from tablepulse.functions.times import day_of
from tablepulse.ingest import listener
from tablepulse.sources.files import Location
from tablepulse.sources.layers import LayeredTable
from tablepulse.sources.store import StoredTable
from tablepulse.streaming.ledger import Ledger
from tablepulse.streaming.sink import Feed, append_idempotent

_COUNT_KEY_COLUMNS = ["event_date", "query_state"]


def listener_feed(events: DataFrame, folder: Location) -> Feed:
    """Build a feed that ingests listener events and counts them by date and query state.

    New queries, their table accesses and invalid events are appended to ``queries``, ``accesses``
    and ``quarantine``. A ledger tracks every date and state seen for each query. The feed's target
    table, ``counts``, is written last, so a batch is replayed until every table has committed it.
    """
    counts = StoredTable(folder / "counts")
    ledger = Ledger.at(folder / "ledger")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(listener.is_valid())
        invalid = batch.where(~listener.is_valid())
        query_keys = valid.select("query_id", *_count_key())
        seen_keys = ledger.earlier_rows(query_keys, batch_id)
        new_keys = query_keys.subtract(seen_keys)
        output = listener.split(
            valid.join(seen_keys, "query_id", "left_anti").unionByName(invalid)
        )

        for name, df in output.tables().items():
            append_idempotent(
                LayeredTable(folder / name, key=df.columns[:1]), df, batch_id
            )
        ledger.record(new_keys, batch_id)
        totals = _add_counts(counts.read_if_present(), batch, new_keys)
        counts.overwrite(totals, batch=batch_id)

    return Feed(listener.parse(events), counts, write_batch)


def _count_key() -> list[Column]:
    """Return the event date and query state columns, both null for invalid events."""
    exprs = (day_of(), col("query_state"))
    is_valid = listener.is_valid()
    return [
        when(is_valid, expr).alias(name)
        for expr, name in zip(exprs, _COUNT_KEY_COLUMNS)
    ]


def _add_counts(
    existing: DataFrame | None, batch: DataFrame, new_keys: DataFrame
) -> DataFrame:
    deliveries = batch.select(*_count_key(), lit(1).alias("delivery_count"))
    queries = new_keys.select(*_COUNT_KEY_COLUMNS, lit(1).alias("query_count"))
    counts = deliveries.unionByName(queries, allowMissingColumns=True)
    if existing is not None:
        counts = counts.unionByName(existing)
    sums = (total(name).alias(name) for name in ("delivery_count", "query_count"))
    return counts.groupBy(*_COUNT_KEY_COLUMNS).agg(*sums)
