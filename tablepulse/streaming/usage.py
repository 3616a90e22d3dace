"""Streaming feeds for user access counts and table usage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from tablepulse.functions.general import sum_columns
from tablepulse.functions.measures import has_state, idle_days, usage_status
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, is_tracked
from tablepulse.functions.times import day_of
from tablepulse.models import user_access
from tablepulse.models.log import QueryLog, in_query_id_range
from tablepulse.operators.spreading import spread
from tablepulse.settings import NoiseRules
from tablepulse.sources.files import Location
from tablepulse.sources.layers import SummedTable
from tablepulse.streaming.ledger import Ledger
from tablepulse.streaming.sink import Feed, deduplicate_query_stream


def user_access_feed(
    queries: DataFrame,
    read_query_tables: Callable[[], DataFrame],
    folder: Location,
    noise: NoiseRules,
) -> Feed:
    """Build a feed of access counts per table, login and client from a query stream.

    Table accesses are re-read as a static source for each batch and must arrive before their query.
    """
    columns = ["query_id", "create_time", "query_state", "usr", "source"]
    finished = deduplicate_query_stream(
        queries.where(has_state("FINISHED")).select(*columns)
    )
    table = user_access.open_table(folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # query_id is unique after deduplication, so it partitions the batch evenly.
        repartitioned = spread(batch, ["query_id"], batch.count())
        log = QueryLog(
            repartitioned, read_query_tables().where(in_query_id_range(batch)), noise
        )
        table.append(user_access.aggregate_access(log.activity()), batch=batch_id)

    return Feed(finished, table, write_batch)


def table_usage_feed(
    queries: DataFrame,
    query_tables: DataFrame,
    folder: Location,
    noise: NoiseRules,
    as_of_date: date | None = None,
) -> Feed:
    """Build a feed of each table's query count, last read, last write and freshness.

    Joins the query and access streams, buffering whichever side arrives first in a ledger.
    Freshness is computed at read time relative to ``as_of_date`` (default: the current UTC date),
    so tables become stale even when no new rows arrive.
    """
    finished = queries.where(has_state("FINISHED")).select("query_id", "create_time")
    accesses = query_tables.where(is_tracked(noise)).select(
        "query_id", *TABLE_KEY_COLUMNS, "is_output"
    )
    ts_columns = ["last_accessed_ts", "last_read_ts", "last_write_ts"]
    aggregates = {"total_query_count": "sum"} | dict.fromkeys(ts_columns, "max")
    table = SummedTable(
        folder, key=TABLE_KEY_COLUMNS, combine=aggregates, clock="last_accessed_ts"
    )
    ledger = Ledger.at(folder / "ledger")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        matched_accesses = _match_queries_to_accesses(
            ledger.earlier_rows(batch, batch_id), batch
        )
        usage_delta = matched_accesses.groupBy(*TABLE_KEY_COLUMNS).agg(
            *sum_columns("total_query_count"),
            *(F.max(name).alias(name) for name in ts_columns),
        )
        ledger.record(batch, batch_id)
        table.append(usage_delta, batch=batch_id)

    def add_usage_status(df: DataFrame) -> DataFrame:
        days_idle = idle_days(
            day_of("last_accessed_ts"), as_of_date or datetime.now(UTC).date()
        )
        return df.withColumn("usage_status", usage_status(days_idle))

    events = finished.unionByName(accesses, allowMissingColumns=True)
    return Feed(events, table, write_batch, present=add_usage_status)


def _match_queries_to_accesses(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Join queries to their accesses, returning one row per matched query and table.

    ``total_query_count`` is 1 for new matches and 0 for pairs counted in a previous batch. Input
    rows with a null ``table_name`` are the query side of the join.
    """
    events = history.withColumn("known", lit(True))
    events = events.unionByName(batch.withColumn("known", lit(False)))
    is_access = col("table_name").isNotNull()
    create_time = col("create_time")
    queries = (
        events.where(~is_access)
        .groupBy("query_id", "create_time")
        .agg(bool_or("known").alias("query_known"))
    )
    already_counted = col("query_known") & bool_or("known")
    accesses = events.where(is_access).drop("create_time").join(queries, "query_id")
    return (
        spread(
            accesses, ["query_id", *TABLE_KEY_COLUMNS], events.where(is_access).count()
        )
        .groupBy(*queries.columns, *TABLE_KEY_COLUMNS)
        .agg(
            (~already_counted).cast("bigint").alias("total_query_count"),
            create_time.alias("last_accessed_ts"),
            when(bool_or(~col("is_output")), create_time).alias("last_read_ts"),
            when(bool_or("is_output"), create_time).alias("last_write_ts"),
        )
        .drop(*queries.columns)
    )
