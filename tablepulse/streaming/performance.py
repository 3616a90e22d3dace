"""Streaming feeds for daily query performance metrics and queue alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from tablepulse.functions.labels import resource_group
from tablepulse.functions.measures import LONG_WAIT_MS
from tablepulse.models import query_performance
from tablepulse.operators.merge import upsert
from tablepulse.sources.files import Location
from tablepulse.sources.store import StoredTable
from tablepulse.streaming.sink import Feed, deduplicate_query_stream

_METRIC_COLUMNS = [
    "successful_count",
    "failed_count",
    "sum_wall_ms",
    "sum_cpu_ms",
    "sum_bytes_scanned",
    "queries_queued_over_1s",
    "queries_queued_over_10s",
    "max_wall_ms",
    "p50_wall_ms",
    "p95_wall_ms",
    "p99_wall_ms",
]


def performance_feed(queries: DataFrame, folder: Location) -> Feed:
    """Build a feed of the main performance metrics per day, login, client and resource group.

    Percentile sketches are kept in streaming state, so a late-arriving query updates its group
    without rescanning the day. Each batch overwrites only the affected date partitions.
    """
    key = query_performance.KEY
    metrics = query_performance.metric_aggregates()
    columns = [
        "query_state",
        "wall_time_ms",
        "cpu_time_ms",
        "queued_time_ms",
        "total_bytes",
    ]
    user_queries = queries.where(col("usr").isNotNull())
    daily_metrics = (
        deduplicate_query_stream(
            user_queries.select(
                "query_id", *query_performance.key_expressions(), *columns
            )
        )
        .groupBy(*key)
        .agg(
            count("*").alias("query_count"),
            *(metrics[name].alias(name) for name in _METRIC_COLUMNS),
        )
    )
    table = StoredTable(folder, partition_by="date")

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        existing = table.read_if_present()
        if existing is not None:
            affected_dates = [
                day for (day,) in updates.select("date").distinct().collect()
            ]
            existing = existing.where(col("date").isin(affected_dates))
        table.replace_partitions(upsert(existing, updates, key), batch=batch_id)

    return Feed(daily_metrics, table, write_batch, output_mode="update")


def queue_alert_feed(
    queries: DataFrame, folder: Location, min_long_waits: int = 3, min_percent: int = 20
) -> Feed:
    """Build a feed of resource group queue alerts over one-hour windows sliding every 15 minutes.

    An alert fires when at least ``min_long_waits`` queries, and at least ``min_percent`` percent of
    all queries, had long queue times. It is retracted if later rows push the share below that.
    """
    queue_times = queries.select(
        "query_id", resource_group(), "create_time", "queued_time_ms"
    )
    window_metrics = (
        deduplicate_query_stream(queue_times)
        .withColumn(
            "span_start", window("create_time", "1 hour", "15 minutes")["start"]
        )
        .groupBy("resource_group_id", "span_start")
        .agg(
            count("*").alias("query_count"),
            count_if(col("queued_time_ms") > LONG_WAIT_MS).alias(
                "queries_queued_over_10s"
            ),
            F.max("queued_time_ms").alias("max_queued_ms"),
        )
    )
    long_waits = col("queries_queued_over_10s")
    should_alert = (long_waits >= min_long_waits) & (
        long_waits * 100 >= col("query_count") * min_percent
    )

    def merge_alerts(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
        return upsert(existing, updates, ["resource_group_id", "span_start"]).where(
            should_alert
        )

    return Feed.merging(
        window_metrics, StoredTable(folder), merge_alerts, output_mode="update"
    )
