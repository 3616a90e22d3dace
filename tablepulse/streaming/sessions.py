"""Streaming sessionization of queries by login.

Spark's built-in session windows finalize a session at the watermark and sort all of a login's
queries in one task. Here, late-arriving queries can still extend a session or merge two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tablepulse.functions.general import total
from tablepulse.functions.labels import normalized_login
from tablepulse.functions.measures import has_state
from tablepulse.functions.times import floor_to_multiple, month_of, to_micros
from tablepulse.sources.files import Location
from tablepulse.sources.store import StoredTable
from tablepulse.streaming.sink import Feed, deduplicate_query_stream


def session_feed(
    queries: DataFrame, folder: Location, gap: timedelta = timedelta(minutes=30)
) -> Feed:
    """Build a feed of sessions with inactivity timeout ``gap``, partitioned by ``end_month``.

    A batch overwrites only the months whose sessions end late enough to merge with its queries.
    """
    single_query_sessions = queries.where(col("usr").isNotNull()).select(
        "query_id",
        normalized_login(),
        col("create_time").alias("session_start"),
        col("create_time").alias("session_end"),
        lit(1).alias("query_count"),
        has_state("FAILED").cast("int").alias("failed_count"),
        col("cpu_time_ms").alias("sum_cpu_ms"),
    )
    time_bucket = floor_to_multiple(
        to_micros("session_start"), gap // timedelta(microseconds=1)
    )
    table = StoredTable(folder, partition_by="end_month")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Queries in the same gap-sized bucket share a session, so pre-aggregate them map-side.
        # This reduces even the most active login to one row per bucket.
        partial_sessions = _aggregate_sessions(batch, time_bucket)
        (min_start,) = batch.agg(F.min("session_start")).first()
        since = min_start and (min_start - gap).date().replace(day=1)
        if since and table.exists():
            partial_sessions = partial_sessions.unionByName(
                table.read(since).drop("end_month")
            )
        sessions = _merge_sessions(partial_sessions, gap).withColumn(
            "end_month", month_of("session_end")
        )
        table.replace_partitions(sessions, since, batch=batch_id)

    return Feed(deduplicate_query_stream(single_query_sessions), table, write_batch)


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_email").orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sessions.withColumn(
        "opens", col("session_start") - prev_max_end > gap
    ).withColumn("session", count_if("opens").over(user_window))
    return _aggregate_sessions(numbered, col("session"))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("user_email", group_key.alias("group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(
                total(name).alias(name)
                for name in ("query_count", "failed_count", "sum_cpu_ms")
            ),
        )
        .drop("group")
    )
