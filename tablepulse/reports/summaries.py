"""Mergeable sketches and histograms that roll up to any coarser grain without rescanning the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lower,
    size,
    struct,
    when,
    xxhash64,
)

from tablepulse.functions.labels import resource_group
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import day_of, month_of
from tablepulse.models.log import QueryLog, deduplicate_queries
from tablepulse.operators.percentiles import log_bucket, nearest_rank

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14
# At this growth factor, fewer than 3,000 buckets cover every possible wall time.
_BUCKET_GROWTH = 1.015


def build_user_sketches(log: QueryLog) -> DataFrame:
    """Build a HyperLogLog sketch of distinct users per table and month."""
    # Hashing first keeps login strings out of the join and counts empty logins, which sketches skip.
    user_hash = xxhash64(lower("usr")).alias("user_hash")
    return (
        log.where(col("usr").isNotNull())
        .accesses(user_hash)
        .groupBy(*TABLE_KEY_COLUMNS, month_of())
        .agg(hll_sketch_agg("user_hash", _SKETCH_BITS).alias("users"))
    )


def estimate_users_per_level(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per table, schema and catalog from :func:`build_user_sketches`."""
    level = (
        when(col("schema_name").isNull(), "catalog")
        .when(col("table_name").isNull(), "schema")
        .otherwise("table")
    )
    return (
        sketches.groupingSets(
            [TABLE_KEY_COLUMNS, TABLE_KEY_COLUMNS[:2], TABLE_KEY_COLUMNS[:1]],
            *TABLE_KEY_COLUMNS,
        )
        .agg(
            size(collect_set("month_start")).cast("bigint").alias("month_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .select(level.alias("level"), *TABLE_KEY_COLUMNS, "month_count", "approx_users")
    )


def build_latency_histograms(queries: DataFrame) -> DataFrame:
    """Build a wall time histogram per resource group and day, with 1.5% log-scale buckets."""
    group_keys = ["resource_group_id", "date"]
    valid_queries = queries.where(col("wall_time_ms") >= 0)
    return (
        deduplicate_queries(
            valid_queries, resource_group(), day_of().alias("date"), "wall_time_ms"
        )
        .groupBy(
            *group_keys, log_bucket(col("wall_time_ms"), _BUCKET_GROWTH).alias("bucket")
        )
        .agg(count("*").alias("queries"), F.max("wall_time_ms").alias("longest_ms"))
        .groupBy(*group_keys)
        .agg(collect_list(struct("bucket", "queries", "longest_ms")).alias("histogram"))
    )


def estimate_monthly_latencies(
    histograms: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate monthly percentiles from :func:`build_latency_histograms`.

    Estimates exceed the exact values by at most 1.5%.
    """
    group_keys = ["resource_group_id", "month_start"]
    month_window = Window.partitionBy(*group_keys)
    query_count = F.sum("queries")
    buckets = (
        histograms.select("resource_group_id", month_of("date"), inline("histogram"))
        .groupBy(*group_keys, "bucket")
        .agg(query_count.alias("queries"), F.max("longest_ms").alias("longest_ms"))
        .withColumns(
            {
                "reached": query_count.over(month_window.orderBy("bucket")),
                "count": query_count.over(month_window),
            }
        )
    )
    bucket_max_ms = col("longest_ms")
    cumulative_count = col("reached")
    estimates = {
        percentile: F.min(
            when(
                cumulative_count >= nearest_rank(col("count"), percentile),
                bucket_max_ms,
            )
        )
        for percentile in percentiles
    }
    return buckets.groupBy(*group_keys).agg(
        query_count.alias("query_count"),
        F.max(bucket_max_ms).alias("max_wall_ms"),
        *(
            estimate.alias(f"p{percentile}_wall_ms")
            for percentile, estimate in estimates.items()
        ),
    )
