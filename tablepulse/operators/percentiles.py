"""Exact percentiles for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    lit,
    log,
    signum,
    when,
)

from tablepulse.operators.joins import lookup_join

# At this growth factor, fewer than 200 buckets cover all positive 64-bit integers.
_BUCKET_GROWTH = 1.25


def log_bucket(value: Column, growth: float) -> Column:
    """Map an integer to an order-preserving log-scale bucket spanning a factor of ``growth``."""
    magnitude = floor(log(F.abs(value.cast("double"))) / math.log(growth)) + 1
    return when(value == 0, 0).otherwise(signum(value) * magnitude).cast("int")


def nearest_rank(count: Column, percentile: Column | int) -> Column:
    """Return the 1-based rank of a percentile among ``count`` values, using integer arithmetic."""
    return call_function("div", count * percentile + 99, lit(100))


def exact_percentiles(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per name in ``percentiles``.

    ``value_counts`` has one row per group and value, with its ``frequency``; it is read twice. Null
    values are ignored, and groups with only nulls are omitted.

    The built-in exact percentile keeps all values of a group in one task's memory. Here a coarse
    histogram locates the bucket that holds each percentile, and only that bucket is sorted.
    """
    bucketed = value_counts.where(col(value_col).isNotNull()).select(
        *keys,
        value_col,
        "frequency",
        log_bucket(col(value_col), _BUCKET_GROWTH).alias("_bucket"),
    )
    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "_bucket").agg(
        F.sum("frequency").alias("_size")
    )
    target_buckets = (
        histogram.withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_bucket"))
                - col("_size"),
                "_count": F.sum("_size").over(group_window),
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_place", nearest_rank(col("_count"), col("_percent")) - col("_below")
        )
        .where(col("_place").between(1, col("_size")))
        .select(*keys, "_bucket", "_percent", "_place")
    )
    running_count = F.sum("frequency").over(
        Window.partitionBy(*keys, "_percent").orderBy(value_col)
    )
    return (
        lookup_join(bucketed, target_buckets, [*keys, "_bucket"], "inner")
        .withColumn("_reached", running_count)
        .where(col("_reached") >= col("_place"))
        .groupBy(*keys)
        .agg(
            *(
                F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
