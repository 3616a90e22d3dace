"""Ranks and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies the window group limit before the shuffle, so each task sends at most
    ``limit`` rows of a skewed group. Limits above the threshold for that optimization fall back to
    :func:`with_rank`.
    """
    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        return with_rank(df, keys, order_by, rank_col).where(col(rank_col) <= limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)
    return top_rows.withColumn(rank_col, col(rank_col).cast("bigint"))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def top_overall(
    df: DataFrame, order_by: Order, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the global top ``limit`` rows, ranked from 1; only these move to one partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number.cast("bigint"))
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys, all rows form one group."""
    return with_running_totals(df, keys, order_by, {rank_col: lit(1)})


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total, including the current row, for each name in ``amounts``.

    The rows are range-partitioned evenly. Each partition is summed independently, then offset by
    the group's totals from preceding partitions, which are aggregated to one row each. ``order_by``
    must define a total ordering, and the amounts must not be null.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = struct(*(F.sum(name).over(offset_window).alias(name) for name in amounts))
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*range_keys, offset.alias("_shift"))
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) + coalesce(col("_shift")[name], lit(0))
        for name, amount in amounts.items()
    }
    return (
        lookup_join(partitioned, offsets, range_keys, "inner")
        .withColumns(totals)
        .drop("_range", "_shift")
    )
