"""Repartitioning and key salting to keep tasks small in joins and high-cardinality aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from tablepulse.functions.general import total
from tablepulse.sources.scratch import materialize_with_count

ROWS_PER_TASK = 250_000
# A tile (a hot key's rows with one salt value) is a fraction of a task, because several tiles may
# hash to the same partition.
_TILES_PER_TASK = 10
# A hash bucket of non-skewed keys is a fraction of a tile, so only a hot key makes a bucket hot.
_BUCKETS_PER_TASK = 100
# This many counters use a few MB per task, and few non-skewed keys get salted along with a hot key.
_FEWEST_BUCKETS = 2**16


def task_count(rows: int) -> int:
    """Return the number of tasks needed for a row count, at ``ROWS_PER_TASK`` rows each."""
    return math.ceil(rows / ROWS_PER_TASK)


def spread(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition up to ``count`` rows by ``keys``, scaling the number of partitions to match.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partitions. Names
    compress so well that a task can get millions of rows, and each subsequent aggregation in the
    same stage holds another copy of them. Input that fits in a single task is returned unchanged.
    """
    num_tasks = task_count(count)
    if num_tasks <= 1:
        return rows
    return rows.repartition(
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    count: int,
    spread_by: Sequence[str],
    counted: KeyCounts | None = None,
) -> DataFrame:
    """Inner join up to ``count`` rows to ``other``, which has few rows per key, salting hot keys.

    To save a scan, pass ``counted`` with the key counts of ``rows`` or of a table containing them.
    """
    if task_count(count) <= 1:
        return rows.join(other, list(keys))
    return SaltedRows.of(rows, keys, count, spread_by, counted).join(other)


def salted_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    count: int,
    *aggs: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Aggregate up to ``count`` rows by ``keys``, salting hot keys to keep tasks small.

    A hot key's partial aggregates are merged in a second stage, so ``aggs`` must also be valid on
    their own output, such as a sum or maximum aliased to its input column's name.
    """
    if task_count(count) > 1:
        salted = SaltedRows.of(rows, keys, count, spread_by)
        rows = salted.rows
        if salted.counted.hot is not None:
            rows = spread(rows.groupBy(*keys, "_tile").agg(*aggs), keys, count)
    return rows.groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class KeyCounts:
    """Row count and key skew statistics, collected in a single pass.

    Rows are counted per hash bucket, because counting per key would make each task hold about as
    many entries as it reads rows.

    Attributes:
        hot: Each hot ``_bucket`` with its salt count, ``_tiles``, or ``None`` if there is no skew.
    """

    keys: Sequence[str]
    count: int
    buckets: int
    hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], expected: int) -> KeyCounts:
        """Count rows in enough hash buckets for ``expected`` rows, retrying with more if needed."""
        num_buckets = max(task_count(expected) * _BUCKETS_PER_TASK, _FEWEST_BUCKETS)
        bucket_sizes = rows.groupBy(_bucket(keys, num_buckets)).count()
        observation = Observation()
        num_salts = ceil(col("count") * _TILES_PER_TASK / ROWS_PER_TASK).alias("_tiles")
        salt_counts = bucket_sizes.observe(
            observation, total("count").alias("count")
        ).select("_bucket", num_salts)
        hot_buckets, hot_bucket_count = materialize_with_count(
            salt_counts.where("_tiles > 1")
        )
        count = observation.get["count"]
        # Once the average bucket exceeds half a tile, non-skewed keys start being flagged as hot.
        if 2 * task_count(count) * _TILES_PER_TASK > num_buckets:
            return cls.of(rows, keys, count)
        return cls(keys, count, num_buckets, hot_buckets if hot_bucket_count else None)

    def with_tiles(self, rows: DataFrame) -> DataFrame:
        """Add ``_tiles``, the salt count for each row's key. Requires at least one hot key."""
        bucketed = rows.select("*", _bucket(self.keys, self.buckets))
        return (
            bucketed.join(self.hot, "_bucket", "left")
            .fillna(1, ["_tiles"])
            .drop("_bucket")
        )


@dataclass(frozen=True)
class SaltedRows:
    """Rows repartitioned by key with :func:`spread`, with hot keys salted across several tasks.

    Spark does not split hot keys when the partition count is explicit, so the rows are read twice:
    once to detect skew and once to repartition.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    counted: KeyCounts

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        count: int,
        spread_by: Sequence[str],
        counted: KeyCounts | None = None,
    ) -> SaltedRows:
        """Repartition up to ``count`` rows, salting hot buckets by a hash of ``spread_by``."""
        counted = counted or KeyCounts.of(rows, keys, count)
        if counted.hot is None:
            return cls(spread(rows, keys, count), keys, count, counted)
        salt = pmod(xxhash64(*spread_by), col("_tiles"))
        salted = counted.with_tiles(rows).withColumn("_tile", salt).drop("_tiles")
        return cls(spread(salted, [*keys, "_tile"], count), keys, count, counted)

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join to ``other``, which has few rows per key, replicating them for each salt."""
        keys = list(self.keys)
        if self.counted.hot is not None:
            salts = explode(sequence(lit(0), col("_tiles") - 1))
            other = self.counted.with_tiles(other).withColumn("_tile", salts)
            keys.append("_tile")
        other = spread(other.drop("_tiles"), keys, self.count)
        # Without the sort-merge hint, Spark would still broadcast a side whose files are small.
        return self.rows.join(other.hint("merge"), keys).drop("_tile")


def _bucket(keys: Sequence[str], num_buckets: int) -> Column:
    # Cast to string so keys hash the same even when the two sides use different integer widths.
    string_keys = (col(key).cast("string") for key in keys)
    return pmod(xxhash64(*string_keys), lit(num_buckets)).alias("_bucket")
