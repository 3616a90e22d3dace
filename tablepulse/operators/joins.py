"""Skew-tolerant joins. None forces a broadcast: Spark decides from runtime statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    xxhash64,
)

from tablepulse.operators.spreading import task_count
from tablepulse.session import shuffle_partitions
from tablepulse.sources.scratch import materialize

PAIRS_PER_TILE = 250_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df`` on ``keys`` using null-safe equality.

    Use this whenever ``df`` may have a hot key. Spark splits a skewed join only if both sides come
    directly from a shuffle, which an aggregate on the same keys does not. A null-safe condition
    hashes differently, so that side gets its own shuffle and the hot key can be split.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join_ignore_case(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ignoring case, keeping ``df``'s casing. ``lookup`` keys must be unique and lowercase."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [lower(key) == col(alias) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def tile_count(pair_count: Column) -> Column:
    """Return the :func:`tiled_join` ``tiles`` column for a key with ``pair_count`` output rows."""
    return greatest(ceil(pair_count / PAIRS_PER_TILE), lit(1)).alias("tiles")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, count: int = 0
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to split them across tasks.

    Spark detects skew by input size, so it misses keys with few input rows but a high fan-out. Both
    sides need a ``tiles`` column with the number of salt values, constant within a key. Left rows
    are salted by a hash of ``spread_by``, and right rows are replicated for each salt value. If the
    input row ``count`` requires it, the join uses more than the session's shuffle partitions.
    """
    num_partitions = max(shuffle_partitions(left.sparkSession), task_count(count))
    num_salts = least("tiles", lit(4 * num_partitions))
    salted = left.withColumn("_tile", pmod(xxhash64(spread_by), num_salts)).drop(
        "tiles"
    )
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0), num_salts - 1))
    ).drop("tiles")
    return (
        salted.repartition(num_partitions, key, "_tile")
        .join(replicated, [key, "_tile"])
        .drop("_tile")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Count rows per key, then run :func:`tiled_join`. Both sides should be cheap to read twice."""
    counts = (
        left.groupBy(key)
        .count()
        .toDF(key, "left")
        .join(right.groupBy(key).count(), key)
    )
    salt_counts = counts.select(
        key, tile_count(col("left").cast("double") * col("count"))
    )
    hot_keys = materialize(salt_counts.where("tiles > 1"))
    sides = (
        side.join(hot_keys, key, "left").fillna(1, ["tiles"]) for side in (left, right)
    )
    return tiled_join(*sides, key, spread_by)
