"""Intersections and intersection sizes for given pairs of sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from tablepulse.operators.joins import lookup_join, many_to_many_join
from tablepulse.sources.scratch import materialize


def common_elements(
    pairs: DataFrame, members: DataFrame, set_col: str, element_col: str
) -> DataFrame:
    """Return one row per element in the intersection of each pair of sets, with both set sizes.

    ``pairs`` must hold distinct ``first``/``second`` pairs. ``members`` has one row per ``set_col``
    and ``element_col``; the two matching rows are returned as the structs ``one`` and ``other``.
    Sets are never collected into a single row: the smaller set's elements are looked up in the
    larger, so a huge set is not expanded for each small set it is paired with.
    """
    set_sizes = members.groupBy(set_col).count()
    for side in ("first", "second"):
        pairs = lookup_join(
            pairs, set_sizes.toDF(side, f"{side}_size"), [side], "inner"
        )
    first, second = col("first"), col("second")
    first_is_smaller = col("first_size") <= col("second_size")
    pairs = materialize(pairs).withColumns(
        {
            "smaller": when(first_is_smaller, first).otherwise(second),
            "larger": when(first_is_smaller, second).otherwise(first),
        }
    )
    members = members.select(set_col, element_col, struct("*"))
    candidates = many_to_many_join(
        pairs, members.toDF("smaller", element_col, "one"), "smaller", "larger"
    )
    return candidates.join(
        members.toDF("larger", element_col, "other"), ["larger", element_col]
    )


def count_common_elements(
    pairs: DataFrame, members: DataFrame, set_col: str, element_col: str
) -> DataFrame:
    """Count :func:`common_elements` per overlapping pair as ``shared``, keeping both set sizes."""
    intersections = common_elements(pairs, members, set_col, element_col)
    grouped = intersections.groupBy("first", "second", "first_size", "second_size")
    return grouped.agg(count("*").alias("shared"))
