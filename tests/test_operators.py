"""Tests for the generic operators against naive implementations on skewed data."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tablepulse.operators.joins import lookup_join, tiled_join
from tablepulse.operators.merge import upsert
from tablepulse.operators.percentiles import exact_percentiles
from tablepulse.operators.ranking import top_per_group, with_running_totals
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    configured,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def spread_out(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame: half the rows share one group and a quarter have a null group."""
    row_id = col("id")
    group = when(row_id % 2 == 0, -1).when(row_id % 4 == 1, row_id % 37)
    return spark.range(4000).select(
        "id", group.alias("group"), (row_id * 7 % 5).alias("amount")
    )


@pytest.mark.parametrize("keys", [[], ["group"]])
def test_running_totals_match_window_functions(uneven, keys):
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected_df = uneven.select(
        "*", row_number().over(window), F.sum("amount").over(window)
    )
    actual_df = with_running_totals(
        uneven, keys, order_by, {"rank": lit(1), "sum": col("amount")}
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_matches_row_number_for_small_and_large_limits(uneven, limit):
    rank = row_number().over(Window.partitionBy("group").orderBy("amount", "id"))
    expected_df = uneven.withColumn("rank", rank).where(col("rank") <= limit)
    actual_df = top_per_group(uneven, ["group"], ["amount", "id"], limit)
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = Random(3)
    groups = {
        "spread": [int(rng.lognormvariate(8, 3)) for _ in range(3000)],
        "close": [10**15 + rng.randrange(500) for _ in range(700)],
        "extreme": [-(2**63), -5, -1, 0, 0, 1, 2**63 - 1, None],
        "single": [7],
        None: list(range(20)),
        "no values": [None],
    }
    rows = [
        (k, v, n) for k, values in groups.items() for v, n in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(
        rows, "key string, value bigint, frequency bigint"
    )
    percentiles = {f"p{percent}": percent for percent in (1, 35, 50, 95, 100)}
    expected = [
        (
            key,
            *(
                sorted_values[math.ceil(len(sorted_values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
        if (sorted_values := sorted(value for value in values if value is not None))
    ]
    assert_same_rows(
        exact_percentiles(counts_df, ["key"], "value", percentiles).collect(), expected
    )


def test_tiled_join_emits_each_pair_once_across_multiple_partitions(spark):
    def make_input_df(value_col):
        rows = [(1, 6, n) for n in range(60)] + [(2, 1, 0)]
        return spark.createDataFrame(rows, ["key", "tiles", value_col])

    joined_df = tiled_join(make_input_df("a"), make_input_df("b"), "key", spread_by="a")
    rows = joined_df.select("key", "a", "b", spark_partition_id()).collect()
    expected = [(1, a, b) for a in range(60) for b in range(60)] + [(2, 0, 0)]
    assert_same_rows([row[:3] for row in rows], expected)
    partitions_by_key = defaultdict(set)
    for key, _, _, partition_id in rows:
        partitions_by_key[key].add(partition_id)
    assert len(partitions_by_key[1]) > 2


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (2, "old"), (None, "old")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [(2, "new"), (3, "new"), (None, "new")], target_df.schema
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert collect_sorted(merged_df, "key", "value") == [
        (None, "new"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_lookup_join_preserves_rows_and_matches_null_keys(uneven):
    actual_df = lookup_join(uneven, uneven.groupBy("group").count(), ["group"])
    expected_df = uneven.withColumn(
        "count", count("*").over(Window.partitionBy("group"))
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
