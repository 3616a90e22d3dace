"""Tests that intermediate tables are cleaned up only once they are no longer needed."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

from tablepulse.operators import graph
from tablepulse.sources.scratch import materialize, materialize_and_clean_up
from tests.support import collect_sorted


def test_nested_cleanup_keeps_only_input_and_result(spark, scratch_tables):
    def double_ids(df):
        return materialize(df).selectExpr("id * 2 AS id")

    input_df = materialize(spark.range(3))
    result_df = materialize_and_clean_up(
        lambda: double_ids(materialize_and_clean_up(double_ids, input_df))
    )
    assert collect_sorted(result_df, "id") == [(0,), (4,), (8,)]
    assert input_df.count() == 3
    assert len(scratch_tables()) == 2


def test_cleanup_preserves_tables_from_other_threads(spark):
    other_thread_dfs = []

    def build():
        with ThreadPoolExecutor(1) as pool:
            other_thread_dfs.append(pool.submit(materialize, spark.range(5)).result())
        return spark.range(1)

    materialize_and_clean_up(build)
    assert other_thread_dfs[0].count() == 5


@pytest.mark.parametrize(
    "components", [graph.connected_components, graph.strong_components]
)
def test_component_algorithms_keep_only_labels_table(spark, scratch_tables, components):
    cycle_df = spark.createDataFrame(
        pairwise([*range(20), 0]), "src bigint, dst bigint"
    )
    labels = dict(components(cycle_df).collect())
    assert len(labels) == 20 and len(set(labels.values())) == 1
    assert len(scratch_tables()) == 1
