"""Tests that physical plans use the pushdown, pruning and skew handling needed at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_seconds,
    when,
    xxhash64,
)

from tablepulse.learning import jobs as learning
from tablepulse.models.log import QueryLog, recent_window, with_query_totals
from tablepulse.operators.joins import lookup_join
from tablepulse.plans.workspace import Workspace
from tablepulse.reports import jobs
from tablepulse.sources import scratch
from tests.support import configured

# Lower the thresholds so AQE treats a partition of a few thousand rows as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_accesses(spark):
    """Return skewed table accesses, a third of which belong to query 0."""
    row_id = col("id")
    return spark.range(90_000, numPartitions=8).select(
        when(row_id % 3 == 0, 0).otherwise(row_id).alias("query_id"),
        lit("lakehouse").alias("catalog_name"),
        lit("core").alias("schema_name"),
        (row_id % 50).cast("string").alias("table_name"),
        lit(False).alias("is_output"),
        pmod(xxhash64(row_id), lit(10**9)).alias("physical_bytes"),
        row_id.alias("physical_rows"),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(Workspace(spark, small_dir).table_usage())
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert "EqualTo(query_state,FINISHED)" in pushed_filters
    assert "GreaterThanOrEqual(create_time,2025-01-02T06:00)" in pushed_filters
    assert "Not(In(catalog_name" in pushed_filters
    assert "EqualTo(listed_on,2025-07-01)" in pushed_filters
    assert "query_text" not in plan and "description" not in plan


def test_incremental_run_pushes_query_id_range_into_access_scan(
    spark, small_dir, plan_of
):
    workspace = Workspace(spark, small_dir)
    recent_log = workspace.log.during(recent_window(workspace.settings, days=7).holds())
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(query_id", plan_of(recent_log.activity())
    )


def test_unused_lookup_joins_are_eliminated(spark, small_dir, plan_of):
    plan = plan_of(jobs.top_by_query_count(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "dbt_models" not in plan and "existing_tables" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(jobs.usage_by_team(spark, small_dir))
    assert re.search(r"row_number\(\), 20, Partial", plan)
    assert "role_grants" not in plan


def test_query_access_join_splits_skewed_partition(spark, hot_accesses, plan_of):
    # The query log is skewed too: a third of its rows are duplicates of query 0.
    queries_df = hot_accesses.select(
        "query_id",
        timestamp_seconds("query_id").cast("timestamp_ntz").alias("create_time"),
        lit("FINISHED").alias("query_state"),
    )
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = QueryLog(queries_df, hot_accesses).touches()
        totals_df = joined_df.agg(
            F.sum("query_count"), F.sum("read_count"), F.max("bytes_scanned")
        )
        assert totals_df.collect()[0][:2] == (60_000 + 50, 60_000 + 30_000**2)
    assert "skew=true" in plan_of(totals_df)


def test_with_query_totals_splits_skewed_partition(spark, hot_accesses, plan_of):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        with_width_df = with_query_totals(hot_accesses, width=count("*"))
        totals_df = with_width_df.agg(F.max("width"), F.max("physical_bytes"))
        assert totals_df.collect()[0][0] == 30_000
    plan = plan_of(totals_df)
    assert "skew=true" in plan and "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.expensive_query_patterns,
        learning.query_runtime_model,
        learning.query_failure_model,
    ],
)
def test_query_text_is_scanned_but_never_shuffled(
    spark, small_dir, plan_of, monkeypatch, job
):
    plans = []
    original_write = scratch._write_and_read

    def record_plan_and_write(df, folder):
        plans.append(plan_of(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_write_and_read", record_plan_and_write)
    result_df = job(spark, small_dir)
    plan_nodes = "".join([*plans, plan_of(result_df)]).split("\n\n")
    operators_with_text = {
        node.split()[1] for node in plan_nodes if "query_text" in node
    }
    assert "Scan" in operators_with_text
    assert not operators_with_text & {"Exchange", "BroadcastExchange"}


def test_lookup_join_with_aggregate_splits_skewed_partition(
    spark, hot_accesses, plan_of
):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(
            hot_accesses, hot_accesses.groupBy("query_id").count(), ["query_id"]
        )
        totals_df = joined_df.agg(F.max("count"), F.max("physical_bytes"))
        assert totals_df.collect()[0][0] == 30_000
    assert "skew=true" in plan_of(totals_df)
