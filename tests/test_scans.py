"""Tests for how many times a run scans its inputs. All people and queries are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import greatest, lit

from tablepulse import Settings
from tablepulse.models.log import QueryLog, backfill_window
from tablepulse.operators import spreading
from tablepulse.plans.daily import MODELS, describe_models, model_table, run_models
from tablepulse.sources.inputs import Sources
from tests.support import access, employee, listed, collect_sorted, query, write_inputs

TODAY = Settings()
YESTERDAY = TODAY.earlier(days=1)


@pytest.fixture
def inputs_read(spark, monkeypatch):
    """Return a list that records the input directory names of each count, collect or write."""
    scanned_dirs = []
    dataframe_cls = type(spark.range(0))

    def spy_on_action(cls, action, get_df):
        original_action = getattr(cls, action)

        def wrapper(self, *args):
            scanned_dirs.extend(
                {Path(file).parent.stem for file in get_df(self).inputFiles()}
            )
            return original_action(self, *args)

        monkeypatch.setattr(cls, action, wrapper)

    spy_on_action(dataframe_cls, "count", lambda df: df)
    spy_on_action(dataframe_cls, "collect", lambda df: df)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return scanned_dirs


@pytest.fixture
def odd_log(spark, tmp_path):
    """Return sources with old, duplicate, null-ID, null-login and late-arriving queries."""
    queries = [
        query(7, "2025-06-01", total_bytes=1),
        *[query(3, total_bytes=10)] * 2,
        query(None, total_bytes=100),
        query(9, usr=None, source=None, total_bytes=1000),
        query(5, logged="2025-07-02", total_bytes=10_000),
    ]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=queries,
        query_tables=[access(query_id, "a") for query_id in (7, 3, None, 9, 5)],
        existing_tables=[listed("a")],
        employee_list=[employee(1, "Ann", "Lee")],
    )
    return Sources(spark, data_dir)


def test_incremental_run_scans_queries_once_and_keeps_edge_case_rows(
    odd_log, folder, inputs_read
):
    run_models(odd_log, folder, YESTERDAY)
    inputs_read.clear()
    run_models(odd_log, folder, TODAY)

    usage_df, access_df, performance_df = (
        model_table(folder, model).read() for model in MODELS
    )
    assert collect_sorted(usage_df, "total_query_count", "last_accessed") == [
        (1, YESTERDAY.run_date)
    ]
    counts = collect_sorted(access_df, "employee_name", "query_count", "read_count")
    assert counts == [(None, 1, 1), ("Ann Lee", 2, 3)]
    daily_totals = collect_sorted(
        performance_df, "query_count", "successful_count", "sum_bytes_scanned"
    )
    assert daily_totals == [(1, 1, 1), (1, 3, 120)]
    assert inputs_read.count("completed_queries") == 1


def test_incremental_run_without_new_queries_preserves_existing_rows(odd_log, folder):
    for days_back in (11, 10):
        run_models(odd_log, folder, TODAY.earlier(days_back))
    model_stats = collect_sorted(
        describe_models(folder), "run_mode", "row_count", "query_total"
    )
    assert model_stats == [("incremental", 1, 1)] * 3


def test_large_log_needs_no_extra_scan_for_row_count(
    odd_log, folder, inputs_read, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    run_models(odd_log, folder, TODAY, ["user_access"])

    access_df = model_table(folder, "user_access").read()
    counts = collect_sorted(access_df, "employee_name", "query_count", "read_count")
    assert counts == [(None, 1, 1), ("Ann Lee", 2, 3)]
    # Besides the model write, one scan finds the query ID range and another detects hot keys.
    assert inputs_read.count("completed_queries") == 2
    assert inputs_read.count("query_tables") == 2


@pytest.mark.parametrize("rows_per_task", [2, 1000])
def test_time_window_counts_include_duplicate_and_null_ids(
    odd_log, monkeypatch, rows_per_task
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", rows_per_task)
    log = QueryLog.of(odd_log, TODAY.noise).during(backfill_window(TODAY).holds())
    assert (log.query_count, log.access_count) == (5, 4)


@pytest.mark.parametrize("table", ["completed_queries", "query_tables"])
@pytest.mark.parametrize("nothing", ["false", "query_id % 100 = 99"])
def test_time_window_of_empty_log_has_no_activity(odd_log, monkeypatch, table, nothing):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    log = QueryLog.of(
        odd_log.using(**{table: odd_log[table].where(nothing)}), TODAY.noise
    )
    assert log.during(backfill_window(TODAY).holds()).activity().isEmpty()


def test_underestimated_row_count_does_not_produce_false_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(spreading, "_FEWEST_BUCKETS", 1)
    df = spark.range(50_000).select(greatest("id", lit(10_000)).alias("key"))
    key_counts = spreading.KeyCounts.of(df, ["key"], expected=1000)
    assert (key_counts.count, key_counts.hot.count()) == (50_000, 1)
