"""Tests for the query performance model using handcrafted input rows."""

from datetime import date
from random import Random

import pytest

from tablepulse import Settings
from tablepulse.models import jobs
from tablepulse.plans.daily import model_table, run_models
from tablepulse.plans.workspace import Workspace
from tablepulse.sources.inputs import Sources
from tests.support import employee, collect_sorted, query, write_inputs


@pytest.fixture
def split_day(spark, tmp_path):
    """Write queries on both sides of the last run's 72-hour lookback cutoff (June 28, 06:00)."""
    queries = [
        query(1, "2025-06-28 05:00"),
        query(2, "2025-06-28 07:00"),
        query(3, "2025-06-10"),
        query(4, "2025-06-10", logged="2025-06-30"),
    ]
    return write_inputs(tmp_path, completed_queries=queries)


def test_merge_by_key_rebuilds_boundary_day_from_partial_data(spark, split_day):
    model_df = jobs.query_performance_incremental(spark, split_day)
    assert collect_sorted(model_df, "date", "query_count") == [
        (date(2025, 6, 10), 1),
        (date(2025, 6, 28), 1),
    ]


def test_full_day_overwrite_keeps_boundary_day_complete(spark, split_day):
    model_df = jobs.performance_day_replace(spark, split_day)
    assert collect_sorted(model_df, "date", "query_count") == [
        (date(2025, 6, 10), 1),
        (date(2025, 6, 28), 2),
    ]


@pytest.mark.parametrize("whole_days", [False, True])
def test_incremental_run_rewrites_only_recent_partitions(
    spark, split_day, folder, whole_days
):
    settings = Settings(replace_whole_days=whole_days)
    table = model_table(folder, "query_performance")
    files_per_run = []
    for run_settings in settings.schedule(every_days=1, runs=2):
        run_models(
            Sources(spark, split_day), folder, run_settings, ["query_performance"]
        )
        files_per_run.append(set(table.read().inputFiles()))
    (unchanged_file,) = files_per_run[0] & files_per_run[1]
    assert "date=2025-06-10" in unchanged_file


def test_cancelled_queries_count_as_neither_successful_nor_failed(spark, tmp_path):
    states = ["FINISHED", "FAILED", "CANCELED"]
    queries = [
        query(n, query_state=state, queued_time_ms=1000 + n)
        for n, state in enumerate(states)
    ]
    data_dir = write_inputs(tmp_path, completed_queries=[*queries, query(9, usr=None)])
    (row,) = Workspace(spark, data_dir).query_performance().collect()
    assert (row.query_count, row.successful_count, row.failed_count) == (3, 1, 1)
    assert (row.queries_queued_over_1s, row.sum_wall_ms, row.p50_wall_ms) == (
        2,
        0,
        None,
    )
    assert row.resource_group_id == "(unassigned)"


def test_approximate_percentiles_are_within_tolerance_for_high_volume_login(
    spark, tmp_path
):
    wall_times = Random(1).sample(range(1, 60_001), 60_000)
    for batch in range(3):
        queries = [
            query(wall_ms, wall_time_ms=wall_ms) for wall_ms in wall_times[batch::3]
        ]
        data_dir = write_inputs(tmp_path, completed_queries=queries)
    (row,) = Workspace(spark, data_dir).query_performance().collect()
    estimates = [row.p50_wall_ms, row.p95_wall_ms, row.p99_wall_ms]
    assert estimates == pytest.approx([30_000, 57_000, 59_400], abs=60)


def test_legacy_logins_resolve_to_employees_only_when_enabled(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(1, usr="alee@legacy.example")],
        employee_list=[
            employee(1, "Ann", "Lee", primary_work_email="alee@corp.example")
        ],
    )
    for enabled, expected_name in ((False, None), (True, "Ann Lee")):
        settings = Settings(bridge_performance_logins=enabled)
        model_df = Workspace(spark, data_dir, settings).query_performance()
        assert collect_sorted(model_df, "employee_name") == [(expected_name,)]
