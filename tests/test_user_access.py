"""Tests for the user access model using handwritten input rows."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tablepulse import Settings
from tablepulse.models import jobs, running_totals, user_access
from tablepulse.models.columns import USER_ACCESS
from tablepulse.plans.daily import model_table, run_models
from tablepulse.plans.workspace import Workspace
from tablepulse.sources.inputs import Sources
from tests.support import access, employee, collect_sorted, query, write_inputs

TODAY = Settings()


@pytest.fixture
def late_log(spark, tmp_path):
    """A log with a high watermark of noon on June 16 and queries logged later, one table each."""
    queries = {
        "sets_mark": query(1, "2025-06-16 12:00"),
        "after_mark": query(2, "2025-06-16 12:00:00.000001", logged="2025-06-20"),
        "at_mark": query(3, "2025-06-16 12:00", logged="2025-06-20"),
        "within_3_days": query(4, "2025-06-13 12:00:01", logged="2025-06-20"),
        "at_3_days": query(5, "2025-06-13 12:00", logged="2025-06-20"),
    }
    accesses = [access(row["query_id"], table) for table, row in queries.items()]
    return write_inputs(
        tmp_path, completed_queries=list(queries.values()), query_tables=accesses
    )


@pytest.fixture
def two_weeks(spark, tmp_path):
    """Inputs with two tables accessed on June 1, one of which is accessed again on June 30."""
    return write_inputs(
        tmp_path,
        completed_queries=[query(1, "2025-06-01"), query(2, "2025-06-30")],
        query_tables=[access(1, "quiet"), access(1, "busy"), access(2, "busy")],
        employee_list=[
            employee(5, "Ann", "Lee", cost_center="Risk", job_title="Analyst")
        ],
    )


def test_incremental_run_skips_late_queries_at_or_before_watermark(spark, late_log):
    model = jobs.user_access_incremental(spark, late_log)
    assert collect_sorted(model, "table_name", "query_count") == [
        ("after_mark", 1),
        ("sets_mark", 1),
    ]


def test_queries_within_allowed_lateness_are_counted_once(spark, late_log):
    model = jobs.user_access_late_merge(spark, late_log)
    names = ["after_mark", "at_mark", "sets_mark", "within_3_days"]
    assert collect_sorted(model, "table_name", "query_count") == [
        (name, 1) for name in names
    ]


def test_changing_allowed_lateness_between_runs_does_not_double_count(
    spark, late_log, folder
):
    log = Workspace(spark, late_log).log
    table = user_access.open_table(folder)
    for days_back, lateness in ((14, 3), (7, 3), (6, 0), (6, 0), (5, 30), (0, 3)):
        settings = TODAY.earlier(days_back)
        model = running_totals.merge_late_access(
            log, table, settings, timedelta(days=lateness)
        )
    assert collect_sorted(model, "query_count") == [(1,)] * 5


def test_null_logins_merge_into_one_row_across_runs(spark, tmp_path):
    days = ["2025-06-10", "2025-06-20", "2025-06-30"]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(n, day, usr=None, source=None) for n, day in enumerate(days)
        ],
        query_tables=[access(n, "a") for n in range(3)],
    )
    model = jobs.user_access_incremental(spark, data_dir)
    rows = collect_sorted(
        model, "user_email", "source", "query_count", "user_type", "employee_name"
    )
    assert rows == [(None, "<unknown>", 3, "human", None)]


def test_hr_changes_apply_only_to_active_rows_until_refresh(
    spark, tmp_path, two_weeks, folder
):
    run_models(Sources(spark, two_weeks), folder, TODAY.earlier(7), ["user_access"])
    write_inputs(
        tmp_path, employee_list=[employee(1, "Ann", "Lee", cost_center="Growth")]
    )
    run_models(Sources(spark, two_weeks), folder, TODAY, ["user_access"])
    model = model_table(folder, "user_access")
    cost_centers = collect_sorted(model.read(), "table_name", "cost_center")
    assert cost_centers == [("busy", "Growth"), ("quiet", "Risk")]

    people = Workspace(spark, two_weeks).people
    metadata = model.notes()
    changes = user_access.refresh_hr_columns(model, people)
    assert collect_sorted(changes, "table_name", "old_cost_center") == [
        ("quiet", "Risk")
    ]
    assert collect_sorted(model.read(), "cost_center", "query_count") == [
        ("Growth", 1),
        ("Growth", 2),
    ]
    assert model.notes() == metadata
    assert user_access.refresh_hr_columns(model, people).isEmpty()


def test_update_adds_new_columns_and_drops_obsolete_columns(spark, two_weeks, folder):
    previous_df = Workspace(spark, two_weeks, TODAY.earlier(7)).user_access()
    model = model_table(folder, "user_access")
    model.overwrite(previous_df.drop("job_title").withColumn("note", lit("x")))
    run_models(Sources(spark, two_weeks), folder, TODAY, ["user_access"])
    assert model.read().schema == USER_ACCESS
    assert collect_sorted(model.read(), "table_name", "job_title") == [
        ("busy", "Analyst"),
        ("quiet", None),
    ]


def test_update_writes_only_delta_without_shuffling_unchanged_rows(
    spark, tmp_path, folder, capsys
):
    accesses = [access(1, f"t{n}") for n in range(5000)] + [access(2, "t7")]
    queries = [query(1, "2025-06-01"), query(2, "2025-06-30")]
    data_dir = write_inputs(tmp_path, completed_queries=queries, query_tables=accesses)
    model = model_table(folder, "user_access")
    run_models(Sources(spark, data_dir), folder, TODAY.earlier(7), ["user_access"])
    files_before = set(model.read().inputFiles())
    run_models(Sources(spark, data_dir), folder, TODAY, ["user_access"])

    files_after = set(model.read().inputFiles())
    assert files_before < files_after
    assert collect_sorted(
        spark.read.parquet(*files_after - files_before), "table_name", "query_count"
    ) == [("t7", 1)]
    assert collect_sorted(model.read().where("query_count > 1"), "table_name") == [
        ("t7",)
    ]
    assert model.read().count() == 5000
    model.read().explain()
    unchanged_rows_plan = capsys.readouterr().out.split("Aggregate")[0]
    assert (
        "LeftAnti" in unchanged_rows_plan
        and "hashpartitioning" not in unchanged_rows_plan
    )
