"""Tests for the fact table that stores the cleaned access log."""

from datetime import date

from tablepulse import Settings
from tablepulse.definitions import get_definition
from tablepulse.models import jobs
from tablepulse.models.facts import StoredFacts
from tablepulse.models.log import recent_window
from tablepulse.plans.workspace import Workspace
from tablepulse.reports import jobs as reports
from tablepulse.sources.store import StoredTable
from tests.support import (
    access,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    query,
    write_inputs,
)


def test_writes_are_idempotent_and_date_filter_prunes_partitions(
    spark, tmp_path, folder
):
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(day, f"2025-06-0{day}") for day in (1, 2, 3, 3)],
        query_tables=[access(day, "a") for day in (1, 2, 3)],
    )
    for _ in range(2):
        facts_df = jobs.table_access_facts(
            spark, data_dir, Settings(output_dir=folder.path)
        )
        assert collect_sorted(facts_df, "query_id") == [(1,), (2,), (3,), (3,)]

    (path,) = (
        StoredTable(folder / "table_access_facts")
        .read(since=date(2025, 6, 3))
        .inputFiles()
    )
    assert "query_date=2025-06-03" in path


def test_weekly_activity_prunes_partitions_with_random_query_ids(
    spark, messy_dir, folder
):
    log = Workspace(spark, messy_dir).log
    facts = StoredFacts.at(folder)
    for settings in [*Settings().schedule(every_days=2), Settings()]:
        facts.extend(log, settings.run_time)
    windows = {"week": recent_window(Settings(), days=7)}
    stored_df, joined_df = (
        source.activity_per_window(windows)["week"] for source in (facts, log)
    )
    assert_same_rows(stored_df.collect(), joined_df.collect())
    assert (
        min(path.split("/")[-2] for path in stored_df.inputFiles())
        == "query_date=2025-06-24"
    )


def test_models_built_from_facts_match_models_built_from_logs(spark, messy_dir, folder):
    settings = Settings(facts_dir=folder.path)
    for job in (jobs.user_access_incremental, reports.top_tables):
        assert_matches_sql(
            job(spark, messy_dir, settings), messy_dir, get_definition(job.__name__)
        )
