"""Tests for the daily run: source validation, partial failures and recovery."""

from pathlib import Path

import pytest

from tablepulse import Settings
from tablepulse.models import columns, table_usage, user_access
from tablepulse.plans.daily import MODELS, describe_models, model_table, run_models
from tablepulse.plans.workspace import Workspace
from tablepulse.reports import jobs as reports
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import SourceError, Sources
from tests.support import assert_same_rows, collect_sorted

TODAY = Settings()
YESTERDAY = TODAY.earlier(days=1)


@pytest.fixture(scope="module")
def unbroken(spark, messy_dir, tmp_path_factory):
    """Return the model location after two successful daily runs."""
    folder = Location(spark, str(tmp_path_factory.mktemp("unbroken")))
    for settings in (YESTERDAY, TODAY):
        run_models(Sources(spark, messy_dir), folder, settings)
    return folder


def test_restart_after_crash_matches_uninterrupted_run(
    spark, messy_dir, folder, unbroken, monkeypatch
):
    sources = Sources(spark, messy_dir)
    run_models(sources, folder, YESTERDAY)
    rows_before = model_table(folder, "query_performance").read().collect()
    original_publish = Location.publish_text

    def fail_before_last_commit(location, name, text):
        if "query_performance" in location.path:
            raise OSError("lost the cluster")
        original_publish(location, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "publish_text", fail_before_last_commit)
        run_models(sources, folder, TODAY)
    assert_same_rows(
        model_table(folder, "query_performance").read().collect(), rows_before
    )
    assert collect_sorted(describe_models(folder), "model_name", "run_mode") == [
        ("query_performance", "backfill"),
        ("table_usage", "incremental"),
        ("user_access", "incremental"),
    ]

    run_models(sources, folder, TODAY)
    for model in MODELS:
        assert_same_rows(
            *(model_table(root, model).read().collect() for root in (folder, unbroken))
        )


def test_incremental_update_is_idempotent(spark, messy_dir, unbroken):
    workspace = Workspace(spark, messy_dir)
    usage_table, access_table = (model_table(unbroken, model) for model in MODELS[:2])
    activity_df = workspace.log.where(
        table_usage.window(usage_table, TODAY).holds()
    ).activity()
    rerun_df = table_usage.build(
        activity_df, workspace.sources, TODAY, usage_table.read()
    )
    assert_same_rows(rerun_df.collect(), usage_table.read().collect())
    assert (
        workspace.log.where(user_access.window(access_table, TODAY).holds())
        .activity()
        .isEmpty()
    )


def test_out_of_order_run_is_rejected(spark, messy_dir, unbroken):
    with pytest.raises(ValueError, match="later run"):
        run_models(Sources(spark, messy_dir), unbroken, YESTERDAY)


def test_rebuild_ignores_stored_state(spark, messy_dir, folder):
    workspace = Workspace(spark, messy_dir, YESTERDAY)
    run_models(workspace.sources, folder, TODAY)
    run_models(workspace.sources, folder, YESTERDAY, rebuild=True)
    expected_dfs = (
        workspace.table_usage(),
        workspace.user_access(),
        workspace.query_performance(),
    )
    for model, expected_df in zip(MODELS, expected_dfs):
        assert_same_rows(
            model_table(folder, model).read().collect(), expected_df.collect()
        )
    assert collect_sorted(describe_models(folder), "run_mode") == [("backfill",)] * 3


def test_column_comments_are_persisted_in_parquet(spark, unbroken):
    schemas = (columns.TABLE_USAGE, columns.USER_ACCESS, columns.QUERY_PERFORMANCE)
    for model, schema in zip(MODELS, schemas):
        stored_df = model_table(unbroken, model).read()
        assert stored_df.schema == schema
        file_schema = spark.read.parquet(stored_df.inputFiles()[0]).schema
        assert all(field.metadata["comment"] for field in file_schema)


def test_invalid_source_schema_fails_run_before_writing(spark, messy_dir, folder):
    sources = Sources(spark, messy_dir)
    queries_df = sources["completed_queries"]
    grants_df = sources["role_grants"]
    invalid_sources = sources.using(
        completed_queries=queries_df.drop("cpu_time_ms"),
        role_grants=grants_df.withColumn("role_id", grants_df.role_id.cast("string")),
    )
    with pytest.raises(
        SourceError, match="cpu_time_ms .* missing.*role_id should be bigint"
    ):
        run_models(invalid_sources, folder, TODAY)
    assert not Path(folder.path).exists()
    run_models(invalid_sources, folder, TODAY, ["table_usage"])


def test_missing_query_log_fails_run(spark, tmp_path, folder):
    with pytest.raises(SourceError, match="completed_queries is missing"):
        run_models(Sources(spark, str(tmp_path)), folder, TODAY)


def test_reports_read_stored_models_without_source_logs(
    spark, messy_dir, folder, tmp_path
):
    run_models(Sources(spark, messy_dir), folder, TODAY, MODELS[:2])
    report_df = reports.context_recommendation(
        spark, str(tmp_path), Settings(model_dir=folder.path)
    )
    assert_same_rows(
        report_df.collect(), reports.context_recommendation(spark, messy_dir).collect()
    )
