"""Tests for reading source tables from the Spark session catalog and publishing models to it."""

from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest

from tablepulse import Settings
from tablepulse.definitions import get_definition
from tablepulse.plans.catalog import published_overview, run_in_catalog
from tablepulse.plans.daily import MODELS, model_table, get_required_columns
from tablepulse.reports import jobs
from tablepulse.sources.inputs import SourceError
from tablepulse.sources.store import StoredTable
from tablepulse.sources.views import publish_view
from tests.support import assert_matches_sql, assert_same_rows, configured

TODAY = Settings()


@pytest.fixture
def names(spark, messy_dir, tmp_path):
    """Register the models' source tables in the catalog and map each to its qualified name."""
    schema = f"raw_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / 'raw'}'")
    for table in get_required_columns():
        spark.catalog.createTable(f"{schema}.{table}", f"{messy_dir}/{table}.parquet")
    return {table: f"{schema}.{table}" for table in get_required_columns()}


def listing_as_of(spark, source_tables, listing_date):
    history_table = source_tables["existing_tables"]
    snapshot_sql = f"SELECT * EXCEPT (listed_on) FROM {history_table} WHERE listed_on = '{listing_date}'"
    spark.sql(f"CREATE OR REPLACE VIEW {history_table}_now AS {snapshot_sql}")
    return [f"{history_table}_now"]


def test_published_models_have_current_rows_and_column_descriptions(
    spark, messy_dir, names, folder
):
    schema = f"models_{uuid4().hex}"
    for settings in (TODAY.earlier(days=1), TODAY, TODAY):
        listings = listing_as_of(spark, names, settings.run_date)
        run_in_catalog(
            spark, names, listings, schema, replace(settings, model_dir=folder.path)
        )

    reader_session = spark.newSession()
    for model in MODELS:
        published_df = reader_session.table(f"{schema}.{model}")
        stored_df = model_table(folder, model).read()
        assert published_df.dtypes == stored_df.dtypes
        assert_same_rows(published_df.collect(), stored_df.collect())
        assert all(
            column.description
            for column in reader_session.catalog.listColumns(f"{schema}.{model}")
        )
    overview_df = published_overview(reader_session, schema)
    assert_matches_sql(overview_df, messy_dir, get_definition("published_overview"))


@pytest.mark.parametrize("days", [0, 3])
def test_publish_view_does_not_trigger_partition_discovery_job(spark, folder, days):
    rows = [(n, date(2025, 6, day + 1)) for day in range(days) for n in (None, 1, 1)]
    table = StoredTable(folder, "day").overwrite(
        spark.createDataFrame(rows, "n int, day date")
    )
    view_name = f"days_{uuid4().hex}"
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", view_name)
    try:
        with configured(
            spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"}
        ):
            publish_view(table, "default", view_name)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(spark.table(view_name).collect(), rows)
    assert not sc.statusTracker().getJobIdsForGroup(view_name)


def test_missing_source_table_fails_run_before_writing(spark, names):
    listings = listing_as_of(spark, names, TODAY.run_date)
    with pytest.raises(SourceError, match="default.gone is missing"):
        run_in_catalog(spark, names, [*listings, "default.gone"], "unwritten", TODAY)
    with pytest.raises(SourceError, match="default.gone is missing"):
        run_in_catalog(
            spark, names | {"dbt_models": "default.gone"}, listings, "unwritten", TODAY
        )
    assert not spark.catalog.databaseExists("unwritten")


def test_job_reads_source_tables_from_catalog(spark, messy_dir, names):
    result_df = jobs.top_tables(spark, None, Settings(source_tables=names))
    assert_matches_sql(result_df, messy_dir, get_definition("top_tables"))
