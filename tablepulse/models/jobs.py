"""Jobs that build and maintain one model each."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tablepulse.models import inventory, running_totals, user_access
from tablepulse.models.facts import StoredFacts
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def table_access_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the cleaned table accesses of finished queries, partitioned by date."""
    workspace = Workspace(spark, data_dir, settings)
    return StoredFacts.at(workspace.output).rebuild(workspace.log)


def table_usage_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the table usage model: usage, recency, existence and owner per table."""
    return Workspace(spark, data_dir, settings).run("table_usage", [settings])


def table_usage_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the table usage model over three weekly runs, tracking idle and dropped tables."""
    return Workspace(spark, data_dir, settings).run(
        "table_usage", settings.schedule(every_days=7)
    )


def table_usage_accumulate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update running totals per table over three weekly runs, including late-arriving queries."""
    workspace = Workspace(spark, data_dir, settings)
    output_dir = workspace.output / "table_usage_totals"
    for run_settings in settings.schedule(every_days=7):
        totals = running_totals.accumulate_table_usage(
            workspace.log, output_dir, run_settings
        )
    return totals


def user_access_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the user access model: usage per table, login and client, enriched with HR data."""
    return Workspace(spark, data_dir, settings).run("user_access", [settings])


def user_access_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the user access model over three weekly runs, each from the stored high watermark."""
    return Workspace(spark, data_dir, settings).run(
        "user_access", settings.schedule(every_days=7)
    )


def user_access_late_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    allowed_lateness: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Count accesses over three weekly runs, merging late arrivals within ``allowed_lateness``."""
    workspace = Workspace(spark, data_dir, settings)
    table = user_access.open_table(workspace.output / "user_access_counts")
    for run_settings in settings.schedule(every_days=7):
        counts = running_totals.merge_late_access(
            workspace.log, table, run_settings, allowed_lateness
        )
    return counts


def query_performance_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill the performance model: daily volume, resource usage, percentiles and queue times."""
    return Workspace(spark, data_dir, settings).run("query_performance", [settings])


def query_performance_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the performance model over three daily runs, each upserting recent days by key."""
    runs = settings.schedule(every_days=1)
    return Workspace(spark, data_dir, settings).run("query_performance", runs)


def performance_day_replace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the performance model over three daily runs, each overwriting whole days."""
    overwrite_settings = replace(settings, replace_whole_days=True)
    return query_performance_incremental(spark, data_dir, overwrite_settings)


def employee_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the preferred HR record for each work email and each first.last handle."""
    return Workspace(spark, data_dir, settings).people.directory()


def identity_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each login to its user type, employee record, match method and roles."""
    return Workspace(spark, data_dir, settings).identities()


def user_roles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the roles of every login that has any, including logins with no query history."""
    return Workspace(spark, data_dir, settings).people.roles()


def latest_dbt_models(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest model metadata for each dbt-managed table."""
    return inventory.get_latest_models(
        Workspace(spark, data_dir, settings).sources["dbt_models"]
    )


def removal_tracking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each listed table's first appearance, removal and reappearances."""
    listings = Workspace(spark, data_dir, settings).sources["existing_tables"]
    return inventory.summarize_listing_history(listings)
