"""Job entry points that run each report against an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablepulse.ingest import access_history, job_history, lineage_log, listener
from tablepulse.lineage.extract import LineageGraph
from tablepulse.plans.workspace import Workspace
from tablepulse.reports import (
    capacity,
    cleanup,
    context,
    cost,
    manifest,
    storage,
    summaries,
    tables,
    teams,
)
from tablepulse.settings import DEFAULTS, Settings


def top_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank live tables into three context tiers by query count, unique users and recency."""
    usage = Workspace(spark, data_dir, settings).table_usage()
    return context.top_tables(usage, settings.tier_limits)


def context_recommendation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the main report: priority, top users, teams, primary client and owner per live table."""
    return context.build_recommendations(
        *Workspace(spark, data_dir, settings).usage_and_access()
    )


def priority_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List active tables with an integer priority score."""
    return context.priority_list(Workspace(spark, data_dir, settings).table_usage())


def top_by_query_count(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the top 50 active tables by query count."""
    return context.most_queried_tables(
        Workspace(spark, data_dir, settings).table_usage()
    )


def top_users_per_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each table's top three users as contacts, merging logins of the same person."""
    workspace = Workspace(spark, data_dir, settings)
    return context.top_people(workspace.user_access(), workspace.identities())


def source_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each table's total and human query counts by client."""
    return context.source_breakdown(Workspace(spark, data_dir, settings).user_access())


def context_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign tracked tables a rank and tier or an exclusion reason; publish one list per tier."""
    workspace = Workspace(spark, data_dir, settings)
    tiers = context.build_tier_config(
        workspace.maintained("table_usage").read(), settings.tier_limits
    )
    context.publish_tier_lists(
        tiers, workspace.output_table("context_tiers", partition_by="tier")
    )
    return tiers


def context_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a manifest of each live table's description and, by tier, its columns and joins."""
    workspace = Workspace(spark, data_dir, settings)
    column_reads = access_history.extract_column_reads(
        workspace.sources["access_history"]
    )
    return manifest.with_usage_hints(
        _documented_tables(workspace), column_reads, workspace.log
    )


def context_keyword_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the inverted index that an assistant uses to look up tables by keyword."""
    workspace = Workspace(spark, data_dir, settings)
    index = manifest.keyword_index(_documented_tables(workspace))
    return workspace.output_table("context_keyword_index").overwrite(index).read()


def team_context_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank and tier live tables by each team's own usage, and publish one list per team."""
    workspace = Workspace(spark, data_dir, settings)
    usage, access = workspace.usage_and_access()
    tiers = context.build_team_tier_configs(
        usage, access, settings.tier_limits, settings.run_date
    )
    output_table = workspace.output_table(
        "team_context_tiers", partition_by="team_folder"
    )
    output_table.overwrite(tiers.select("*", context.team_folder(col("cost_center"))))
    return tiers


def tier_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List tables that entered, left or moved between tiers over the last two weeks."""
    old_usage, new_usage = Workspace(spark, data_dir, settings).usage_then_and_now(
        days=14
    )
    return context.tier_changes(old_usage, new_usage, settings.tier_limits)


def context_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the cumulative share of each team's queries covered by tables up to each tier."""
    workspace = Workspace(spark, data_dir, settings)
    usage = workspace.table_usage()
    identities = workspace.identities()
    return context.tier_coverage(
        workspace.log, usage, identities, settings.tier_limits, settings.logins
    )


def table_performance_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report query latency, memory usage and failure rate for each live table."""
    workspace = Workspace(spark, data_dir, settings)
    log = workspace.log_with("wall_time_ms", "queued_time_ms", "peak_user_memory_bytes")
    return tables.performance_profile(log, workspace.table_usage())


def table_usage_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly usage and growth per table, including months with no queries."""
    return tables.monthly_trend(Workspace(spark, data_dir, settings).log)


def rolling_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report rolling daily, weekly and monthly active users per table and day."""
    return tables.rolling_users(Workspace(spark, data_dir, settings).log)


def read_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the age of each table's data at read time."""
    return tables.read_freshness(Workspace(spark, data_dir, settings).log)


def cross_platform_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report usage across all five engines, so tables used only elsewhere do not appear idle."""
    workspace = Workspace(spark, data_dir, settings)
    sources = workspace.sources
    normalized_logs = {
        "listener": listener.normalize(sources["listener_events"]),
        "history": access_history.normalize(sources["access_history"]),
        "jobs": job_history.normalize(sources["job_history"]),
        "lineage": lineage_log.normalize(sources["lineage_log"]),
    }
    query_logs = {
        name: log.as_query_log(settings.noise) for name, log in normalized_logs.items()
    }
    return tables.usage_across_platforms({"main": workspace.log, **query_logs})


def column_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each table's most read columns, based on the warehouse access history."""
    history = Workspace(spark, data_dir, settings).sources["access_history"]
    return tables.column_usage(access_history.extract_column_reads(history))


def usage_by_team(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each team's top 20 tables by query count."""
    return teams.top_tables_per_team(Workspace(spark, data_dir, settings).user_access())


def team_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count queries per team and table, for dashboards."""
    return teams.team_totals(Workspace(spark, data_dir, settings).user_access())


def owner_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a team and a contact for each existing table without an owner."""
    return teams.owner_suggestions(
        *Workspace(spark, data_dir, settings).usage_and_access()
    )


def team_performance_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly query volume, failures, queueing and resource usage per team and user type."""
    return teams.monthly_performance(
        Workspace(spark, data_dir, settings).query_performance()
    )


def stale_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List existing tables idle for over 90 days, with usage and ownership details for cleanup."""
    usage = Workspace(spark, data_dir, settings).maintained("table_usage").read()
    return cleanup.stale_candidates(usage)


def stale_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List existing idle tables for cleanup, with only their idle days and owner."""
    return cleanup.stale_list(Workspace(spark, data_dir, settings).table_usage())


def never_queried_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List existing tables that are absent from the query log, and thus from the usage model."""
    sources = Workspace(spark, data_dir, settings).sources
    table_snapshots = sources["existing_tables"]
    dbt_models = sources["dbt_models"]
    return cleanup.never_queried(sources["query_tables"], table_snapshots, dbt_models)


def unread_writes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List tables that are still written but not read, with the CPU cost of those writes."""
    return cleanup.unread_writes(
        Workspace(spark, data_dir, settings).log_with("cpu_time_ms")
    )


def reclaimable_storage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the drop candidates and return the reclaimable bytes per owner."""
    workspace = Workspace(spark, data_dir, settings)
    lineage = LineageGraph.of(workspace.log, settings.logins)
    candidates = storage.drop_candidates(workspace.sources, lineage, settings)
    return storage.summarize_by_owner(
        workspace.output_table("drop_candidates").overwrite(candidates).read()
    )


def dropped_table_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users to notify about each dropped table."""
    workspace = Workspace(spark, data_dir, settings)
    usage = workspace.maintained("table_usage").read()
    return cleanup.dropped_table_users(workspace.log, usage, workspace.identities())


def schema_health_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up usage status, dropped tables and ownership per schema, per catalog and overall."""
    return cleanup.schema_health(Workspace(spark, data_dir, settings).table_usage())


def migration_priority(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each catalog's tables into migration waves covering 80% and 95% of its queries."""
    return cleanup.migration_waves(Workspace(spark, data_dir, settings).table_usage())


def cost_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bytes scanned per team and per login, for chargeback."""
    return cost.chargeback(Workspace(spark, data_dir, settings).user_access())


def cost_hierarchy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up bytes scanned to every level of the organization."""
    return cost.hierarchy_rollup(Workspace(spark, data_dir, settings).user_access())


def table_cpu_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the CPU time allocated to each table per month."""
    return cost.cpu_per_table(
        Workspace(spark, data_dir, settings).log_with("cpu_time_ms")
    )


def expensive_query_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the top 50 query patterns by CPU time in each resource group."""
    return cost.expensive_patterns(Workspace(spark, data_dir, settings).queries)


def queue_pressure_hourly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report queue times per resource group and hour, with the top login by CPU time."""
    return capacity.hourly_queue_pressure(Workspace(spark, data_dir, settings).queries)


def peak_concurrency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report peak query concurrency per resource group and day."""
    return capacity.peak_concurrency(Workspace(spark, data_dir, settings).queries)


def latency_regressions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag daily latency regressions per resource group against a trailing four-week baseline."""
    return capacity.latency_regressions(Workspace(spark, data_dir, settings).queries)


def approx_table_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a user sketch per table and month; estimate users per table, schema and catalog."""
    workspace = Workspace(spark, data_dir, settings)
    sketches = workspace.output_table("user_sketches")
    sketches.overwrite(summaries.build_user_sketches(workspace.log))
    return summaries.estimate_users_per_level(sketches.read())


def approx_latency_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a latency histogram per resource group and day; estimate monthly percentiles."""
    workspace = Workspace(spark, data_dir, settings)
    histograms = workspace.output_table("latency_histograms")
    histograms.overwrite(summaries.build_latency_histograms(workspace.queries))
    return summaries.estimate_monthly_latencies(histograms.read())


def _documented_tables(workspace: Workspace) -> DataFrame:
    dbt_models = workspace.sources["dbt_models"]
    column_snapshots = workspace.sources["table_columns"]
    tier_limits = workspace.settings.tier_limits
    return manifest.documented_tables(
        workspace.table_usage(), dbt_models, column_snapshots, tier_limits
    )
