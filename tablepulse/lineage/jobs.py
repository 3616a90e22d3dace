"""Job entry points that run each lineage analysis on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.functions.tables import prefixed_table_columns, unpack_table_key
from tablepulse.lineage import analysis
from tablepulse.lineage.extract import LineageGraph, extract_named_edges
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def lineage_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return table lineage edges with query counts and first/last seen timestamps."""
    return extract_named_edges(
        Workspace(spark, data_dir, settings).log, settings.logins
    ).select(
        *unpack_table_key("source", prefixed_table_columns("source")),
        *unpack_table_key("target", prefixed_table_columns("target")),
        "query_count",
        "first_seen_ts",
        "last_seen_ts",
    )


def lineage_downstream_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the direct and transitive downstream dependents of each table."""
    query_log = Workspace(spark, data_dir, settings).log
    return analysis.compute_downstream_impact(
        LineageGraph.of(query_log, settings.logins)
    )


def lineage_safe_cleanup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tables that are safe to drop: no direct or downstream consumption in 90 days."""
    lineage = LineageGraph.of(Workspace(spark, data_dir, settings).log, settings.logins)
    return analysis.assess_cleanup_safety(lineage, since=settings.days_ago(90))


def lineage_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each table by its query usage and the importance of its downstream tables."""
    query_log = Workspace(spark, data_dir, settings).log
    return analysis.compute_importance(LineageGraph.of(query_log, settings.logins))


def migration_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group tables connected by lineage so that each group can be migrated independently."""
    query_log = Workspace(spark, data_dir, settings).log
    return analysis.find_migration_groups(
        LineageGraph.of(query_log, settings.logins), query_log
    )


def migration_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign migration stages in topological order, with tables in a cycle sharing a stage."""
    query_log = Workspace(spark, data_dir, settings).log
    return analysis.compute_migration_order(LineageGraph.of(query_log, settings.logins))
