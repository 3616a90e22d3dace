"""Jobs that run each table co-occurrence analysis on an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.mining import audiences, budget, together
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def join_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each table's top five co-occurring tables as join suggestions for an assistant."""
    return together.suggest_joins(Workspace(spark, data_dir, settings).log)


def frequent_table_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent itemsets of up to four tables to load together or combine into a model."""
    return together.find_frequent_itemsets(Workspace(spark, data_dir, settings).log)


def subject_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster co-occurring tables into subject areas so that context can be loaded by topic."""
    return together.find_subject_areas(Workspace(spark, data_dir, settings).log)


def approx_similar_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find table pairs with nearly identical user sets, to load together or consolidate."""
    return audiences.find_similar_tables(
        Workspace(spark, data_dir, settings).log, settings.logins
    )


def context_budget_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select tables for the always-loaded tier to maximize query coverage."""
    workspace = Workspace(spark, data_dir, settings)
    listings = workspace.sources["existing_tables"]
    max_tables = settings.tier_limits[0]
    return budget.select_tables(workspace.log, listings, settings.logins, max_tables)
