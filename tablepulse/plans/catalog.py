"""The daily run for platforms where all tables are accessed by name through a catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablepulse.functions.labels import is_human
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.plans.daily import get_required_columns, run_models
from tablepulse.session import force_skew_join_optimization
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import Sources


def run_in_catalog(
    spark: SparkSession,
    source_tables: Mapping[str, str],
    listing_tables: Sequence[str],
    schema: str,
    settings: Settings,
) -> None:
    """Backfill or update the three models from catalog tables, and publish them in ``schema``.

    Table existence is determined from the current listings. Model files are stored in
    ``settings.model_dir``, defaulting to the schema's location. A table name that cannot be
    resolved fails the run before anything is written.
    """
    overrides = {
        "source_tables": source_tables,
        "listing_tables": tuple(listing_tables),
    }
    settings = replace(settings, publish_schema=schema, **overrides)
    sources = Sources.of(force_skew_join_optimization(spark), None, settings)
    sources.require(get_required_columns())
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    model_dir = settings.model_dir or spark.catalog.getDatabase(schema).locationUri
    run_models(sources, Location(spark, model_dir), settings)


def published_overview(spark: SparkSession, schema: str) -> DataFrame:
    """Read each table's usage, existence, and human query and team counts from published views."""
    human_usage = (
        spark.table(f"{schema}.user_access")
        .where(is_human())
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.sum("query_count").alias("human_queries"),
            count_distinct("cost_center").alias("team_count"),
        )
    )
    usage_columns = ["total_query_count", "usage_status", "table_exists", "removed_at"]
    usage = spark.table(f"{schema}.table_usage").select(
        *TABLE_KEY_COLUMNS, *usage_columns
    )
    return usage.join(human_usage, TABLE_KEY_COLUMNS, "left").fillna(
        0, ["human_queries", "team_count"]
    )
