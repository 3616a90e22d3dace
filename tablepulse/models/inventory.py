"""Table inventory from catalog listings and dbt metadata. Table identifiers are lowercased."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from tablepulse.functions.general import any_null
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, lowercase_table_columns
from tablepulse.functions.times import to_micros
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import first_per_group
from tablepulse.sources.schemas import LISTING_NAME_COLUMNS

MODEL_NAME_COLUMNS = ["database_name", "schema_name", "alias"]

# Schemas that contain catalog metadata.
SYSTEM_SCHEMAS = ["information_schema", "pg_catalog"]

MODEL_FIELDS = {
    "unique_id": "dbt_unique_id",
    "materialization": "dbt_materialization",
    "owner": "dbt_owner",
    "tags": "dbt_tags",
    "path": "dbt_path",
    "package_name": "dbt_package",
}

NEEDS = {
    "existing_tables": [*LISTING_NAME_COLUMNS, "listed_on"],
    "dbt_models": [*MODEL_NAME_COLUMNS, *MODEL_FIELDS, "generated_at"],
}


def get_listed_tables(listings: DataFrame) -> DataFrame:
    """Return user tables from all listings with ``listed_on``; may contain duplicates."""
    return listings.where(_is_user_table()).select(
        *lowercase_table_columns(LISTING_NAME_COLUMNS), "listed_on"
    )


def get_tables_listed_on(listings: DataFrame, listing_date: date) -> DataFrame:
    """Return the distinct user tables listed on ``listing_date``."""
    return (
        get_listed_tables(listings)
        .where(col("listed_on") == listing_date)
        .select(*TABLE_KEY_COLUMNS)
        .distinct()
    )


def get_current_tables(listings: DataFrame) -> DataFrame:
    """Return all tables in the latest listing, with ``first_listed`` and ``is_user_table``."""
    latest_date = listings.select(F.max("listed_on")).scalar()
    return (
        listings.withColumn(
            "current", when(col("listed_on") == latest_date, _is_user_table())
        )
        .groupBy(*lowercase_table_columns(LISTING_NAME_COLUMNS))
        .agg(
            F.min("listed_on").alias("first_listed"),
            bool_or("current").alias("is_user_table"),
        )
        .where(col("is_user_table").isNotNull())
    )


def summarize_listing_history(listings: DataFrame) -> DataFrame:
    """Return each table's first and last listing dates, removal date and reappearance count."""
    # This unpartitioned window stays small: it has only one row per listing date.
    listing_dates = listings.select("listed_on").distinct()
    date_window = Window.orderBy("listed_on")
    calendar = listing_dates.withColumn(
        "next_listing", lead("listed_on").over(date_window)
    )
    occurrences = lookup_join(
        get_listed_tables(listings).distinct(), calendar, ["listed_on"], "inner"
    )
    expected_date = lag("next_listing").over(
        Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("listed_on")
    )
    removed_at = max_by("next_listing", "listed_on")
    return (
        occurrences.withColumn("returned", expected_date != col("listed_on"))
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.min("listed_on").alias("first_listed"),
            F.max("listed_on").alias("last_listed"),
            removed_at.isNull().alias("table_exists"),
            removed_at.alias("removed_at"),
            count_if("returned").alias("times_returned"),
        )
    )


def get_latest_models(dbt_models: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest metadata per dbt-managed table, with ``extra_columns`` from the same row.

    A null ``generated_at`` is treated as oldest. Ties are broken by ascending values, nulls last.
    """
    newest_first = [col("generated_at").isNull(), -to_micros("generated_at")]
    tie_breakers = (
        sort_key
        for name in [*MODEL_FIELDS, *extra_columns]
        for sort_key in (col(name).isNull(), col(name))
    )
    model = struct(
        *(col(field).alias(alias) for field, alias in MODEL_FIELDS.items()),
        *extra_columns,
    )
    return (
        dbt_models.where(~any_null(MODEL_NAME_COLUMNS))
        .groupBy(*lowercase_table_columns(MODEL_NAME_COLUMNS))
        .agg(min_by(model, struct(*newest_first, *tie_breakers)).alias("model"))
        .select(*TABLE_KEY_COLUMNS, "model.*")
    )


def get_current_columns(snapshots: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each given table's latest column snapshot, keeping the last entry per position."""
    detail_columns = [
        "ordinal_position",
        "column_name",
        "data_type",
        "description",
        "sample_values",
    ]
    entries = snapshots.select(
        *lowercase_table_columns(LISTING_NAME_COLUMNS),
        "captured_on",
        "entry_id",
        *detail_columns,
    )
    entries = entries.join(tables, TABLE_KEY_COLUMNS, "left_semi")
    latest_dates = entries.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.max("captured_on").alias("captured_on")
    )
    current_entries = entries.join(latest_dates, [*TABLE_KEY_COLUMNS, "captured_on"])
    return first_per_group(
        current_entries, [*TABLE_KEY_COLUMNS, "ordinal_position"], [desc("entry_id")]
    )


def _is_user_table() -> Column:
    return ~col("table_schema").isin(SYSTEM_SCHEMAS)
