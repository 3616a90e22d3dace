"""Reclaimable storage by table and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from tablepulse.functions.general import first_matching_label, total
from tablepulse.functions.measures import idle_days
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, lowercase_table_columns
from tablepulse.functions.times import day_of
from tablepulse.lineage.analysis import assess_cleanup_safety
from tablepulse.lineage.extract import LineageGraph
from tablepulse.models import inventory
from tablepulse.settings import Settings
from tablepulse.sources.inputs import Sources

REASONS = ["never_queried", "idle", "retirable"]


def drop_candidates(
    sources: Sources, lineage: LineageGraph, settings: Settings, max_idle_days: int = 90
) -> DataFrame:
    """Return tables that could be dropped, with ``reason``, ``dbt_owner`` and ``stored_bytes``.

    Each existing table gets the first matching reason: it was never queried, it has been idle for
    more than ``max_idle_days``, or neither it nor any downstream table was consumed in that period.
    Table names are matched case-insensitively.
    """
    queried_tables = (
        sources["query_tables"]
        .groupBy(*lowercase_table_columns())
        .agg(lit(True).alias("named"))
    )
    usage = (
        assess_cleanup_safety(lineage, since=settings.days_ago(max_idle_days))
        .join(lineage.tables.select("table.*", "last_used_ts"), TABLE_KEY_COLUMNS)
        .groupBy(*lowercase_table_columns())
        .agg(
            F.max(day_of("last_used_ts")).alias("used"),
            bool_and("can_retire").alias("spare"),
        )
    )
    conditions = [
        col("named").isNull(),
        idle_days("used", settings.run_date) > max_idle_days,
        col("spare"),
    ]
    tables = inventory.get_current_tables(sources["existing_tables"]).where(
        "is_user_table"
    )
    owners = inventory.get_latest_models(sources["dbt_models"])
    for lookup in (
        queried_tables,
        usage,
        owners,
        table_sizes(sources["table_dictionary"]),
    ):
        tables = tables.join(lookup, TABLE_KEY_COLUMNS, "left")
    return tables.select(
        *TABLE_KEY_COLUMNS,
        nullif("dbt_owner", lit("")).alias("dbt_owner"),
        first_matching_label(dict(zip(REASONS, conditions))).alias("reason"),
        "stored_bytes",
    ).where(col("reason").isNotNull())


def table_sizes(table_dictionary: DataFrame) -> DataFrame:
    """Return each table's maximum ``stored_bytes`` on the latest day with a valid measurement."""
    latest_size = F.max(struct(day_of("valid_from"), "stored_bytes"))["stored_bytes"]
    group_keys = lowercase_table_columns(["database_name", "schema_name", "table_name"])
    return (
        table_dictionary.where("stored_bytes >= 0")
        .groupBy(*group_keys)
        .agg(latest_size.alias("stored_bytes"))
    )


def summarize_by_owner(candidates: DataFrame) -> DataFrame:
    """Count each owner's :func:`drop_candidates` and sum their bytes, by reason and in total."""
    stored_bytes = col("stored_bytes")
    return candidates.groupBy("dbt_owner").agg(
        count("*").alias("table_count"),
        count_if(stored_bytes.isNull()).alias("unmeasured_tables"),
        *(
            total(when(col("reason") == reason, stored_bytes)).alias(f"{reason}_bytes")
            for reason in REASONS
        ),
        total(stored_bytes).alias("reclaimable_bytes"),
    )
