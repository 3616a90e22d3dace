"""Reports on cleanup candidates, the impact of dropped tables and migration priority."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    grouping_id,
    lit,
    when,
)

from tablepulse.functions.general import total
from tablepulse.functions.labels import normalized_login
from tablepulse.functions.measures import has_owner, is_idle
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, lowercase_table_columns
from tablepulse.functions.times import day_of
from tablepulse.models import inventory
from tablepulse.models.log import QueryLog
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import with_running_totals
from tablepulse.operators.spreading import salted_aggregate, salted_join
from tablepulse.sources.scratch import materialize, materialize_with_count


def stale_candidates(usage: DataFrame) -> DataFrame:
    """Return existing idle tables with usage and ownership details, longest idle first."""
    return _idle_tables(usage).select(
        *TABLE_KEY_COLUMNS,
        "usage_status",
        "days_since_last_access",
        "last_accessed",
        "total_query_count",
        "unique_users",
        "is_dbt_model",
        "dbt_owner",
        "dbt_path",
        "table_exists",
        "removed_at",
    )


def stale_list(usage: DataFrame) -> DataFrame:
    """Return existing idle tables with only their idle days and owner, longest idle first."""
    return _idle_tables(usage).select(
        *TABLE_KEY_COLUMNS, "days_since_last_access", "dbt_owner"
    )


def never_queried(
    query_tables: DataFrame, table_snapshots: DataFrame, dbt_models: DataFrame
) -> DataFrame:
    """Return the user tables in the latest snapshot that no logged query has ever referenced."""
    queried_tables = query_tables.select(*lowercase_table_columns()).distinct()
    is_dbt_model = col("dbt_unique_id").isNotNull()
    return (
        inventory.get_current_tables(table_snapshots)
        .where("is_user_table")
        .join(queried_tables, TABLE_KEY_COLUMNS, "left_anti")
        .join(inventory.get_latest_models(dbt_models), TABLE_KEY_COLUMNS, "left")
        .select(
            *TABLE_KEY_COLUMNS,
            "first_listed",
            is_dbt_model.alias("is_dbt_model"),
            "dbt_owner",
        )
    )


def unread_writes(
    log: QueryLog, grace_period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return written tables that are no longer read, with the CPU time of their unread writes.

    A table qualifies if it was never read, or was written more than ``grace_period`` after its
    last read. A query that both reads and writes a table does not count as a read.
    """
    is_write = col("write_count") > 0
    is_read = col("read_count") > 0
    # One row per table and write timestamp, plus one row per table for all of its reads.
    events, event_count = materialize_with_count(
        log.touches("cpu_time_ms")
        .where(is_write | is_read)
        .groupBy(
            *TABLE_KEY_COLUMNS, when(is_write, col("create_time")).alias("written_at")
        )
        .agg(
            F.max(when(~is_write, col("create_time"))).alias("read_at"),
            count("*").alias("queries"),
            total("cpu_time_ms").alias("cpu_ms"),
        )
    )
    last_read = col("last_read_ts")
    written_at = col("written_at")
    max_timestamps = (F.max(name).alias(name) for name in ("read_at", "written_at"))
    unread_tables = (
        salted_aggregate(
            events,
            TABLE_KEY_COLUMNS,
            event_count,
            *max_timestamps,
            spread_by=["written_at"],
        )
        .toDF(*TABLE_KEY_COLUMNS, "last_read_ts", "last_write_ts")
        .where(
            last_read.isNull() | (col("last_write_ts") - last_read > lit(grace_period))
        )
    )
    writes = events.where(written_at.isNotNull())
    return (
        salted_join(
            writes,
            unread_tables,
            TABLE_KEY_COLUMNS,
            event_count,
            spread_by=["written_at"],
        )
        .where(last_read.isNull() | (written_at > last_read))
        .groupBy(*TABLE_KEY_COLUMNS, "last_read_ts", "last_write_ts")
        .agg(
            F.sum("queries").alias("unread_write_count"),
            F.sum("cpu_ms").alias("wasted_cpu_ms"),
        )
    )


def dropped_table_users(
    log: QueryLog, usage: DataFrame, identities: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Return the logins that queried a dropped table since ``lookback_days`` before its removal."""
    dropped_tables = usage.where(col("removed_at").isNotNull()).select(
        *TABLE_KEY_COLUMNS, "removed_at", "dbt_owner"
    )
    queries = log.where(col("usr").isNotNull()).finished_queries(normalized_login())
    group_keys = [*TABLE_KEY_COLUMNS, "user_email", "removed_at", "dbt_owner"]
    return (
        log.tracked_tables()
        .join(dropped_tables, TABLE_KEY_COLUMNS)
        .join(queries, "query_id")
        .where(day_of() >= date_sub("removed_at", lookback_days))
        .groupBy(*group_keys)
        .agg(
            count_distinct("query_id").alias("query_count"),
            F.max("create_time").alias("last_accessed_ts"),
        )
        .join(identities, "user_email", "left")
        .select(
            *group_keys, "user_type", "cost_center", "query_count", "last_accessed_ts"
        )
    )


def schema_health(usage: DataFrame) -> DataFrame:
    """Roll up usage status, dropped tables and ownership per schema, per catalog and overall."""
    status = col("usage_status")
    dbt_query_count = total(when(col("is_dbt_model"), col("total_query_count")))
    summary = usage.rollup("catalog_name", "schema_name").agg(
        lit(["schema", "catalog", None, "all"])[grouping_id()].alias("level"),
        count("*").alias("table_count"),
        count_if(status == "active").alias("active_tables"),
        count_if(status == "low_usage").alias("low_usage_tables"),
        count_if(is_idle()).alias("idle_tables"),
        count("removed_at").alias("removed_tables"),
        count_if("is_dbt_model").alias("dbt_tables"),
        count_if(has_owner()).alias("owned_tables"),
        (dbt_query_count / F.sum("total_query_count")).alias("dbt_query_share"),
    )
    return summary.select(
        "level", *(name for name in summary.columns if name != "level")
    )


def migration_waves(
    usage: DataFrame, cumulative_percents: Sequence[int] = (80, 95)
) -> DataFrame:
    """Rank each catalog's tables by query count and assign migration waves by cumulative share."""
    query_count = col("total_query_count")
    tables = materialize(
        usage.where("table_exists").select(*TABLE_KEY_COLUMNS, query_count)
    )
    catalog_totals = tables.groupBy("catalog_name").agg(
        F.sum(query_count).alias("all_queries")
    )
    ranked = with_running_totals(
        tables,
        ["catalog_name"],
        [query_count.desc(), "schema_name", "table_name"],
        {"migration_rank": lit(1), "moved": query_count},
    )
    running_total = col("moved")
    catalog_total = col("all_queries")
    wave_cases = (
        when((running_total - query_count) * 100 < catalog_total * percent, wave)
        for wave, percent in enumerate(cumulative_percents, 1)
    )
    return lookup_join(ranked, catalog_totals, ["catalog_name"]).select(
        *TABLE_KEY_COLUMNS,
        query_count,
        "migration_rank",
        (running_total / catalog_total).alias("cumulative_share"),
        coalesce(*wave_cases, lit(len(cumulative_percents) + 1)).alias("wave"),
    )


def _idle_tables(usage: DataFrame) -> DataFrame:
    return usage.where(is_idle() & col("table_exists")).orderBy(
        desc("days_since_last_access")
    )
