"""Team-level usage and performance reports, and table ownership suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    min_by,
    struct,
    try_divide,
    when,
)

from tablepulse.functions.general import sum_columns
from tablepulse.functions.labels import is_human, is_team_member
from tablepulse.functions.measures import has_owner
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import month_of
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import first_per_group, top_per_group
from tablepulse.sources.scratch import materialize


def top_tables_per_team(access: DataFrame, limit: int = 20) -> DataFrame:
    """Return each team's most queried tables."""
    team_usage = (
        access.where(is_team_member())
        .groupBy("cost_center", *TABLE_KEY_COLUMNS)
        .agg(
            F.sum("query_count").alias("total_queries"),
            count_distinct("user_email").alias("team_members_querying"),
            F.max("last_accessed").alias("last_team_access"),
        )
    )
    order_by = [desc("total_queries"), *TABLE_KEY_COLUMNS]
    top_tables = top_per_group(
        team_usage, ["cost_center"], order_by, limit, "rank_within_team"
    )
    return top_tables.orderBy("cost_center", "rank_within_team")


def team_totals(access: DataFrame) -> DataFrame:
    """Count queries by human users per team and table; users without a team form one group."""
    return (
        access.where(is_human())
        .groupBy("cost_center", *TABLE_KEY_COLUMNS)
        .agg(F.sum("query_count").alias("queries"))
        .orderBy(desc("queries"))
    )


def owner_suggestions(usage: DataFrame, access: DataFrame) -> DataFrame:
    """Suggest a team and contact for each existing unowned table, ranked by writes, then queries."""
    writes = col("team_writes")
    queries = col("team_queries")
    sum_exprs = sum_columns("team_writes", "team_queries")
    contact = min_by("user_email", struct(-writes, -queries, "user_email"))
    team_usage = (
        access.where(is_team_member())
        .withColumnsRenamed(
            {"write_count": "team_writes", "query_count": "team_queries"}
        )
        .groupBy(*TABLE_KEY_COLUMNS, "cost_center", "user_email")
        .agg(*sum_exprs)
        .groupBy(*TABLE_KEY_COLUMNS, col("cost_center").alias("suggested_team"))
        .agg(*sum_exprs, contact.alias("suggested_contact"))
    )
    top_teams = first_per_group(
        team_usage, TABLE_KEY_COLUMNS, [writes.desc(), queries.desc(), "suggested_team"]
    )
    basis = when(writes > 0, "writes").when(writes == 0, "queries").otherwise("none")
    return (
        usage.where(col("table_exists") & ~has_owner())
        .join(top_teams, TABLE_KEY_COLUMNS, "left")
        .withColumn("basis", basis)
        .select(
            *TABLE_KEY_COLUMNS,
            "suggested_team",
            "suggested_contact",
            "basis",
            writes,
            queries,
        )
        .fillna(0, ["team_writes", "team_queries"])
    )


def monthly_performance(performance: DataFrame) -> DataFrame:
    """Roll up the performance model by month, user type and team, with failure rate and CPU share."""
    additive_columns = [
        "query_count",
        "successful_count",
        "failed_count",
        "sum_cpu_ms",
        "sum_bytes_scanned",
        "queries_queued_over_10s",
    ]
    team_metrics = materialize(
        performance.groupBy(month_of("date"), "user_type", "cost_center").agg(
            count_distinct("user_email").alias("active_users"),
            *sum_columns(*additive_columns),
            F.max("max_wall_ms").alias("max_wall_ms"),
        )
    )
    monthly_cpu = team_metrics.groupBy("month_start").agg(
        F.sum("sum_cpu_ms").alias("month_cpu_ms")
    )
    failed_count = col("failed_count")
    return lookup_join(team_metrics, monthly_cpu, ["month_start"]).select(
        *team_metrics.columns,
        try_divide(failed_count, failed_count + col("successful_count")).alias(
            "failure_rate"
        ),
        try_divide("sum_cpu_ms", "month_cpu_ms").alias("cpu_share"),
    )
