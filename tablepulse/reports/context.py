"""Reports that rank tables and assign them to an AI assistant's context tiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    element_at,
    format_string,
    greatest,
    lit,
    lower,
    md5,
    min_by,
    regexp_replace,
    struct,
    when,
)

from tablepulse.functions.general import collect_ordered, sum_columns
from tablepulse.functions.labels import (
    is_human,
    is_team_member,
    normalized_login,
    is_human_query,
)
from tablepulse.functions.measures import (
    idle_days,
    is_idle,
    is_live,
    priority_score,
    tier_number,
)
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.models.log import QueryLog
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import (
    first_per_group,
    top_overall,
    top_per_group,
    with_rank,
)
from tablepulse.settings import LoginRules
from tablepulse.sources.scratch import materialize
from tablepulse.sources.store import StoredTable

# The published names of the three context tiers, in order.
TIER_LABELS = [
    "Tier 1 - Core (always loaded)",
    "Tier 2 - Extended (on demand)",
    "Tier 3 - Discovery (name only)",
]

_USAGE_COLUMNS = [
    "total_query_count",
    "unique_users",
    "read_count",
    "write_count",
    "days_since_last_access",
]
_OWNERSHIP_COLUMNS = ["is_dbt_model", "dbt_owner", "dbt_path"]


def assign_tiers(
    usage: DataFrame, tier_limits: Sequence[int], *extra_columns: str
) -> DataFrame:
    """Return live tables with their ``priority_score``, ``tier`` number and ``extra_columns``.

    Only tables within the last tier limit need a rank, which avoids a global sort.
    """
    live_tables = materialize(
        usage.where(is_live()).select(
            *TABLE_KEY_COLUMNS, *extra_columns, priority_score().alias("score")
        )
    )
    top_ranked = top_overall(
        live_tables.select(*TABLE_KEY_COLUMNS, "score"),
        [desc("score"), *TABLE_KEY_COLUMNS],
        tier_limits[-1],
    )
    # Safe to broadcast: at most ``tier_limits[-1]`` rows, regardless of the usage model's size.
    ranks = broadcast(top_ranked.drop("score"))
    return live_tables.join(ranks, TABLE_KEY_COLUMNS, "left").select(
        *TABLE_KEY_COLUMNS,
        *extra_columns,
        F.round("score", 2).alias("priority_score"),
        tier_number(col("rank"), tier_limits).alias("tier"),
    )


def top_tables(usage: DataFrame, tier_limits: Sequence[int]) -> DataFrame:
    """Return live tables with their context tier label, highest priority first."""
    tables = assign_tiers(
        usage, tier_limits, *_USAGE_COLUMNS, "usage_status", *_OWNERSHIP_COLUMNS
    )
    label = element_at(lit(TIER_LABELS), col("tier"))
    labelled = tables.withColumn("ai_context_tier", label).drop("tier")
    return labelled.orderBy(desc("priority_score"))


def priority_list(usage: DataFrame) -> DataFrame:
    """Return active tables sorted by integer priority score, whether or not they still exist."""
    weight = col("total_query_count").cast("decimal(19,0)") * col("unique_users")
    score = call_function("div", weight, greatest("days_since_last_access", lit(1)))
    output_columns = [
        "total_query_count",
        "unique_users",
        "days_since_last_access",
        "usage_status",
    ]
    return (
        usage.where(col("usage_status") == "active")
        .select(
            *TABLE_KEY_COLUMNS,
            *output_columns,
            "dbt_owner",
            score.alias("priority_score"),
        )
        .orderBy(desc("priority_score"))
    )


def most_queried_tables(usage: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top active tables by query count."""
    return (
        usage.where(col("usage_status") == "active")
        .select(*TABLE_KEY_COLUMNS, "total_query_count", "unique_users")
        .orderBy(desc("total_query_count"), *TABLE_KEY_COLUMNS)
        .limit(limit)
    )


def top_users(access: DataFrame, limit: int = 3) -> DataFrame:
    """Return each table's top human (login, client) pairs by query count, with ``user_rank``."""
    output_columns = [
        "user_email",
        "employee_name",
        "cost_center",
        "source",
        "query_count",
    ]
    order_by = [desc("query_count"), asc_nulls_last("user_email"), "source"]
    human_access = access.where(is_human()).select(*TABLE_KEY_COLUMNS, *output_columns)
    return top_per_group(human_access, TABLE_KEY_COLUMNS, order_by, limit, "user_rank")


def top_people(access: DataFrame, identities: DataFrame, limit: int = 3) -> DataFrame:
    """Return each table's top people by query count, with their most used login for that table.

    Logins that share an HR record are merged into one person. A login with no HR record counts as
    a separate person. Queries without a login are excluded.
    """
    login_counts = (
        access.where(is_human())
        .groupBy(*TABLE_KEY_COLUMNS, "user_email")
        .agg(*sum_columns("query_count"))
        .join(identities, "user_email")
    )
    unmatched_login = when(col("record_id").isNull(), col("user_email"))
    primary_login = min_by("user_email", struct(-col("query_count"), "user_email"))
    person_counts = (
        login_counts.groupBy(
            *TABLE_KEY_COLUMNS,
            "record_id",
            unmatched_login,
            "employee_name",
            "cost_center",
        )
        .agg(primary_login.alias("user_email"), *sum_columns("query_count"))
        .select(
            *TABLE_KEY_COLUMNS,
            "user_email",
            "employee_name",
            "cost_center",
            "query_count",
        )
    )
    return top_per_group(
        person_counts,
        TABLE_KEY_COLUMNS,
        [desc("query_count"), "user_email"],
        limit,
        "user_rank",
    )


def source_breakdown(access: DataFrame) -> DataFrame:
    """Rank each table's clients, with their share of its queries and their human query count."""
    source_counts = materialize(_queries_per_source(access))
    query_count = col("queries_from_source")
    table_totals = source_counts.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sum(query_count).alias("all_queries")
    )
    # Client names are free text, sometimes unique per run, so a hot table can have any number.
    ranked = with_rank(
        source_counts, TABLE_KEY_COLUMNS, [query_count.desc(), "source"], "source_rank"
    )
    share = (query_count / col("all_queries")).alias("source_share")
    return lookup_join(ranked, table_totals, TABLE_KEY_COLUMNS).select(
        *source_counts.columns, share, "source_rank"
    )


def build_recommendations(
    usage: DataFrame, access: DataFrame, max_users: int = 3
) -> DataFrame:
    """Return each live table's priority, top users and their teams, primary client and owner."""
    required_columns = [
        "user_email",
        "source",
        "query_count",
        "user_type",
        "employee_name",
        "cost_center",
    ]
    access = materialize(access.select(*TABLE_KEY_COLUMNS, *required_columns))
    teams = array_sort(array_distinct(collect_ordered("cost_center", "user_rank")))
    user_summary = (
        top_users(access, max_users)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            collect_ordered("employee_name", "user_rank").alias("top_users"),
            teams.alias("teams"),
        )
    )
    primary_sources = first_per_group(
        _queries_per_source(access),
        TABLE_KEY_COLUMNS,
        [desc("queries_from_source"), "source"],
    )
    return (
        usage.where(is_live())
        .join(user_summary, TABLE_KEY_COLUMNS, "left")
        .join(primary_sources, TABLE_KEY_COLUMNS, "left")
        .select(
            *TABLE_KEY_COLUMNS,
            F.round(priority_score(), 1).alias("priority_score"),
            *_USAGE_COLUMNS,
            "top_users",
            "teams",
            col("source").alias("primary_source"),
            *_OWNERSHIP_COLUMNS,
        )
        .orderBy(desc("priority_score"))
    )


def build_tier_config(usage: DataFrame, tier_limits: Sequence[int]) -> DataFrame:
    """Assign every tracked table either a rank and tier or an exclusion reason."""
    reason = when(is_idle(), col("usage_status")).when(~col("table_exists"), "missing")
    tables = usage.select(
        *TABLE_KEY_COLUMNS,
        priority_score().alias("score"),
        reason.alias("exclusion_reason"),
    )
    ranked = with_rank(
        tables, ["exclusion_reason"], [desc("score"), *TABLE_KEY_COLUMNS]
    )
    is_included = col("exclusion_reason").isNull()
    tier = format_string("Tier %d", tier_number(col("rank"), tier_limits))
    return ranked.select(
        *TABLE_KEY_COLUMNS,
        when(is_included, tier).otherwise("Excluded").alias("tier"),
        when(is_included, col("rank")).alias("priority_rank"),
        "exclusion_reason",
    )


def publish_tier_lists(tier_config: DataFrame, output_table: StoredTable) -> None:
    """Overwrite the published tier lists with the tables included by :func:`build_tier_config`."""
    output_table.overwrite(
        tier_config.where(col("exclusion_reason").isNull()).drop("exclusion_reason")
    )


def build_team_tier_configs(
    usage: DataFrame, access: DataFrame, tier_limits: Sequence[int], run_date: date
) -> DataFrame:
    """Rank and tier live tables per team, based on that team's own usage."""
    scores = (
        access.where(is_team_member())
        .groupBy("cost_center", *TABLE_KEY_COLUMNS)
        .agg(
            F.sum("query_count").alias("queries"),
            count_distinct("user_email").alias("users"),
            idle_days(F.max("last_accessed"), run_date).alias("days"),
        )
        .select(
            "cost_center",
            *TABLE_KEY_COLUMNS,
            priority_score("queries", "users", "days").alias("team_score"),
        )
        .join(
            assign_tiers(usage, tier_limits).select(*TABLE_KEY_COLUMNS, "tier"),
            TABLE_KEY_COLUMNS,
        )
    )
    return with_rank(
        scores, ["cost_center"], [desc("team_score"), *TABLE_KEY_COLUMNS], "team_rank"
    ).select(
        "cost_center",
        *TABLE_KEY_COLUMNS,
        "team_score",
        "team_rank",
        tier_number(col("team_rank"), tier_limits).alias("team_tier"),
        col("tier").alias("global_tier"),
    )


def team_folder(cost_center: Column) -> Column:
    """Build a filesystem-safe partition value from a free-text team name."""
    slug = regexp_replace(lower(cost_center), "[^a-z0-9]+", "-").substr(1, 60)
    return concat_ws("-", lit("team"), slug, md5(cost_center)).alias("team_folder")


def read_team_list(tier_table: StoredTable, cost_center: str) -> DataFrame:
    """Read one team's published tier list, scanning only that team's partition."""
    partition_filter = col("team_folder") == team_folder(lit(cost_center))
    return tier_table.read().where(partition_filter).drop("team_folder")


def tier_changes(
    old_usage: DataFrame, new_usage: DataFrame, tier_limits: Sequence[int]
) -> DataFrame:
    """Return the tables whose tier changed between two snapshots of the table usage model."""
    old_tiers, new_tiers = (
        assign_tiers(usage, tier_limits).withColumnsRenamed(
            {"tier": f"{prefix}_tier", "priority_score": f"{prefix}_score"}
        )
        for prefix, usage in (("old", old_usage), ("new", new_usage))
    )
    old_tier = col("old_tier")
    new_tier = col("new_tier")
    movement = (
        when(old_tier.isNull(), "entered")
        .when(new_tier.isNull(), "left")
        .when(new_tier < old_tier, "promoted")
        .otherwise("demoted")
    )
    return (
        old_tiers.join(new_tiers, TABLE_KEY_COLUMNS, "full")
        .where(~old_tier.eqNullSafe(new_tier))
        .select(
            *TABLE_KEY_COLUMNS,
            old_tier,
            new_tier,
            "old_score",
            "new_score",
            movement.alias("movement"),
        )
    )


def tier_coverage(
    log: QueryLog,
    usage: DataFrame,
    identities: DataFrame,
    tier_limits: Sequence[int],
    login_rules: LoginRules,
) -> DataFrame:
    """Compute the cumulative share of each team's queries covered by tables up to each tier."""
    tiers = assign_tiers(usage, tier_limits).select(*TABLE_KEY_COLUMNS, "tier")
    tier = coalesce("tier", lit(len(TIER_LABELS) + 1))
    # Reduce table names to a tier first, so the join on query_id shuffles one narrow row per query.
    required_tiers = (
        log.only_reads()
        .tracked_tables()
        .join(tiers, TABLE_KEY_COLUMNS, "left")
        .groupBy("query_id")
        .agg(F.max(tier).alias("needed_tier"))
    )
    team_counts = (
        required_tiers.join(
            log.where(is_human_query(login_rules)).finished_queries(normalized_login()),
            "query_id",
        )
        .groupBy("user_email", "needed_tier")
        .count()
        .join(identities, "user_email", "left")
        .groupBy("cost_center", "needed_tier")
        .agg(F.sum("count").alias("query_count"))
    )
    team_window = Window.partitionBy("cost_center")
    query_total = F.sum("query_count")
    share = query_total.over(team_window.orderBy("needed_tier")) / query_total.over(
        team_window
    )
    return team_counts.withColumn("covered_share", share)


def _queries_per_source(access: DataFrame) -> DataFrame:
    return access.groupBy(*TABLE_KEY_COLUMNS, "source").agg(
        F.sum("query_count").alias("queries_from_source"),
        F.sum(when(is_human(), col("query_count")).otherwise(0)).alias("human_queries"),
    )
