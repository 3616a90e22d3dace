"""Audits of unresolved logins, unused roles and access by former employees."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    lower,
    sequence,
    split,
    substring_index,
    when,
)

from tablepulse.functions.general import first_matching_label
from tablepulse.functions.labels import (
    email_local_part,
    is_human,
    normalized_login,
    is_human_query,
)
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, table_key
from tablepulse.models.identity import People
from tablepulse.models.log import QueryLog, created_since
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize


def find_identity_gaps(queries: DataFrame, people: People) -> DataFrame:
    """Find human logins that are unmatched or resolve differently without alias/domain mappings."""
    df = logins = _aggregate_login_activity(queries.where(is_human_query(people.rules)))
    for name, resolver in (
        ("full_record_id", people),
        ("short_record_id", people.without_overrides()),
    ):
        resolved = resolver.resolve(logins.select("user_email"))
        df = df.join(
            resolved.select("user_email", col("record_id").alias(name)), "user_email"
        )
    full_id = col("full_record_id")
    short_id = col("short_record_id")
    gap_conditions = {
        "unmatched": full_id.isNull() & short_id.isNull(),
        "full_only": short_id.isNull(),
        "short_only": full_id.isNull(),
        "different": full_id != short_id,
    }
    return df.select(
        "user_email",
        first_matching_label(gap_conditions).alias("gap"),
        full_id,
        short_id,
        "query_count",
        "last_seen_ts",
    ).where(col("gap").isNotNull())


def find_legacy_logins(queries: DataFrame, people: People) -> DataFrame:
    """Return legacy-domain logins with their HR match, query count and last-seen time."""
    legacy_domains = [old_domain for old_domain, _ in people.rules.domain_pairs]
    domain = substring_index(lower("usr"), "@", -1)
    logins = _aggregate_login_activity(
        queries.where(col("usr").contains("@") & domain.isin(legacy_domains))
    )
    columns = ["user_email", "hr_email", "resolved_by", "matched_by", "employee_name"]
    return (
        people.resolve(logins.select("user_email"))
        .select(*columns)
        .join(logins, "user_email")
    )


def suggest_aliases(identities: DataFrame, people: People) -> DataFrame:
    """Suggest employees for unmatched logins by family name and given-name prefix.

    Joining on family name alone would be quadratic for common names. Instead, each side's given
    names are equi-joined to the other side's prefixes, which produces only the matching pairs.
    """
    unmatched = identities.where(is_human() & (col("matched_by") == "none"))
    logins = materialize(
        _with_name_parts(unmatched.select("user_email"), email_local_part("user_email"))
    )
    candidates = people.by_handle().select(
        col("lookup_key").alias("candidate_handle"),
        "record.record_id",
        col("record.full_name").alias("employee_name"),
    )
    employees = _with_name_parts(candidates, col("candidate_handle"))
    join_keys = ["family", "given"]
    short_login_matches = logins.join(_explode_name_prefixes(employees), join_keys)
    long_login_matches = (
        _explode_name_prefixes(logins).where("shortened").join(employees, join_keys)
    )
    matches = materialize(
        short_login_matches.unionByName(long_login_matches).select(
            "user_email", *candidates.columns
        )
    )
    candidate_counts = matches.groupBy("user_email").agg(
        count("*").alias("candidate_count")
    )
    return lookup_join(matches, candidate_counts, ["user_email"])


def summarize_role_usage(
    log: QueryLog, holders: DataFrame, roles: DataFrame, since: datetime
) -> DataFrame:
    """Count active holders, queries and accessed tables per role since the given time.

    The log is aggregated by login before joining to roles, so raw accesses do not fan out for
    logins that hold many roles.
    """
    usage = materialize(log.during(created_since(since)).login_footprints())
    has_table = col("table_name").isNotNull()
    holder_stats = (
        holders.join(usage.where(~has_table), "user_email", "left")
        .groupBy("role_name")
        .agg(
            count("*").alias("holder_count"),
            count("queries").alias("active_holders"),
            count_if(col("writing_queries") > 0).alias("writing_holders"),
            F.sum("queries").alias("query_count"),
        )
    )
    table_counts = (
        usage.where(has_table)
        .join(holders, "user_email")
        .groupBy("role_name")
        .agg(count_distinct(*TABLE_KEY_COLUMNS).alias("table_count"))
    )
    role_names = roles.select(col("name").alias("role_name")).distinct()
    summary = role_names.join(holder_stats, "role_name", "left").join(
        table_counts, "role_name", "left"
    )
    return summary.fillna(0)


def find_former_employee_access(
    log: QueryLog, identities: DataFrame, employees: DataFrame, since: datetime
) -> DataFrame:
    """Return logins of former employees who hold roles or queried tables since the given time."""
    former_employees = employees.where(~col("active_status").eqNullSafe(1)).select(
        "record_id"
    )
    role_count = (
        coalesce(array_size("roles"), lit(0)).cast("bigint").alias("role_count")
    )
    former_logins = materialize(
        identities.join(former_employees, "record_id").select(
            "user_email", "record_id", "employee_name", "cost_center", role_count
        )
    )
    matched_queries = log.queries.join(
        former_logins, lower("usr") == col("user_email"), "left_semi"
    )
    is_recent = created_since(since)
    usage = (
        replace(log, queries=matched_queries)
        .accesses(normalized_login())
        .groupBy("user_email")
        .agg(
            count_distinct(when(is_recent, col("query_id"))).alias("recent_queries"),
            count_distinct(when(is_recent, table_key())).alias("recent_tables"),
            F.max("create_time").alias("last_accessed_ts"),
        )
    )
    return (
        former_logins.join(usage, "user_email", "left")
        .fillna(0, ["recent_queries", "recent_tables"])
        .where((col("role_count") > 0) | (col("recent_queries") > 0))
    )


def _aggregate_login_activity(queries: DataFrame) -> DataFrame:
    return materialize(
        queries.groupBy(normalized_login()).agg(
            count_distinct("query_id").alias("query_count"),
            F.max("create_time").alias("last_seen_ts"),
        )
    )


def _with_name_parts(df: DataFrame, handle: Column) -> DataFrame:
    """Split a handle at its first dot into ``given`` and ``family``; drop rows missing either."""
    parts = split(handle, r"\.", 2)
    names_df = df.withColumns({"given": get(parts, 0), "family": get(parts, 1)})
    return names_df.where((col("given") != "") & (col("family") != ""))


def _explode_name_prefixes(names_df: DataFrame) -> DataFrame:
    """Return one row per prefix of each given name, including the complete name."""
    prefix_len = col("letters")
    return (
        names_df.withColumn("letters", explode(sequence(lit(1), length("given"))))
        .withColumns(
            {
                "shortened": prefix_len < length("given"),
                "given": left("given", prefix_len),
            }
        )
        .drop("letters")
    )
