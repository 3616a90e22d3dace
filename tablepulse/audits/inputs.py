"""Audits of input data quality, late arrivals, noise exclusions and the resulting model drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    struct,
    when,
)

from tablepulse.functions.general import any_null, first_matching_label, total
from tablepulse.functions.measures import has_state
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, noise_conditions
from tablepulse.functions.times import day_of
from tablepulse.models.inventory import MODEL_NAME_COLUMNS
from tablepulse.models.log import QueryLog, deduplicate_queries
from tablepulse.sources.inputs import Sources

CHECKED_TABLES = (
    "completed_queries",
    "query_tables",
    "role_grants",
    "access_roles",
    "email_aliases",
    "employee_list",
    "dbt_models",
)

# Delay thresholds that inform the choice of lookback window.
_LATENESS_THRESHOLDS = {
    "late_over_1h": timedelta(hours=1),
    "late_over_3d": timedelta(days=3),
    "late_over_7d": timedelta(days=7),
}


def build_quality_report(sources: Sources) -> DataFrame:
    """Return one row per data quality check with its checked and failed row counts."""
    employees = sources["employee_list"]
    dbt_models = sources["dbt_models"]
    row_count = count("*")
    invalid_count = count_if(any_null(["is_deleted", "first_name", "last_name"]))
    reports = [
        _check_query_log(sources["completed_queries"], sources["query_tables"]),
        _check_grants(sources["role_grants"], sources["access_roles"]),
        _check_aliases(sources["email_aliases"]),
        _aggregate_checks(employees, {"employee_unusable": (row_count, invalid_count)}),
        _aggregate_checks(
            dbt_models,
            {"model_no_name": (row_count, count_if(any_null(MODEL_NAME_COLUMNS)))},
        ),
    ]
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("rows_failed") == 0
    )


def count_late_arrivals(queries: DataFrame) -> DataFrame:
    """Count late-arriving queries by submission date and delay threshold."""
    delay = col("logged_at") - col("create_time")
    return (
        deduplicate_queries(queries, "create_time", "logged_at")
        .groupBy(day_of().alias("query_date"))
        .agg(
            count("*").alias("query_count"),
            *(
                count_if(delay > limit).alias(name)
                for name, limit in _LATENESS_THRESHOLDS.items()
            ),
            count_if(day_of("logged_at") > day_of()).alias("logged_on_later_date"),
            floor(F.max(delay).cast("decimal(18,6)"))
            .cast("bigint")
            .alias("max_delay_seconds"),
        )
    )


def count_noise_exclusions(log: QueryLog) -> DataFrame:
    """Count the raw accesses in each catalog by outcome: kept, or the rule that excluded them."""
    finished = col("finished")
    exclusions = {
        "no_query": finished.isNull(),
        "not_finished": ~finished,
        **noise_conditions(log.noise),
    }
    query_states = deduplicate_queries(
        log.queries, has_state("FINISHED").alias("finished")
    )
    return (
        log.query_tables.join(query_states, "query_id", "left")
        .groupBy(
            "query_id",
            "catalog_name",
            first_matching_label(exclusions, "kept").alias("outcome"),
        )
        .agg(count("*").alias("rows"), total("physical_bytes").alias("bytes"))
        .groupBy("catalog_name", "outcome")
        .agg(
            F.sum("rows").alias("access_rows"),
            count("*").alias("query_count"),
            F.sum("bytes").alias("bytes_scanned"),
        )
    )


def find_access_drift(log: QueryLog, user_access: DataFrame) -> DataFrame:
    """Return tables whose query counts differ between the user access model and the query log."""
    expected = log.touches().select(
        *TABLE_KEY_COLUMNS,
        col("query_count").alias("true_queries"),
        col("bytes_scanned").alias("true_bytes"),
    )
    stored = user_access.select(
        *TABLE_KEY_COLUMNS,
        col("query_count").alias("stored_queries"),
        col("bytes_scanned").alias("stored_bytes"),
    )
    return (
        expected.unionByName(stored, allowMissingColumns=True)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            total("true_queries").alias("true_queries"),
            total("stored_queries").alias("stored_queries"),
            (total("true_queries") - total("stored_queries")).alias("missed_queries"),
            total("true_bytes").alias("true_bytes"),
            total("stored_bytes").alias("stored_bytes"),
        )
        .where(col("missed_queries") != 0)
    )


def _aggregate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute all checked and failed row counts in a single pass, returning one row per check."""
    results = (
        struct(
            lit(name).alias("check_name"),
            checked.alias("rows_checked"),
            failed.alias("rows_failed"),
        )
        for name, (checked, failed) in checks.items()
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _check_query_log(queries: DataFrame, query_tables: DataFrame) -> DataFrame:
    per_query = queries.groupBy("query_id").agg(
        count("*").alias("copies"),
        count_if(col("usr").isNull()).alias("no_user"),
        count_if(coalesce("wall_time_ms", lit(-1)) < 0).alias("bad_wall"),
        count_if(has_state("FINISHED")).alias("finished"),
    )
    accesses_per_query = query_tables.groupBy("query_id").agg(
        count("*").alias("accesses"),
        count_if(any_null(TABLE_KEY_COLUMNS)).alias("no_name"),
        count_if(col("is_output").isNull()).alias("no_direction"),
    )
    row_count = col("copies")
    access_count = col("accesses")
    checks = {
        "query_repeated": (row_count, row_count - 1),
        "query_no_user": (row_count, "no_user"),
        "query_bad_wall": (row_count, "bad_wall"),
        "query_no_tables": (row_count, when(access_count.isNull(), col("finished"))),
        "access_orphan": (access_count, when(row_count.isNull(), access_count)),
        "access_no_name": (access_count, "no_name"),
        "access_no_direction": (access_count, "no_direction"),
    }
    return _aggregate_checks(
        per_query.join(accesses_per_query, "query_id", "full"),
        {
            name: (total(checked), total(failed))
            for name, (checked, failed) in checks.items()
        },
    )


def _check_grants(grants: DataFrame, roles: DataFrame) -> DataFrame:
    grant_counts = grants.groupBy("role_id").count()
    per_role = grant_counts.join(roles, col("role_id") == col("id"), "left")
    orphan_count = when(col("id").isNull(), col("count"))
    return _aggregate_checks(
        per_role, {"grant_unknown_role": (total("count"), total(orphan_count))}
    )


def _check_aliases(aliases: DataFrame) -> DataFrame:
    per_login = aliases.groupBy("login_email").agg(
        count("*").alias("count"),
        (F.min("hr_email") != F.max("hr_email")).alias("torn"),
    )
    conflict_count = when(col("login_email").isNotNull() & col("torn"), col("count"))
    return _aggregate_checks(
        per_login, {"alias_conflict": (total("count"), total(conflict_count))}
    )
