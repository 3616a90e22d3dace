"""Cost attribution reports for bytes scanned and CPU time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    md5,
    sequence,
    size,
    split,
    try_divide,
    unhex,
    when,
)

from tablepulse.functions.general import named, sum_columns, total
from tablepulse.functions.labels import UNASSIGNED, normalized_login, resource_group
from tablepulse.functions.statements import normalize_statement
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import month_of
from tablepulse.models.log import QueryLog, deduplicate_queries, with_query_totals
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import top_per_group
from tablepulse.sources.scratch import materialize


def chargeback(access: DataFrame) -> DataFrame:
    """Sum bytes scanned per team and per login within each team, with their share of the total."""
    is_team_level = grouping("user_email") == 1
    subtotals = materialize(
        access.groupingSets(
            [["cost_center", "user_email"], ["cost_center"]],
            "cost_center",
            "user_email",
        ).agg(
            when(is_team_level, "team").otherwise("user").alias("level"),
            *sum_columns("bytes_scanned", "rows_scanned"),
            count_distinct(*TABLE_KEY_COLUMNS).alias("table_count"),
        )
    )
    total_bytes = (
        subtotals.where(col("level") == "team").select(F.sum("bytes_scanned")).scalar()
    )
    return subtotals.select(
        "level",
        *(name for name in subtotals.columns if name != "level"),
        try_divide("bytes_scanned", total_bytes).alias("bytes_share"),
    )


def hierarchy_rollup(access: DataFrame) -> DataFrame:
    """Roll up bytes scanned and login and table counts to each cost center hierarchy level."""
    access_with_path = access.withColumn(
        "path", coalesce("cost_center_hierarchy", lit(UNASSIGNED))
    )
    # Separate grouping sets for tables and logins leave far fewer rows to explode to each
    # ancestor level than (table, login) pairs would.
    path_subtotals = access_with_path.groupingSets(
        [["path", *TABLE_KEY_COLUMNS], ["path", "user_email"]],
        "path",
        *TABLE_KEY_COLUMNS,
        "user_email",
    ).agg(F.sum("bytes_scanned").alias("bytes"))
    segments = split("path", "/")
    depth = col("depth")
    org_units = materialize(
        path_subtotals.withColumn("depth", explode(sequence(lit(1), size(segments))))
        .withColumn("org_path", array_join(F.slice(segments, 1, depth), "/"))
        .groupBy("org_path", "depth", *TABLE_KEY_COLUMNS, "user_email")
        .agg(*sum_columns("bytes"))
        .groupBy("org_path", "depth")
        .agg(
            F.sum(when(col("table_name").isNotNull(), col("bytes"))).alias(
                "bytes_scanned"
            ),
            count("user_email").alias("login_count"),
            count("table_name").alias("table_count"),
        )
    )
    parents = org_units.select(
        col("org_path").alias("parent_path"), col("bytes_scanned").alias("parent_bytes")
    )
    total_bytes = org_units.where(depth == 1).select(F.sum("bytes_scanned")).scalar()
    parent_path = array_join(F.slice(split("org_path", "/"), 1, depth - 1), "/")
    share = try_divide("bytes_scanned", coalesce("parent_bytes", total_bytes))
    metric_columns = ["bytes_scanned", "login_count", "table_count"]
    return (
        org_units.withColumn("parent_path", when(depth > 1, parent_path))
        .join(parents, "parent_path", "left")
        .select(
            "org_path",
            "depth",
            "parent_path",
            *metric_columns,
            share.alias("share_of_parent"),
        )
    )


def cpu_per_table(log: QueryLog) -> DataFrame:
    """Allocate each query's CPU time to its tables by bytes scanned, then sum per month."""
    weights = (
        log.accesses("cpu_time_ms")
        .groupBy("query_id", "cpu_time_ms", month_of(), *TABLE_KEY_COLUMNS)
        .agg(F.sum(greatest("physical_bytes", lit(0)).cast("double")).alias("weight"))
    )
    share = coalesce(try_divide("weight", "all_weight"), 1 / col("tables"))
    return (
        with_query_totals(weights, all_weight=F.sum("weight"), tables=count("*"))
        .withColumn("cpu_ms", coalesce("cpu_time_ms", lit(0)) * share)
        .groupBy(*TABLE_KEY_COLUMNS, "month_start")
        .agg(count("*").alias("query_count"), F.sum("cpu_ms").alias("allocated_cpu_ms"))
    )


def expensive_patterns(queries: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top query patterns by total CPU time in each resource group.

    Queries are aggregated by a hash of the normalized statement. The pattern text is then rebuilt
    from one sample query, only for patterns at or above their group's top-N CPU cutoff.
    """
    queries_with_text = queries.where(col("query_text").isNotNull())
    group_keys = ["resource_group_id"]
    digest = unhex(md5(normalize_statement())).alias("digest")
    deduped = deduplicate_queries(
        queries_with_text,
        resource_group(),
        digest,
        normalized_login(),
        "cpu_time_ms",
        "total_bytes",
    )
    metrics = {
        "query_count": count("*"),
        "unique_users": count_distinct("user_email"),
        "sum_cpu_ms": total("cpu_time_ms"),
        "sum_bytes_scanned": total("total_bytes"),
    }
    patterns = materialize(
        deduped.groupBy(*group_keys, "digest").agg(
            *named(metrics), F.min("query_id").alias("query_id")
        )
    )
    top_by_cpu = top_per_group(patterns, group_keys, [desc("sum_cpu_ms")], limit)
    cpu_cutoffs = top_by_cpu.groupBy(*group_keys).agg(F.min("sum_cpu_ms").alias("bar"))
    candidates = materialize(
        lookup_join(patterns, cpu_cutoffs, group_keys).where("sum_cpu_ms >= bar")
    )
    candidates_with_text = queries_with_text.select("query_id", "query_text").join(
        candidates, "query_id"
    )
    candidates_with_text = candidates_with_text.select(
        *group_keys, normalize_statement().alias("pattern"), *metrics
    ).distinct()
    top_patterns = top_per_group(
        candidates_with_text,
        group_keys,
        [desc("sum_cpu_ms"), "pattern"],
        limit,
        "cost_rank",
    )
    return top_patterns.select(*group_keys, "cost_rank", "pattern", *metrics)
