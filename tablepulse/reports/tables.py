"""Per-table reports on trends, freshness, query performance, and usage by platform and column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from tablepulse.functions.general import sum_columns, total
from tablepulse.functions.labels import normalized_login
from tablepulse.functions.measures import has_state, is_live, priority_score
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, lowercase_table_columns
from tablepulse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    day_of,
    floor_to_multiple,
    month_of,
    to_micros,
)
from tablepulse.models.log import QueryLog, deduplicate_queries
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.percentiles import exact_percentiles
from tablepulse.operators.ranking import with_rank
from tablepulse.operators.spreading import spread
from tablepulse.sources.scratch import materialize, materialize_with_count


def monthly_trend(log: QueryLog) -> DataFrame:
    """Return each table's monthly usage and growth since first use, zero-filling inactive months."""
    accesses = log.touches(normalized_login()).select(
        *TABLE_KEY_COLUMNS, month_of(), "user_email"
    )
    monthly_usage, row_count = materialize_with_count(
        spread(accesses, accesses.columns, log.access_count)
        .groupBy(*TABLE_KEY_COLUMNS, "month_start")
        .agg(count("*").alias("queries"), count_distinct("user_email").alias("users"))
        .withColumnRenamed("month_start", "used_in")
    )
    # Fill the gap from each active month to the table's next one, or to the end of the log.
    last_month = monthly_usage.select(F.max("used_in")).scalar()
    next_active_month = lead("used_in").over(
        Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("used_in")
    )
    gap_filled = spread(monthly_usage, TABLE_KEY_COLUMNS, row_count)
    gap_filled = gap_filled.withColumn(
        "until", coalesce(add_months(next_active_month, -1), last_month)
    )
    gap_filled = gap_filled.withColumn(
        "month_start", explode(sequence("used_in", "until", expr("INTERVAL 1 MONTH")))
    )
    is_active_month = col("month_start") == col("used_in")
    query_count = col("query_count")
    previous_count = col("previous_count")
    month_window = Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("month_start")
    return (
        gap_filled.select(
            *TABLE_KEY_COLUMNS,
            "month_start",
            when(is_active_month, col("queries")).otherwise(0).alias("query_count"),
            when(is_active_month, col("users")).otherwise(0).alias("unique_users"),
        )
        .withColumn("previous_count", lag(query_count).over(month_window))
        .withColumn("growth", try_divide(query_count - previous_count, previous_count))
    )


def rolling_users(log: QueryLog, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Return exact rolling distinct user counts per table for each day it was accessed.

    Each daily access opens an interval that ends when the window expires or the same user next
    accesses the table. A user's intervals never overlap, so a running sum of +1/-1 deltas counts
    each user once without exploding an access into a row for every day it covers.
    """
    daily_accesses = (
        log.accesses(normalized_login())
        .select(*TABLE_KEY_COLUMNS, "user_email", day_of().alias("day"))
        .distinct()
    )
    next_access_day = lead("day").over(
        Window.partitionBy(*TABLE_KEY_COLUMNS, "user_email").orderBy("day")
    )
    user_delta = col("user_email").isNotNull().cast("int")
    count_columns = {days: f"users_{days}d" for days in window_days}

    start_event = struct(
        col("day").alias("query_date"),
        lit(True).alias("used"),
        *(user_delta.alias(name) for name in count_columns.values()),
    )
    end_events = (
        struct(
            least(date_add("day", expiry_days), "next_visit").alias("query_date"),
            lit(False).alias("used"),
            *(
                (-user_delta if days == expiry_days else lit(0)).alias(name)
                for days, name in count_columns.items()
            ),
        )
        for expiry_days in window_days
    )
    daily_deltas = (
        daily_accesses.withColumn("next_visit", next_access_day)
        .select(*TABLE_KEY_COLUMNS, inline(array(start_event, *end_events)))
        .groupBy(*TABLE_KEY_COLUMNS, "query_date")
        .agg(bool_or("used").alias("used"), *sum_columns(*count_columns.values()))
    )
    cumulative_window = Window.partitionBy(*TABLE_KEY_COLUMNS).orderBy("query_date")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_columns.values()}
    )
    return running_totals.where("used").drop("used")


def read_freshness(log: QueryLog) -> DataFrame:
    """Summarize, per table, the time between each read and the latest preceding write.

    This is an as-of join, partitioned by table and hour to limit skew from hot tables. A window
    finds the latest write within the hour, falling back to the last write from earlier hours.
    """
    events = materialize(
        log.touches()
        .groupBy(*TABLE_KEY_COLUMNS, to_micros("create_time").alias("at"))
        .agg(
            count_if(col("read_count") > 0).alias("reads"),
            bool_or(col("write_count") > 0).alias("written"),
        )
    ).withColumn("hour", floor_to_multiple(col("at"), MICROS_PER_HOUR))
    last_write = F.max(when(col("written"), col("at")))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_hours_window = (
        Window.partitionBy(*TABLE_KEY_COLUMNS)
        .orderBy("hour")
        .rowsBetween(*preceding_frame)
    )
    same_hour_window = (
        Window.partitionBy(*TABLE_KEY_COLUMNS, "hour")
        .orderBy("at")
        .rowsBetween(*preceding_frame)
    )

    prior_writes = (
        events.groupBy(*TABLE_KEY_COLUMNS, "hour")
        .agg(last_write.alias("last_write"))
        .select(
            *TABLE_KEY_COLUMNS,
            "hour",
            F.max("last_write").over(prior_hours_window).alias("inherited"),
        )
    )
    reads, age = col("reads"), col("age")
    reads_with_prior_write = total(when(age.isNotNull(), reads))
    return (
        events.withColumn("just_written", last_write.over(same_hour_window))
        .where(reads > 0)
        .join(prior_writes, [*TABLE_KEY_COLUMNS, "hour"])
        .withColumn("age", col("at") - coalesce("just_written", "inherited"))
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.sum(reads).alias("read_queries"),
            reads_with_prior_write.alias("aged_reads"),
            total(when(age > 7 * MICROS_PER_DAY, reads)).alias("reads_over_7d"),
            try_divide(
                F.sum(age / MICROS_PER_HOUR * reads), reads_with_prior_write
            ).alias("avg_age_hours"),
            (F.max(age) / MICROS_PER_HOUR).alias("max_age_hours"),
        )
    )


def performance_profile(log: QueryLog, usage: DataFrame) -> DataFrame:
    """Return latency, memory and failure rate per live table, including queries in any state."""
    live_tables = usage.where(is_live()).select(
        *TABLE_KEY_COLUMNS, F.round(priority_score(), 2).alias("priority_score")
    )
    queries = deduplicate_queries(
        log.queries,
        has_state("FAILED").alias("failed"),
        "wall_time_ms",
        "queued_time_ms",
        "peak_user_memory_bytes",
    )
    accesses = (
        log.tracked_tables()
        .select("query_id", *TABLE_KEY_COLUMNS)
        .join(queries, "query_id")
    )
    stats_by_latency = materialize(
        log.spread_by_touch(accesses)
        .distinct()
        .groupBy(*TABLE_KEY_COLUMNS, "wall_time_ms")
        .agg(
            count("*").alias("frequency"),
            count_if("failed").alias("failures"),
            count("queued_time_ms").alias("waits"),
            F.sum("queued_time_ms").alias("waited_ms"),
            F.max("peak_user_memory_bytes").alias("memory"),
        )
    )
    totals = stats_by_latency.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.sum("frequency").alias("query_count"),
        F.sum("failures").alias("failed_count"),
        try_divide(F.sum("waited_ms"), F.sum("waits")).alias("avg_queued_ms"),
        F.max("memory").alias("max_mem_bytes"),
    )
    percentiles = {"p50_wall_ms": 50, "p95_wall_ms": 95}
    return (
        live_tables.join(totals, TABLE_KEY_COLUMNS)
        .join(
            exact_percentiles(
                stats_by_latency, TABLE_KEY_COLUMNS, "wall_time_ms", percentiles
            ),
            TABLE_KEY_COLUMNS,
            "left",
        )
        .select(
            *live_tables.columns,
            "query_count",
            "failed_count",
            (col("failed_count") / col("query_count")).alias("failure_rate"),
            *percentiles,
            "avg_queued_ms",
            "max_mem_bytes",
        )
    )


def usage_across_platforms(
    logs: Mapping[str, QueryLog], main_platform: str = "main"
) -> DataFrame:
    """Aggregate usage by lowercased table name across the query logs of multiple engines."""

    def aggregate_by_user(platform: str) -> DataFrame:
        log = logs[platform]
        columns = ["query_id", "create_time", "user_email", *lowercase_table_columns()]
        return (
            log.spread_by_touch(log.accesses(normalized_login()).select(*columns))
            .distinct()
            .groupBy(*TABLE_KEY_COLUMNS, "user_email")
            .agg(count("*").alias("queries"), F.max(day_of()).alias("last_day"))
            .withColumn("platform", lit(platform))
        )

    main_last_day = when(col("platform") == main_platform, col("last_day"))
    return (
        reduce(DataFrame.unionByName, map(aggregate_by_user, logs))
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(
            F.sum("queries").alias("query_count"),
            count_distinct("user_email").alias("unique_users"),
            F.max("last_day").alias("last_accessed"),
            F.max(main_last_day).alias("main_last_accessed"),
            sort_array(collect_set("platform")).alias("platforms"),
        )
    )


def column_usage(column_reads: DataFrame) -> DataFrame:
    """Rank each table's columns by the number of queries that read them.

    ``column_reads`` must contain ``query_id``, ``usr``, the table key columns and ``column_names``.
    """
    # Emit an extra row per read with a null column name to get table-level query counts.
    columns = array_compact(coalesce("column_names", array()))
    exploded_reads = column_reads.withColumn(
        "entry", explode(concat(array(lit(None)), columns))
    )
    counts = materialize(
        exploded_reads.select(
            *TABLE_KEY_COLUMNS, lower("entry").alias("column_name"), "query_id", "usr"
        )
        .distinct()
        .groupBy(*TABLE_KEY_COLUMNS, "column_name")
        .agg(
            count("*").alias("query_count"), count_distinct("usr").alias("unique_users")
        )
    )
    is_table_total = col("column_name").isNull()
    query_count = col("query_count")
    totals = counts.where(is_table_total).select(
        *TABLE_KEY_COLUMNS, query_count.alias("all_queries")
    )
    order_by = [query_count.desc(), "column_name"]
    ranked = with_rank(
        counts.where(~is_table_total), TABLE_KEY_COLUMNS, order_by, "column_rank"
    )
    query_share = (query_count / col("all_queries")).alias("query_share")
    return lookup_join(ranked, totals, TABLE_KEY_COLUMNS).select(
        *counts.columns, query_share, "column_rank"
    )
