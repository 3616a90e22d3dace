"""Resource group capacity reports. Queries are deduplicated, so each is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from tablepulse.functions.general import named, sum_columns, total
from tablepulse.functions.labels import normalized_login, resource_group
from tablepulse.functions.measures import has_state, queue_counters
from tablepulse.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    day_of,
    floor_to_multiple,
    from_micros,
    to_micros,
)
from tablepulse.models.log import deduplicate_queries
from tablepulse.operators.percentiles import exact_percentiles, nearest_rank
from tablepulse.sources.scratch import materialize


def hourly_queue_pressure(queries: DataFrame) -> DataFrame:
    """Aggregate queue and CPU time per resource group and hour, with the top login by CPU time."""
    hour = from_micros(floor_to_multiple(to_micros("create_time"), MICROS_PER_HOUR))
    group_keys = ["resource_group_id", "hour_start"]
    group_exprs = [resource_group(), hour.alias("hour_start")]
    deduped = materialize(
        deduplicate_queries(
            queries, *group_exprs, normalized_login(), "queued_time_ms", "cpu_time_ms"
        )
    )

    counters = {"query_count": count("*"), **queue_counters()}
    user = col("user_email")
    top_cpu_user = min_by(user, struct(user.isNull(), -col("sum_cpu_ms"), user))
    hourly_load = (
        deduped.groupBy(*group_keys, "user_email")
        .agg(*named(counters), total("cpu_time_ms").alias("sum_cpu_ms"))
        .groupBy(*group_keys)
        .agg(*sum_columns(*counters, "sum_cpu_ms"), top_cpu_user.alias("heaviest_user"))
    )
    queue_histogram = deduped.groupBy(*group_keys, "queued_time_ms").agg(
        count("*").alias("frequency")
    )
    queue_p95 = exact_percentiles(
        queue_histogram, group_keys, "queued_time_ms", {"p95_queued_ms": 95}
    )
    hourly_stats = hourly_load.join(queue_p95, group_keys, "left")
    return hourly_stats.select(
        *group_keys, *counters, "p95_queued_ms", "sum_cpu_ms", "heaviest_user"
    )


def peak_concurrency(queries: DataFrame) -> DataFrame:
    """Return peak query concurrency per resource group and day, and when it was first reached.

    The running sum of start and end events is partitioned by minute, then offset by the net change
    of the day's earlier minutes. This avoids sorting a busy group's whole day in a single task.
    """
    start = col("start")
    end = col("end")
    day_start = col("midnight")
    day_starts = sequence(
        floor_to_multiple(start, MICROS_PER_DAY), end - 1, lit(MICROS_PER_DAY)
    )
    boundary_events = array(
        struct(greatest(start, day_start).alias("at"), lit(1).alias("change")),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    day_keys = ["resource_group_id", "midnight"]
    timed_queries = queries.where(col("wall_time_ms") > 0).withColumn(
        "start", to_micros("create_time")
    )
    deltas = (
        deduplicate_queries(timed_queries, resource_group(), "start", "wall_time_ms")
        .withColumn("end", start + col("wall_time_ms") * 1000)
        .withColumn("midnight", explode(day_starts))
        .select(*day_keys, inline(boundary_events))
        .where(col("at") < day_start + MICROS_PER_DAY)
        .groupBy(*day_keys, "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("queries"),
        )
        .withColumn("minute", floor_to_multiple(col("at"), MICROS_PER_MINUTE))
    )

    peak_aggs = [
        F.sum("queries").alias("queries"),
        F.max("level").alias("level"),
        min_by("at", struct(-col("level"), "at")).alias("at"),
    ]
    net_change = F.sum("change")
    minute_window = Window.partitionBy(*day_keys, "minute").orderBy("at")
    minute_offset = net_change.over(
        Window.partitionBy(*day_keys).orderBy("minute")
    ) - col("change")
    return (
        deltas.withColumn("level", net_change.over(minute_window))
        .groupBy(*day_keys, "minute")
        .agg(*peak_aggs, net_change.alias("change"))
        .withColumn("level", col("level") + minute_offset)
        .groupBy(*day_keys)
        .agg(*peak_aggs)
        .select(
            "resource_group_id",
            from_micros(day_start).cast("date").alias("date"),
            col("queries").alias("query_count"),
            col("level").alias("peak_queries"),
            from_micros(col("at")).alias("peak_at"),
        )
    )


def latency_regressions(
    queries: DataFrame,
    baseline_days: int = 28,
    min_days: int = 7,
    min_queries: int = 5,
    slowdown_factor: float = 2,
) -> DataFrame:
    """Compare each resource group's daily median latency with the median of prior daily medians.

    Args:
        baseline_days: Length of the trailing baseline window, in calendar days.
        min_days: Minimum number of days with queries in the window to compute a baseline.
        min_queries: Minimum number of queries for a day to be flagged.
        slowdown_factor: Multiple of the baseline that a day's median must exceed to be flagged.
    """
    group_keys = ["resource_group_id", "date"]
    timed_queries = queries.where(
        has_state("FINISHED") & col("wall_time_ms").isNotNull()
    )
    latency_histogram = materialize(
        deduplicate_queries(
            timed_queries, resource_group(), day_of().alias("date"), "wall_time_ms"
        )
        .groupBy(*group_keys, "wall_time_ms")
        .agg(count("*").alias("frequency"))
    )
    daily_counts = latency_histogram.groupBy(*group_keys).agg(
        F.sum("frequency").alias("query_count")
    )
    daily_medians = exact_percentiles(
        latency_histogram, group_keys, "wall_time_ms", {"median_wall_ms": 50}
    )
    daily_stats = daily_counts.join(daily_medians, group_keys)

    date_window = Window.partitionBy("resource_group_id").orderBy(unix_date("date"))
    prior_medians = collect_list("median_wall_ms").over(
        date_window.rangeBetween(-baseline_days, -1)
    )
    prior_day_count = size("earlier")
    baseline_median = element_at(
        "earlier", nearest_rank(prior_day_count, 50).cast("int")
    )
    exceeds_threshold = col("median_wall_ms") > col("baseline_ms") * slowdown_factor
    is_regression = coalesce(
        exceeds_threshold & (col("query_count") >= min_queries), lit(False)
    )
    return (
        daily_stats.withColumn("earlier", sort_array(prior_medians))
        .select(
            *daily_stats.columns,
            when(prior_day_count >= min_days, baseline_median).alias("baseline_ms"),
        )
        .withColumn("is_regression", is_regression)
    )
