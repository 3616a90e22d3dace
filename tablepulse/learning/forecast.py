"""Forecast daily query volume per resource group."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from tablepulse.functions.labels import resource_group
from tablepulse.functions.times import day_of, timestamp_ntz_literal
from tablepulse.models.log import deduplicate_queries
from tablepulse.sources.scratch import materialize

# Ridge penalty in days squared. Halves a trend fitted on four weeks of data, but has little effect
# on one fitted on several months.
_TREND_PENALTY = 1700.0


def forecast_volume(
    queries: DataFrame, cutoff: date, end: date, half_life_days: int = 90
) -> DataFrame:
    """Return daily forecast and actual counts in ``[cutoff, end)`` for each group with history.

    Each weekday has its own level, and all share one growth rate. The rate is fitted within
    weekdays so that weekly seasonality is not mistaken for a trend. Observation weights decay
    exponentially, halving every ``half_life_days``.
    """
    group_key = "resource_group_id"
    queries = queries.where(col("create_time") < timestamp_ntz_literal(end))
    daily_counts = materialize(
        deduplicate_queries(queries, resource_group(), day_of().alias("date"))
        .groupBy(group_key, "date")
        .agg(count("*").alias("actual_queries"))
    )
    is_before_cutoff = col("date") < cutoff
    date_spine = (
        daily_counts.where(is_before_cutoff)
        .select(
            group_key, daily_counts.select(F.min("date")).scalar().alias("first_day")
        )
        .distinct()
        .select(
            group_key,
            explode(sequence("first_day", lit(end - timedelta(1)))).alias("date"),
        )
    )
    time_series = date_spine.join(daily_counts, [group_key, "date"], "left").fillna(0)

    # Each group has one row per day, so the date range bounds the window partition size.
    group_window = Window.partitionBy(group_key)
    weekday_window = Window.partitionBy(group_key, weekday("date"))
    x = datediff("date", lit(cutoff)).cast("double")
    y = col("actual_queries")
    weight = when(is_before_cutoff, F.pow(2.0, x / half_life_days))

    def weighted_mean(value: Column, window: WindowSpec = group_window) -> Column:
        return try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    time_series = time_series.withColumns(
        {
            "level": coalesce(weighted_mean(y, weekday_window), weighted_mean(y)),
            "offset": x - coalesce(weighted_mean(x, weekday_window), weighted_mean(x)),
        }
    )
    level, offset = col("level"), col("offset")
    penalized_sum_squares = F.sum(weight * level * offset * offset).over(
        group_window
    ) + _TREND_PENALTY * weighted_mean(y)
    growth_rate = try_divide(
        F.sum(weight * offset * y).over(group_window), penalized_sum_squares
    )
    forecast = F.round(greatest(level * (1 + growth_rate * offset), lit(0.0)), 6)
    return (
        time_series.withColumn("forecast_queries", forecast)
        .where(~is_before_cutoff)
        .drop("level", "offset")
    )
