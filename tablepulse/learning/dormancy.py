"""Predict whether a table will be used again, a more precise cleanup signal than idle days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log1p, when

from tablepulse.functions.general import total
from tablepulse.functions.measures import idle_days
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import day_of, timestamp_ntz_literal
from tablepulse.learning.regression import fit_probability_model
from tablepulse.models.log import QueryLog
from tablepulse.operators.spreading import spread
from tablepulse.sources.scratch import materialize

_RECENT_DAYS = (7, 30, 90)
_COUNT_COLUMNS = [
    "past_queries",
    "idle_days",
    "age",
    "days_used",
    *(f"used_in_{n}" for n in _RECENT_DAYS),
]
_FEATURES = [f"log_{name}" for name in _COUNT_COLUMNS]


def predict_table_usage(log: QueryLog, cutoff: date, end: date) -> DataFrame:
    """Return each table's probability of use in ``[cutoff, end)`` and the actual outcome.

    Only tables seen before ``cutoff`` are scored. Training labels come from the preceding period
    of the same length.
    """
    log = log.where(col("create_time") < timestamp_ntz_literal(end))
    daily_keys = [*TABLE_KEY_COLUMNS, "day"]
    accesses = spread(
        log.touches().select(*TABLE_KEY_COLUMNS, day_of().alias("day")),
        daily_keys,
        log.access_count,
    )
    daily_usage = materialize(
        accesses.groupBy(*daily_keys).agg(count("*").alias("queries"))
    )
    training_features = _build_features_as_of(
        daily_usage, cutoff - (end - cutoff), cutoff
    )
    training_data = materialize(
        training_features.withColumn("label", col("used_again").cast("double"))
    )
    use_probability = F.round(fit_probability_model(training_data, _FEATURES), 6).alias(
        "use_probability"
    )
    scoring_data = _build_features_as_of(daily_usage, cutoff, end)
    return scoring_data.select(
        *TABLE_KEY_COLUMNS, "past_queries", "idle_days", "used_again", use_probability
    )


def _build_features_as_of(daily_usage: DataFrame, cutoff: date, end: date) -> DataFrame:
    days_ago = idle_days("day", cutoff)
    is_before_cutoff = days_ago > 0
    table_stats = daily_usage.groupBy(*TABLE_KEY_COLUMNS).agg(
        total(when(is_before_cutoff, col("queries"))).alias("past_queries"),
        F.min(when(is_before_cutoff, days_ago)).alias("idle_days"),
        F.max(days_ago).alias("age"),
        count_if(is_before_cutoff).alias("days_used"),
        *(
            count_if(days_ago.between(1, days)).alias(f"used_in_{days}")
            for days in _RECENT_DAYS
        ),
        bool_or(~is_before_cutoff & (col("day") < end)).alias("used_again"),
    )
    known_tables = table_stats.where(col("past_queries") > 0)
    return known_tables.withColumns(
        {feature: log1p(name) for feature, name in zip(_FEATURES, _COUNT_COLUMNS)}
    )
