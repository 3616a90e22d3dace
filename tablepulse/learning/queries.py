"""Predict query runtime and failure from features available at submission.

The categorical features (login, client, queue, hour, statement pattern and tables) are
target-encoded and passed to a linear model. This keeps the model small regardless of login and
table cardinality, and gives unseen categories a neutral encoding.

Encodings use only labels from earlier months. This also applies to training queries, which
prevents target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    hour,
    least,
    length,
    lit,
    log1p,
    lower,
    posexplode,
    weekday,
    when,
    xxhash64,
)

from tablepulse.functions.measures import has_state
from tablepulse.functions.statements import normalize_statement
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import day_of, month_of
from tablepulse.learning.regression import fit_mean_model, fit_probability_model
from tablepulse.models.log import QueryLog, deduplicate_queries
from tablepulse.sources.scratch import materialize, materialize_with_metrics

# Query columns needed for feature extraction, in addition to the default ones.
REQUIRED_COLUMNS = ["resource_group_id", "query_text"]

_CATEGORICAL_FEATURES = ["login", "client", "queue", "hour", "pattern"]
_FEATURES = [
    *_CATEGORICAL_FEATURES,
    "worst_table",
    "average_table",
    "table_count",
    "text_length",
]

# Cap extrapolated log-scale predictions so that exponentiation cannot overflow.
_MAX_LOG_MS = 44.0


def predict_runtimes(log: QueryLog, cutoff: date) -> DataFrame:
    """Return predicted and actual wall time for each finished query from ``cutoff`` onward."""
    wall_time_ms = col("wall_time_ms")
    finished_log = log.where(has_state("FINISHED") & (wall_time_ms >= 0))
    training_data, scoring_data = _build_features(
        finished_log, cutoff, wall_time_ms, log1p("outcome"), caution=5
    )
    predicted_log_ms = least(
        greatest(fit_mean_model(training_data, _FEATURES), lit(0.0)), lit(_MAX_LOG_MS)
    )
    return scoring_data.select(
        "query_id",
        col("outcome").alias("wall_time_ms"),
        F.round(expm1(predicted_log_ms), 3).alias("predicted_wall_ms"),
    )


def predict_failures(log: QueryLog, cutoff: date) -> DataFrame:
    """Return the failure probability and actual outcome for each query from ``cutoff`` onward."""
    label = col("outcome").cast("double")
    training_data, scoring_data = _build_features(
        log, cutoff, has_state("FAILED"), label, caution=30
    )
    failure_probability = F.round(fit_probability_model(training_data, _FEATURES), 6)
    return scoring_data.select(
        "query_id",
        col("outcome").alias("failed"),
        failure_probability.alias("failure_probability"),
    )


def _build_features(
    log: QueryLog, cutoff: date, outcome: Column, label: Column, caution: int
) -> tuple[DataFrame, DataFrame]:
    """Build query features and split them at ``cutoff`` into labeled training and scoring sets.

    ``caution`` is the target encoding's smoothing weight: the number of pseudo-observations at the
    global mean added to each category.
    """
    category_hashes = array(
        xxhash64(lower("usr")),
        xxhash64(lower("source")),
        xxhash64("resource_group_id"),
        xxhash64("resource_group_id", hour("create_time"), weekday(day_of()) >= 5),
        xxhash64(normalize_statement()),
    )
    queries = deduplicate_queries(
        log.queries,
        outcome.alias("outcome"),
        when(day_of() < cutoff, month_of()).otherwise(cutoff).alias("period"),
        log1p(coalesce(length("query_text"), lit(0))).alias("text_length"),
        category_hashes.alias("traits"),
    )
    is_before_cutoff = col("period") < cutoff
    queries, metrics = materialize_with_metrics(
        queries.withColumn("label", when(is_before_cutoff, label)), mean=avg("label")
    )

    query_columns = ["query_id", "outcome", "period", "text_length", "label"]
    table_feature_index = len(_CATEGORICAL_FEATURES)
    table_categories = log.query_tables.select(
        "query_id",
        lit(table_feature_index).alias("kind"),
        xxhash64(*TABLE_KEY_COLUMNS, "is_output").alias("trait"),
    )
    query_categories = queries.select(
        *query_columns, posexplode("traits").alias("kind", "trait")
    )
    query_categories = query_categories.unionByName(
        queries.drop("traits").join(table_categories, "query_id").distinct()
    )

    def get_encoding(feature_index: int) -> Column:
        return when(col("kind") == feature_index, col("effect"))

    encodings = _compute_target_encodings(
        query_categories, metrics["mean"] or 0.0, caution
    )
    features = materialize(
        query_categories.join(encodings, ["kind", "trait", "period"])
        .groupBy(*query_columns)
        .agg(
            *(
                F.max(get_encoding(index)).alias(name)
                for index, name in enumerate(_CATEGORICAL_FEATURES)
            ),
            F.max(get_encoding(table_feature_index)).alias("worst_table"),
            avg(get_encoding(table_feature_index)).alias("average_table"),
            log1p(count(get_encoding(table_feature_index))).alias("table_count"),
        )
        .fillna(0.0, _FEATURES)
    )
    return features.where(is_before_cutoff), features.where(~is_before_cutoff)


def _compute_target_encodings(
    query_categories: DataFrame, global_mean: float, caution: int
) -> DataFrame:
    """Encode each category and period as earlier labels' smoothed deviation from the mean."""
    period_stats = query_categories.groupBy("kind", "trait", "period").agg(
        F.sum(col("label") - global_mean).alias("excess"),
        count("label").alias("queries"),
    )
    history_window = (
        Window.partitionBy("kind", "trait")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    encoding = F.sum("excess").over(history_window) / (
        F.sum("queries").over(history_window) + caution
    )
    return period_stats.select(
        "kind", "trait", "period", coalesce(encoding, lit(0.0)).alias("effect")
    )
