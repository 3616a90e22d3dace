"""Jobs that run each predictive model on an input directory.

The jobs hold out the last full month before the run date so that predictions can be compared with
actuals. To predict future periods, call the underlying functions with today as the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tablepulse.learning import dormancy, forecast, queries, recommendations, segments
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def table_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend ten tables that each user has not read yet but is likely to need."""
    log, (cutoff, _) = Workspace(
        spark, data_dir, settings
    ).log, _last_full_month_bounds(settings)
    return recommendations.recommend_tables(log, settings.logins, cutoff)


def table_dormancy_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each table's probability of being used again within a month."""
    return dormancy.predict_table_usage(
        Workspace(spark, data_dir, settings).log, *_last_full_month_bounds(settings)
    )


def query_runtime_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict wall time from submission-time features to identify expensive queries early."""
    log = Workspace(spark, data_dir, settings).log_with(
        *queries.REQUIRED_COLUMNS, "wall_time_ms"
    )
    return queries.predict_runtimes(log, _last_full_month_bounds(settings)[0])


def query_failure_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each query's failure probability from submission-time features."""
    log = Workspace(spark, data_dir, settings).log_with(*queries.REQUIRED_COLUMNS)
    return queries.predict_failures(log, _last_full_month_bounds(settings)[0])


def user_workload_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster logins into five workload segments for tailoring context and resource groups."""
    return segments.segment_logins(Workspace(spark, data_dir, settings).log)


def capacity_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast one month of daily query volume per resource group for capacity planning."""
    workspace = Workspace(spark, data_dir, settings)
    return forecast.forecast_volume(
        workspace.queries, *_last_full_month_bounds(settings)
    )


def _last_full_month_bounds(settings: Settings) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates of the last full month."""
    end = settings.run_date.replace(day=1)
    return (end - timedelta(days=1)).replace(day=1), end
