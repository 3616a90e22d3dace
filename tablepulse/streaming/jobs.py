"""Streaming job entry points. Each processes all available files and returns the stored result.

Rerunning a job with the same ``settings.output_dir`` resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings
from tablepulse.streaming.deliveries import listener_feed
from tablepulse.streaming.performance import performance_feed, queue_alert_feed
from tablepulse.streaming.sessions import session_feed
from tablepulse.streaming.usage import table_usage_feed, user_access_feed


def stream_user_access(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update access counts per table, login and client."""
    workspace = Workspace(spark, data_dir, settings)
    queries = workspace.sources.stream("completed_queries")
    read_query_tables = partial(workspace.sources.open, "query_tables")
    folder = workspace.output / "live_user_access"
    return user_access_feed(
        queries, read_query_tables, folder, settings.noise
    ).catch_up()


def stream_table_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update each table's last read, last write and freshness from the query and access streams."""
    workspace = Workspace(spark, data_dir, settings)
    queries, accesses = map(
        workspace.sources.stream, ("completed_queries", "query_tables")
    )
    folder = workspace.output / "live_table_usage"
    return table_usage_feed(
        queries, accesses, folder, settings.noise, settings.run_date
    ).catch_up()


def stream_query_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update daily query performance metrics."""
    workspace = Workspace(spark, data_dir, settings)
    queries = workspace.sources.stream("completed_queries")
    return performance_feed(
        queries, workspace.output / "live_query_performance"
    ).catch_up()


def stream_queue_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update alerts for one-hour windows in which a resource group had a queue backlog."""
    workspace = Workspace(spark, data_dir, settings)
    queries = workspace.sources.stream("completed_queries")
    return queue_alert_feed(queries, workspace.output / "queue_alerts").catch_up()


def stream_user_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally sessionize each login's queries."""
    workspace = Workspace(spark, data_dir, settings)
    queries = workspace.sources.stream("completed_queries")
    return (
        session_feed(queries, workspace.output / "user_sessions")
        .catch_up()
        .drop("end_month")
    )


def stream_listener_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load listener events into query and access tables, and return running ingestion counts."""
    workspace = Workspace(spark, data_dir, settings)
    events = workspace.sources.stream("listener_events")
    return listener_feed(events, workspace.output / "live_listener_events").catch_up()
