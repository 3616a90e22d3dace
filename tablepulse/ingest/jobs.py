"""Jobs that ingest another engine's log into query, access and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.ingest import (
    access_history,
    job_history,
    lineage_log,
    listener,
    scan_log,
)
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def listener_event_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest a query listener's JSON events and quarantine invalid deliveries."""
    workspace = Workspace(spark, data_dir, settings)
    log = listener.normalize(workspace.sources["listener_events"])
    return listener.flatten_events(log.store(workspace.output / "listener_events"))


def normalize_access_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest a warehouse's nested access log and quarantine unparseable object names."""
    workspace = Workspace(spark, data_dir, settings)
    log = access_history.normalize(workspace.sources["access_history"])
    accesses = log.store(workspace.output / "access_history").access_rows(
        "create_time", "usr"
    )
    return accesses.select(
        "query_id", "is_output", "object_no", "create_time", "usr", *TABLE_KEY_COLUMNS
    )


def normalize_job_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest finished jobs from a job service's repeated exports."""
    workspace = Workspace(spark, data_dir, settings)
    log = job_history.normalize(workspace.sources["job_history"])
    stored_log = log.store(workspace.output / "job_history")
    return stored_log.access_rows("create_time", "usr", "query_state")


def normalize_lineage_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest a lineage log of source-target pairs and quarantine rows with no statement ID."""
    workspace = Workspace(spark, data_dir, settings)
    log = lineage_log.normalize(workspace.sources["lineage_log"])
    return log.store(workspace.output / "lineage_log").access_rows("create_time", "usr")


def normalize_scan_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest statement and scan logs, resolve table IDs and quarantine unresolved steps."""
    workspace = Workspace(spark, data_dir, settings)
    inputs = (
        workspace.sources[name]
        for name in ("statement_log", "scan_log", "table_dictionary")
    )
    stored_log = scan_log.normalize(*inputs).store(workspace.output / "scan_log")
    query_columns = ["create_time", "usr", "source", "query_state"]
    return stored_log.access_rows(*query_columns).select(
        "query_id",
        *TABLE_KEY_COLUMNS,
        "is_output",
        *query_columns,
        "physical_bytes",
        "physical_rows",
    )
