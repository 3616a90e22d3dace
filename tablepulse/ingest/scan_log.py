"""Normalize a warehouse's statement log and per-slice scan log, which references tables by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lower, struct

from tablepulse.functions.general import any_null, first_matching_label, sum_columns
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.ingest.normalized import NormalizedLog
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize

READ_STEPS = ["scan"]
WRITE_STEPS = ["insert", "delete"]

_ACCESS_KEY_COLUMNS = ["statement_id", "table_id", "is_output"]


def normalize(
    statements: DataFrame, slices: DataFrame, table_dictionary: DataFrame
) -> NormalizedLog:
    """Build one access per statement, table and direction, using point-in-time table names.

    Slices are aggregated before joining. They are quarantined if their statement is unknown or
    their table ID has no fully qualified name as of the statement's start time.
    """
    query_state = first_matching_label(
        {"FAILED": col("aborted"), "FINISHED": ~col("aborted")}
    )
    query_id = col("statement_id").cast("string").alias("query_id")
    queries = statements.select(
        query_id,
        col("started_at").alias("create_time"),
        lower("user_name").alias("usr"),
        col("client_name").alias("source"),
        query_state.alias("query_state"),
    ).distinct()

    step_kind = col("step_kind")
    started_at = col("started_at")
    slices = slices.where(step_kind.isin(READ_STEPS + WRITE_STEPS))
    slices = slices.withColumn("is_output", step_kind.isin(WRITE_STEPS))
    in_validity_interval = (started_at >= col("valid_from")) & ~(
        started_at >= col("until")
    ).eqNullSafe(True)
    rejection_rules = {
        "unknown_statement": started_at.isNull(),
        "unknown_table_id": col("valid_from").isNull(),
        "incomplete_name": any_null(TABLE_KEY_COLUMNS),
    }
    enriched_accesses = materialize(
        slices.distinct()
        .groupBy(*_ACCESS_KEY_COLUMNS)
        .agg(
            F.sum("byte_count").alias("physical_bytes"),
            F.sum("row_count").alias("physical_rows"),
        )
        .join(
            statements.select("statement_id", started_at).distinct(),
            "statement_id",
            "left",
        )
        .join(
            _build_name_intervals(table_dictionary),
            (col("table_id") == col("named_id")) & in_validity_interval,
            "left",
        )
        .withColumn("reason", first_matching_label(rejection_rules))
    )
    is_resolved = col("reason").isNull()
    grouped_accesses = enriched_accesses.where(is_resolved).groupBy(
        query_id, *TABLE_KEY_COLUMNS, "is_output"
    )
    unresolved_keys = materialize(
        enriched_accesses.where(~is_resolved).select(*_ACCESS_KEY_COLUMNS, "reason")
    )
    quarantine = lookup_join(
        slices, unresolved_keys, _ACCESS_KEY_COLUMNS, "inner"
    ).distinct()
    return NormalizedLog(
        queries,
        grouped_accesses.agg(*sum_columns("physical_bytes", "physical_rows")),
        quarantine,
    )


def _build_name_intervals(table_dictionary: DataFrame) -> DataFrame:
    """Build name validity intervals per ``named_id``, dropping entries with an unchanged name."""
    entries = table_dictionary.select(
        col("table_id").alias("named_id"),
        "valid_from",
        col("database_name").alias("catalog_name"),
        "schema_name",
        "table_name",
    ).distinct()
    history_window = Window.partitionBy("named_id").orderBy("valid_from")
    qualified_name = struct(*TABLE_KEY_COLUMNS)
    return materialize(
        entries.withColumn(
            "renames",
            ~qualified_name.eqNullSafe(lag(qualified_name).over(history_window)),
        )
        .where("renames")
        .select(
            *entries.columns, lead("valid_from").over(history_window).alias("until")
        )
    )
