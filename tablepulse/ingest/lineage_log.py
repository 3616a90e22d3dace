"""Normalize a lake engine's lineage log, which has one row per statement, source and target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, lower, struct

from tablepulse.functions.general import any_null
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, prefixed_table_columns
from tablepulse.ingest.normalized import NormalizedLog


def normalize(lineage_pairs: DataFrame) -> NormalizedLog:
    """Convert source-target pairs into deduplicated reads and writes for each statement."""
    is_missing_id = col("statement_id").isNull()
    valid_pairs = lineage_pairs.where(~is_missing_id).withColumnRenamed(
        "statement_id", "query_id"
    )
    queries = valid_pairs.groupBy("query_id").agg(
        F.min("event_time").alias("create_time"),
        F.min(lower("created_by")).alias("usr"),
    )
    access_structs = array(
        _access_struct("source", is_output=False),
        _access_struct("target", is_output=True),
    )
    accesses = (
        valid_pairs.select("query_id", inline(access_structs))
        .where(~any_null(TABLE_KEY_COLUMNS))
        .distinct()
    )
    quarantine = lineage_pairs.where(is_missing_id).withColumn(
        "reason", lit("no_statement_id")
    )
    return NormalizedLog(queries, accesses, quarantine)


def _access_struct(prefix: str, is_output: bool) -> Column:
    key_columns = (
        col(column).alias(name)
        for column, name in zip(prefixed_table_columns(prefix), TABLE_KEY_COLUMNS)
    )
    return struct(*key_columns, lit(is_output).alias("is_output"))
