"""Normalize a job service's hourly log exports, where a job can appear as both running and done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    lower,
    struct,
    transform,
    when,
)

from tablepulse.functions.general import any_null
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.ingest.normalized import NormalizedLog
from tablepulse.operators.ranking import first_per_group


def normalize(exports: DataFrame) -> NormalizedLog:
    """Return the jobs whose latest exported state is ``DONE``, with their table reads and writes.

    Datasets whose names start with an underscore hold temporary results and are excluded.
    """
    latest_exports = first_per_group(exports, ["job_id"], [desc("exported_at")])
    completed_jobs = latest_exports.where(col("job_state") == "DONE").withColumnRenamed(
        "job_id", "query_id"
    )

    error = col("error_result")
    state = when(error.isNull(), "FINISHED").when(
        error["reason"] == "stopped", "CANCELED"
    )
    queries = completed_jobs.select(
        "query_id",
        col("creation_time").alias("create_time"),
        col("exported_at").alias("logged_at"),
        lower("user_email").alias("usr"),
        state.otherwise("FAILED").alias("query_state"),
        col("total_bytes_processed").alias("total_bytes"),
    )

    reads = transform(
        "referenced_tables", lambda table: _access_struct(table, is_output=False)
    )
    writes = array(_access_struct(col("destination_table"), is_output=True))
    access_structs = array_distinct(coalesce(concat(reads, writes), writes))
    accesses = completed_jobs.select("query_id", inline(access_structs)).where(
        ~any_null(TABLE_KEY_COLUMNS) & ~col("schema_name").startswith("_")
    )
    return NormalizedLog(queries, accesses)


def _access_struct(table: Column, is_output: bool) -> Column:
    field_mapping = zip(("project_id", "dataset_id", "table_id"), TABLE_KEY_COLUMNS)
    key_cols = (table[field].alias(name) for field, name in field_mapping)
    return struct(*key_cols, lit(is_output).alias("is_output"))
