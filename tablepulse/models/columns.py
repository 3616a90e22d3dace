"""Schemas of the stored models. Descriptions are persisted as column comments."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_FLAG = BooleanType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, data_type, comment in columns
        ]
    )


_TABLE_FIELDS = (
    ("catalog_name", _TEXT, "Catalog, as the log spells it."),
    ("schema_name", _TEXT, "Schema, as the log spells it."),
    ("table_name", _TEXT, "Table or view, as the log spells it."),
)
_CALLER_FIELDS = (
    ("user_email", _TEXT, "Login in lower case."),
    ("source", _TEXT, "Client that sent the queries; <unknown> if it gave no name."),
)
_ACCESS_DATE_FIELDS = (
    ("first_accessed", _DATE, "Day of the first access counted."),
    ("last_accessed", _DATE, "Day of the latest access counted."),
)
_READ_WRITE_FIELDS = (
    ("write_count", _COUNT, "Accesses that wrote; one query can have several."),
    ("read_count", _COUNT, "Accesses that read; one query can have several."),
)
_PERSON_FIELDS = (
    ("user_type", _TEXT, "Kind of login: human, service_account or system."),
    (
        "employee_name",
        _TEXT,
        "Name on the HR record behind the login, if one was found.",
    ),
    ("job_title", _TEXT, "Title on that record."),
    ("cost_center", _TEXT, "Team on that record."),
    (
        "cost_center_hierarchy",
        _TEXT,
        "Path from division to team, separated by slashes.",
    ),
    (
        "roles",
        ArrayType(_TEXT),
        "Names of the login's roles, sorted; null without any.",
    ),
)

TABLE_USAGE = _schema(
    *_TABLE_FIELDS,
    *_ACCESS_DATE_FIELDS,
    (
        "total_query_count",
        _COUNT,
        "Distinct queries, as of the run that first saw the table.",
    ),
    ("unique_users", _COUNT, "Distinct logins behind those queries."),
    *_READ_WRITE_FIELDS,
    ("total_bytes_scanned", _COUNT, "Bytes that those queries scanned in the table."),
    ("total_rows_scanned", _COUNT, "Rows that those queries scanned in the table."),
    ("days_since_last_access", _COUNT, "Idle days on the day of the latest run."),
    (
        "usage_status",
        _TEXT,
        "active; past 30, 90 and 180 idle days low_usage, unused, stale.",
    ),
    ("table_exists", _FLAG, "The catalog listing of the run's day holds the table."),
    ("removed_at", _DATE, "Day of the run that first missed it in a verified catalog."),
    ("is_dbt_model", _FLAG, "A dbt model builds the table."),
    ("dbt_unique_id", _TEXT, "Id of that model."),
    ("dbt_materialization", _TEXT, "How that model is built."),
    ("dbt_owner", _TEXT, "Who answers for that model."),
    ("dbt_tags", _TEXT, "Tags of that model, as uploaded."),
    ("dbt_path", _TEXT, "File that defines that model."),
    ("dbt_package", _TEXT, "Package that holds that model."),
)

USER_ACCESS = _schema(
    *_TABLE_FIELDS,
    *_CALLER_FIELDS,
    *_ACCESS_DATE_FIELDS,
    (
        "last_accessed_ts",
        _TIME,
        "Time of the latest access; the next run starts at the greatest.",
    ),
    ("query_count", _COUNT, "Distinct queries of this login and client on the table."),
    *_READ_WRITE_FIELDS,
    ("bytes_scanned", _COUNT, "Bytes that those queries scanned in the table."),
    ("rows_scanned", _COUNT, "Rows that those queries scanned in the table."),
    *_PERSON_FIELDS,
)

QUERY_PERFORMANCE = _schema(
    ("date", _DATE, "Day on which the queries were submitted."),
    *_CALLER_FIELDS,
    ("resource_group_id", _TEXT, "Queue that ran them; (unassigned) if none."),
    ("query_count", _COUNT, "Distinct queries in any state."),
    ("successful_count", _COUNT, "Log rows in state FINISHED."),
    (
        "failed_count",
        _COUNT,
        "Log rows in state FAILED; cancelled ones count in neither.",
    ),
    ("sum_wall_ms", _COUNT, "Elapsed milliseconds, queueing included."),
    ("sum_cpu_ms", _COUNT, "Processor milliseconds."),
    ("sum_queued_ms", _COUNT, "Milliseconds of waiting in the queue."),
    ("sum_bytes_scanned", _COUNT, "Bytes read."),
    ("sum_output_bytes", _COUNT, "Bytes returned."),
    ("sum_rows_scanned", _COUNT, "Rows read."),
    ("max_wall_ms", _COUNT, "Elapsed milliseconds of the slowest query."),
    ("max_mem_bytes", _COUNT, "Greatest peak memory of a query."),
    ("max_task_mem_bytes", _COUNT, "Greatest peak memory of a single task."),
    ("max_queued_ms", _COUNT, "Longest wait in the queue."),
    ("sum_splits", _COUNT, "Units of work completed."),
    ("max_splits", _COUNT, "Most units of work in one query."),
    ("p50_wall_ms", _COUNT, "Elapsed time that half of the queries stay within."),
    ("p95_wall_ms", _COUNT, "Elapsed time that 95% stay within."),
    ("p99_wall_ms", _COUNT, "Elapsed time that 99% stay within."),
    ("p50_mem_bytes", _COUNT, "Peak memory that half of the queries stay within."),
    ("p95_mem_bytes", _COUNT, "Peak memory that 95% stay within."),
    ("p99_mem_bytes", _COUNT, "Peak memory that 99% stay within."),
    ("p95_queued_ms", _COUNT, "Wait that 95% stay within."),
    ("queries_queued_over_1s", _COUNT, "Log rows that waited more than a second."),
    ("queries_queued_over_10s", _COUNT, "Log rows that waited more than ten seconds."),
    ("first_seen_ts", _TIME, "Submission of the first query."),
    ("last_seen_ts", _TIME, "Submission of the last query."),
    *_PERSON_FIELDS,
)
