"""Tests for reading and validating input tables."""

from datetime import datetime

import pytest

from tablepulse import Settings
from tablepulse.cli import JOBS
from tablepulse.sources.inputs import SourceError, Sources
from tests.support import (
    access,
    configured,
    listed,
    collect_sorted,
    query,
    write_inputs,
)

REQUIRED_COLUMNS = ["query_id", "create_time"]
ZONED_TIMESTAMP_SQL = (
    "SELECT 1 AS query_id, TIMESTAMP '2025-03-09 07:30:00+05:00' AS create_time"
)
EXPECTED_UTC_ROWS = [(1, datetime(2025, 3, 9, 2, 30))]


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_reads_parquet_with_zoned_timestamps_and_narrow_integers(
    spark, tmp_path, encoding
):
    with configured(spark, {"spark.sql.parquet.outputTimestampType": encoding}):
        spark.sql(ZONED_TIMESTAMP_SQL).write.parquet(
            str(tmp_path / "completed_queries.parquet")
        )
    sources = Sources(spark, str(tmp_path))
    assert (
        collect_sorted(
            sources.table("completed_queries", REQUIRED_COLUMNS), *REQUIRED_COLUMNS
        )
        == EXPECTED_UTC_ROWS
    )


def test_zoned_timestamps_in_source_override_are_converted_to_utc(spark, tmp_path):
    sources = Sources(spark, str(tmp_path)).using(
        completed_queries=spark.sql(ZONED_TIMESTAMP_SQL)
    )
    assert (
        collect_sorted(
            sources.table("completed_queries", REQUIRED_COLUMNS), *REQUIRED_COLUMNS
        )
        == EXPECTED_UTC_ROWS
    )


def test_source_snapshot_excludes_files_added_during_run(spark, tmp_path):
    sources = Sources(spark, write_inputs(tmp_path, completed_queries=[query(1)]))
    assert sources["completed_queries"].count() == 1
    write_inputs(tmp_path, completed_queries=[query(2)])
    assert sources["completed_queries"].count() == 1
    assert sources.open("completed_queries").count() == 2


def test_missing_optional_table_is_read_as_empty(spark, tmp_path, caplog):
    assert Sources(spark, str(tmp_path))["employee_list"].isEmpty()
    assert "employee_list.parquet is absent" in caplog.text


def test_unknown_table_name_is_rejected(spark, tmp_path):
    with pytest.raises(SourceError, match="employees"):
        Sources(spark, str(tmp_path)).using(employees=spark.range(1))


def without_column(spark, tmp_path, column):
    tables = {"query_tables": [access(1, "a")], "existing_tables": [listed("a")]}
    full_sources = Sources(
        spark, write_inputs(tmp_path / "whole", completed_queries=[query(1)])
    )
    data_dir = write_inputs(tmp_path / "lacking", **tables)
    full_sources["completed_queries"].drop(column).write.parquet(
        f"{data_dir}/completed_queries.parquet"
    )
    return data_dir


@pytest.mark.parametrize(
    "name, column",
    [
        ("top_tables", "query_state"),
        ("table_access_facts", "query_state"),
        ("stream_user_access", "query_state"),
        ("table_cpu_allocation", "cpu_time_ms"),
        ("expensive_query_patterns", "query_text"),
    ],
)
def test_missing_required_column_fails_job_before_writing(
    spark, tmp_path, folder, name, column
):
    with pytest.raises(SourceError, match=f"{column} should be .* missing"):
        JOBS[name](
            spark,
            without_column(spark, tmp_path, column),
            Settings(output_dir=folder.path),
        )
    assert not folder.exists()


def test_report_does_not_require_unused_column(spark, tmp_path):
    assert (
        JOBS["top_tables"](spark, without_column(spark, tmp_path, "query_text")).count()
        == 1
    )
