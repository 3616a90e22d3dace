"""Helpers for building test inputs and comparing Spark results with DuckDB SQL or each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablepulse.sources.schemas import SOURCE_SCHEMAS

# Disable automatic broadcast joins and partition coalescing to mimic cluster-scale shuffles.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def query(
    query_id: int, at: str = "2025-06-30 12:00", logged: str | None = None, **values
) -> dict:
    """Build a finished query row for a synthetic user, logged at its creation time by default."""
    return {
        "query_id": query_id,
        "create_time": datetime.fromisoformat(at),
        "logged_at": datetime.fromisoformat(logged or at),
        "usr": "ann.lee@corp.example",
        "source": "cli",
        "query_state": "FINISHED",
        **values,
    }


def access(query_id: int, table: str, is_output: bool | None = False, **values) -> dict:
    """Build a read or write access row for a table in ``lakehouse.core``."""
    name_fields = {
        "catalog_name": "lakehouse",
        "schema_name": "core",
        "table_name": table,
    }
    return {"query_id": query_id, **name_fields, "is_output": is_output, **values}


def listed(table: str, day: str = "2025-07-01") -> dict:
    """Build a daily catalog listing row for a table in ``lakehouse.core``."""
    name_fields = {
        "table_catalog": "lakehouse",
        "table_schema": "core",
        "table_name": table,
    }
    return {**name_fields, "listed_on": datetime.fromisoformat(day).date()}


def employee(record_id: int, first: str, last: str, **values) -> dict:
    """Build an HR record for a synthetic active employee."""
    return {
        "record_id": record_id,
        "primary_work_email": f"{first}.{last}@corp.example",
        "first_name": first,
        "last_name": last,
        "full_name": f"{first} {last}",
        "active_status": 1,
        "is_deleted": False,
        **values,
    }


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given input table, writing missing fields as null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SOURCE_SCHEMAS[name]))
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement against the input tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same columns and rows as the statement's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
