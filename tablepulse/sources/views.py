"""Publish stored tables as views in the session catalog so other tools can query them by name."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql.types import StringType, StructField, StructType

from tablepulse.sources.store import StoredTable


def publish_view(table: StoredTable, schema: str, name: str) -> None:
    """Publish the current snapshot and its column comments as the permanent view ``schema.name``.

    Data folders are registered as partitions of an external table, and the view selects those in
    the current version. Altering the view is atomic, so readers always see a complete version.
    """
    # Prune all date partitions: only the schema is needed, and each would cost a listing task.
    since = date.max if table.partition_by else None
    spark = table.location.spark
    table_schema = table.read(since).schema
    external_table = _ensure_external_table(table, f"{schema}._{name}", table_schema)
    if folders := table.folders():
        partitions = (
            f"PARTITION ({', '.join(_partition_predicates(folder))})"
            for folder in folders
        )
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    path_exprs = ", ".join(
        f"concat('{column}=', {column})" for column in _partition_columns(table)
    )

    def build_relation(selected_folders: Sequence[str]) -> str:
        in_list = "', '".join(selected_folders)
        predicate = f"concat_ws('/', {path_exprs}) IN ('{in_list}')"
        return f"(SELECT {', '.join(table_schema.names)} FROM {external_table} WHERE {predicate})"

    action = "ALTER" if spark.catalog.tableExists(f"{schema}.{name}") else "CREATE"
    spark.sql(f"{action} VIEW {schema}.{name} AS {table.rows_sql(build_relation)}")


def _ensure_external_table(
    table: StoredTable, prefix: str, table_schema: StructType
) -> str:
    """Return the name of the external table for this data path and schema, creating it if needed."""
    catalog = table.location.spark.catalog
    fs, path = (table.location / "data").hadoop()
    data_uri = fs.makeQualified(path).toString()
    name = f"{prefix}_{hashlib.sha256((data_uri + table_schema.json()).encode()).hexdigest()[:12]}"
    if not catalog.tableExists(name):
        columns_ddl = StructType(
            [StructField("write", StringType()), *table_schema]
        ).toDDL()
        location = data_uri.replace("'", "\\'")
        table.location.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet"
            f" PARTITIONED BY ({', '.join(_partition_columns(table))}) LOCATION '{location}'"
        )
    return name


def _partition_columns(table: StoredTable) -> list[str]:
    return ["write", table.partition_by] if table.partition_by else ["write"]


def _partition_predicates(folder: str) -> list[str]:
    return ["{} = '{}'".format(*segment.split("=")) for segment in folder.split("/")]
