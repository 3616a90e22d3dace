"""Common data model for ingested logs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablepulse.models.log import QueryLog
from tablepulse.operators.merge import conform_to_schema
from tablepulse.settings import NoiseRules
from tablepulse.sources.files import Location
from tablepulse.sources.schemas import SOURCE_SCHEMAS
from tablepulse.sources.store import StoredTable


@dataclass(frozen=True)
class NormalizedLog:
    """Another engine's log, mapped to the column names of the main query log.

    Attributes:
        queries: One row per query, with at least ``query_id`` and ``create_time``.
        accesses: The tables that each ``query_id`` read and wrote.
        quarantine: Rejected rows with their ``reason``, or None if the source never rejects rows.
    """

    queries: DataFrame
    accesses: DataFrame
    quarantine: DataFrame | None = None

    @classmethod
    def from_columns(
        cls,
        queries: DataFrame,
        query_columns: Mapping[str, Column],
        accesses: DataFrame,
        access_columns: Mapping[str, Column],
    ) -> NormalizedLog:
        """Normalize an engine's query and scan logs, given an expression for each output column."""
        return cls(
            queries.withColumns(dict(query_columns)).select(*query_columns),
            accesses.withColumns(dict(access_columns)).select(*access_columns),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the log's DataFrames by name, omitting any that are None."""
        return {name: df for name, df in vars(self).items() if df is not None}

    def store(self, output_dir: Location) -> NormalizedLog:
        """Overwrite one table per DataFrame and return a log backed by the stored tables."""
        stored_tables = {
            name: StoredTable(output_dir / name).overwrite(df).read()
            for name, df in self.tables().items()
        }
        return NormalizedLog(**stored_tables)

    def access_rows(self, *query_columns: str) -> DataFrame:
        """Join each access to the given columns of its query."""
        return self.accesses.join(
            self.queries.select("query_id", *query_columns), "query_id"
        )

    def as_inputs(self) -> dict[str, DataFrame]:
        """Return the log as ``completed_queries`` and ``query_tables`` for ``Sources.using``.

        Missing columns are filled with null, except that ``query_state`` defaults to ``FINISHED``
        and ``logged_at`` defaults to ``create_time``.
        """
        defaults = {"query_state": lit("FINISHED"), "logged_at": col("create_time")}
        queries = self.queries.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in self.queries.columns
            }
        )
        return {
            "completed_queries": _conform_to_input_schema(queries, "completed_queries"),
            "query_tables": _conform_to_input_schema(self.accesses, "query_tables"),
        }

    def as_query_log(self, noise_rules: NoiseRules) -> QueryLog:
        """Convert to the ``QueryLog`` used by all models and reports."""
        inputs = self.as_inputs()
        return QueryLog(
            inputs["completed_queries"], inputs["query_tables"], noise_rules
        )


def _conform_to_input_schema(df: DataFrame, source_name: str) -> DataFrame:
    schema = StructType.fromDDL(SOURCE_SCHEMAS[source_name])
    non_key_fields = [field for field in schema if field.name != "query_id"]
    return conform_to_schema(df, StructType([df.schema["query_id"], *non_key_fields]))
