"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tablepulse.functions.times import to_utc_ntz
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.schemas import (
    LISTING_NAME_COLUMNS,
    OPTIONAL_SOURCES,
    SOURCE_SCHEMAS,
)

logger = logging.getLogger(__name__)

# Lossless conversions: actual type -> declared type.
_COMPATIBLE_TYPES = {"int": "bigint", "timestamp": "timestamp_ntz"}


class SourceError(ValueError):
    """An input table is missing, or lacks a column of the declared type."""


@dataclass(frozen=True)
class Sources:
    """Input tables, each read by default from a ``<name>.parquet`` path in ``data_dir``.

    Each table is resolved once, on first access, so all steps of a run see the same rows. Its schema
    is always validated, since a missing column would read as nulls and silently corrupt results.

    Attributes:
        named: Input name to table name, for inputs read from the session catalog instead.
        given: DataFrame overrides passed to :meth:`using`.
    """

    spark: SparkSession
    data_dir: str | None = None
    named: Mapping[str, str] = field(default_factory=dict)
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    _found: dict[str, DataFrame | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if unknown := sorted({*self.named, *self.given} - SOURCE_SCHEMAS.keys()):
            raise SourceError(f"unknown input tables: {', '.join(unknown)}")

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str | None, settings: Settings
    ) -> Sources:
        """Create the sources for a run, stamping any configured catalog listings with the run date."""
        sources = cls(spark, data_dir, settings.source_tables)
        if not settings.listing_tables:
            return sources
        listings = (
            cls(spark, named={"existing_tables": name}).table(
                "existing_tables", LISTING_NAME_COLUMNS
            )
            for name in settings.listing_tables
        )
        return sources.using(
            existing_tables=combine_listings(listings, settings.run_date)
        )

    def using(self, **tables: DataFrame) -> Sources:
        """Return a copy in which the given DataFrames override the corresponding input tables."""
        return replace(self, given={**self.given, **tables})

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with :meth:`table`, requiring all of its declared columns."""
        return self.table(name, _declared_types(name))

    def table(self, name: str, columns: Iterable[str]) -> DataFrame:
        """Read a table and validate the given columns. A missing optional table reads as empty."""
        self.require({name: columns})
        if (df := self._find(name)) is not None:
            return df
        logger.warning("%s.parquet is absent; going on without it", name)
        return self._empty(name)

    def open(self, name: str) -> DataFrame:
        """Reread a table, bypassing the cache to pick up files added since first access."""
        return replace(self)[name]

    def stream(self, name: str, max_bytes_per_trigger: int = 16 * 2**30) -> DataFrame:
        """Read a table as a streaming DataFrame that picks up files as they arrive."""
        self.require({name: _declared_types(name)})
        # The default maxFileAge would skip files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": max_bytes_per_trigger, "maxFileAge": "36500d"}
        reader = self.spark.readStream.options(**options)
        if name in self.named:
            return _to_timestamp_ntz(reader.table(self.named[name]))
        location = self._location(name)
        if location.is_file():
            # The streaming file source requires a directory or glob, so use a glob for a single file.
            location = Location(self.spark, self.data_dir) / f"{{{name}.parquet}}"
        return reader.schema(SOURCE_SCHEMAS[name]).parquet(location.path)

    def require(self, required_columns: Mapping[str, Iterable[str]]) -> None:
        """Raise :class:`SourceError` unless each table has the required columns and declared types."""
        errors = [
            error
            for name, columns in required_columns.items()
            for error in self._faults(name, columns)
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def _faults(self, name: str, columns: Iterable[str]) -> list[str]:
        if (df := self._find(name)) is None:
            is_optional = name in OPTIONAL_SOURCES and name not in self.named
            return [] if is_optional else [f"{self.named.get(name, name)} is missing"]
        actual, declared = dict(df.dtypes), _declared_types(name)
        # Accept string query IDs: other engines use them, and IDs are only used in comparisons.
        if actual.get("query_id") == "string":
            declared = declared | {"query_id": "string"}
        return [
            f"{name}.{column} should be {declared[column]} but is {actual.get(column, 'missing')}"
            for column in columns
            if declared[column]
            not in (actual.get(column), _COMPATIBLE_TYPES.get(actual.get(column)))
        ]

    def _find(self, name: str) -> DataFrame | None:
        if name not in self._found:
            self._found[name] = self._look_up(name)
        return self._found[name]

    def _look_up(self, name: str) -> DataFrame | None:
        if name in self.given:
            return _to_timestamp_ntz(self.given[name])
        if name not in self.named:
            return self._read_files(name)
        if not self.spark.catalog.tableExists(self.named[name]):
            return None
        self.spark.catalog.refreshTable(self.named[name])
        return _to_timestamp_ntz(self.spark.table(self.named[name]))

    def _read_files(self, name: str) -> DataFrame | None:
        """Read the declared columns present in the files, using declared types where compatible."""
        if not self.data_dir or not (location := self._location(name)).exists():
            return None
        try:
            stored_types = dict(self.spark.read.parquet(location.path).dtypes)
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return self._empty(name)
            raise
        ddl_fields = [
            f"{column} {dtype if _COMPATIBLE_TYPES.get(stored_types[column]) == dtype else stored_types[column]}"
            for column, dtype in _declared_types(name).items()
            if column in stored_types
        ]
        return self.spark.read.schema(", ".join(ddl_fields) or StructType()).parquet(
            location.path
        )

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SOURCE_SCHEMAS[name]).limit(0)

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.data_dir) / f"{name}.parquet"


def combine_listings(listings: Iterable[DataFrame], snapshot_date: date) -> DataFrame:
    """Union each catalog's ``information_schema.tables`` into a daily ``existing_tables`` snapshot."""
    df = reduce(
        DataFrame.unionByName,
        (listing.select(*LISTING_NAME_COLUMNS) for listing in listings),
    )
    return df.distinct().withColumn("listed_on", lit(snapshot_date))


def _to_timestamp_ntz(df: DataFrame) -> DataFrame:
    timestamp_columns = (name for name, dtype in df.dtypes if dtype == "timestamp")
    return df.withColumns({name: to_utc_ntz(name) for name in timestamp_columns})


@cache
def _declared_types(name: str) -> dict[str, str]:
    schema = StructType.fromDDL(SOURCE_SCHEMAS[name])
    return {column.name: column.dataType.simpleString() for column in schema}
