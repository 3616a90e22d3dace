"""Upserts and schema evolution for stored tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tablepulse.operators.joins import lookup_join

logger = logging.getLogger(__name__)


def upsert(
    existing: DataFrame | None, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``updates`` plus the unmatched ``existing`` rows. Key matching is null-safe."""
    if existing is None:
        return updates
    return lookup_join(existing, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to the columns, types and metadata of ``schema``; missing columns are null."""
    input_columns = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = col(field.name) if field.name in input_columns else lit(None)
        cast_value = value.cast(field.dataType.simpleString())
        # ``DataFrame.to`` would work, but its column comments are lost when the files are written.
        return cast_value.alias(field.name, metadata=field.metadata)

    return df.select(*map(conform_column, schema))


def sync_columns(existing: DataFrame, schema: StructType) -> DataFrame:
    """Migrate rows stored with an older schema to the current ``schema``."""
    if existing.schema.simpleString() == schema.simpleString():
        return existing
    added = [name for name in schema.names if name not in existing.columns]
    dropped = [name for name in existing.columns if name not in schema.names]
    logger.info(
        "the stored columns are outdated: adding %s, dropping %s", added, dropped
    )
    return conform_to_schema(existing, schema)
