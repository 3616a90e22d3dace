"""Normalize a warehouse access log that has one row per query and arrays of qualified names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
)

from tablepulse.functions.general import compute_once
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.ingest.normalized import NormalizedLog

TABLE_DOMAINS = ["Table", "View"]

# A qualified name has three segments. Quoted segments are case-sensitive; unquoted ones are not.
_SEGMENT = r'("[^"]+"|[^."]+)'
_QUALIFIED_NAME = rf"\A{_SEGMENT}\.{_SEGMENT}\.{_SEGMENT}\z"


def normalize(history: DataFrame) -> NormalizedLog:
    """Normalize the log to one access per listed table or view, rejecting unparseable names."""
    objects = _explode_objects(history, is_output=False).unionByName(
        _explode_objects(history, is_output=True)
    )
    key_cols = ["query_id", "is_output", "object_no"]
    reason = when(col("object_name").isNull(), "no_name").otherwise(
        "not_three_segments"
    )
    create_time = col("query_start_time").alias("create_time")
    is_valid = col("usable")
    return NormalizedLog(
        history.select("query_id", create_time, _normalized_user()).distinct(),
        objects.where(is_valid).select(*key_cols, *TABLE_KEY_COLUMNS).distinct(),
        objects.where(~is_valid)
        .select(*key_cols, "object_name", reason.alias("reason"))
        .distinct(),
    )


def extract_column_reads(history: DataFrame) -> DataFrame:
    """Return each table read with its ``column_names``, without deduplicating."""
    reads = _explode_objects(history, is_output=False).where("usable")
    return reads.select("query_id", "usr", *TABLE_KEY_COLUMNS, "column_names")


def _explode_objects(history: DataFrame, is_output: bool) -> DataFrame:
    exploded = posexplode("objects_modified" if is_output else "objects_accessed")
    object_name = col("object.object_name")
    is_valid = object_name.isNotNull() & object_name.rlike(_QUALIFIED_NAME)
    segments = regexp_extract_all(object_name, lit(_SEGMENT))
    name_parts = {
        part: _normalize_identifier(get(segments, i))
        for i, part in enumerate(TABLE_KEY_COLUMNS)
    }
    return (
        history.select(
            "query_id", _normalized_user(), exploded.alias("position", "object")
        )
        .where(col("object.object_domain").isin(TABLE_DOMAINS))
        .select("*", compute_once(usable=is_valid, **name_parts))
        .select(
            "query_id",
            "usr",
            lit(is_output).alias("is_output"),
            (col("position") + 1).alias("object_no"),
            object_name,
            "object.column_names",
            "usable",
            *TABLE_KEY_COLUMNS,
        )
    )


def _normalize_identifier(segment: Column) -> Column:
    return when(segment.startswith('"'), btrim(segment, lit('"'))).otherwise(
        lower(segment)
    )


def _normalized_user() -> Column:
    return lower("user_name").alias("usr")
