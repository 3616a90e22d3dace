"""Parse query listener JSON events. Delivery is at-least-once and payloads may be incomplete."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    md5,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    trim,
    try_variant_get,
    when,
)

from tablepulse.functions.general import compute_once, first_matching_label
from tablepulse.functions.times import to_utc_ntz
from tablepulse.ingest.normalized import NormalizedLog
from tablepulse.operators.ranking import first_per_group
from tablepulse.sources.scratch import materialize

# Parse fields as variants so that a type mismatch nulls only the affected column.
PAYLOAD_SCHEMA = """
    query_id variant, state variant, create_time variant,
    context variant, stats variant, tables variant, _unparsed string
"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Output column -> (JSON field, data type), for each section of the payload.
_CONTEXT_FIELDS = {
    "usr": ("user", "string"),
    "source": ("source", "string"),
    "resource_group_id": ("resource_group", "string"),
}
_STATS_FIELDS = {
    "wall_time_ms": ("wall_ms", "bigint"),
    "cpu_time_ms": ("cpu_ms", "bigint"),
    "queued_time_ms": ("queued_ms", "bigint"),
}
_ACCESS_FIELDS = {
    "catalog_name": ("catalog", "string"),
    "schema_name": ("schema", "string"),
    "table_name": ("table", "string"),
    "is_output": ("output", "boolean"),
    "physical_bytes": ("bytes", "bigint"),
    "physical_rows": ("rows", "bigint"),
}
_QUERY_COLUMNS = [
    "delivery_id",
    "create_time",
    "query_state",
    *_CONTEXT_FIELDS,
    *_STATS_FIELDS,
]

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def parse(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into event fields. Invalid rows get a ``reason`` and keep their ``payload``.

    Also supports streaming DataFrames. Enables ``spark.sql.variant.allowDuplicateKeys`` on the
    session, because JSON permits duplicate keys.
    """
    deliveries.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = col("payload")
    parsed_payload = from_json(payload, PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    events = deliveries.select(
        "*", compute_once(event=parsed_payload, alone=_is_single_json_value(payload))
    )

    event = col("event")
    raw_timestamp = _strict_cast(event["create_time"], "string")
    parsed_timestamp = when(
        raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN), raw_timestamp.try_cast("timestamp")
    )
    parsed_deliveries = events.select(
        "delivery_id",
        col("received_at").alias("logged_at"),
        payload,
        (col("alone") & event["_unparsed"].isNull()).alias("well_formed"),
        _strict_cast(event["query_id"], "string").alias("query_id"),
        _strict_cast(event["state"], "string").alias("query_state"),
        to_utc_ntz(parsed_timestamp).alias("create_time"),
        *_extract_fields(event["context"], _CONTEXT_FIELDS),
        *_extract_fields(event["stats"], _STATS_FIELDS),
        transform(
            event["tables"].try_cast("array<variant>"),
            lambda entry: struct(*_extract_fields(entry, _ACCESS_FIELDS)),
        ).alias("accesses"),
    )
    rejection_rules = {
        "empty_payload": coalesce(trim(payload), lit("")) == "",
        "not_a_json_object": ~col("well_formed"),
        "no_query_id": coalesce("query_id", lit("")) == "",
        "no_state": coalesce("query_state", lit("")) == "",
        "bad_create_time": col("create_time").isNull(),
    }
    return (
        parsed_deliveries.withColumn("reason", first_matching_label(rejection_rules))
        .withColumn("payload", when(~is_valid(), payload))
        .drop("well_formed")
    )


def is_valid() -> Column:
    """Return whether a parsed delivery passed validation."""
    return col("reason").isNull()


def split(parsed_deliveries: DataFrame) -> NormalizedLog:
    """Split into queries, accesses and quarantine, keeping each query's first valid delivery."""
    events = first_per_group(
        parsed_deliveries.where(is_valid()), ["query_id"], ["delivery_id"]
    )
    accesses = events.select(
        "query_id", posexplode("accesses").alias("position", "access")
    )
    return NormalizedLog(
        events.select("query_id", *_QUERY_COLUMNS, "logged_at"),
        accesses.select(
            "query_id", (col("position") + 1).alias("access_no"), "access.*"
        ),
        parsed_deliveries.where(~is_valid()).select(
            "delivery_id", "logged_at", "payload", "reason"
        ),
    )


def normalize(deliveries: DataFrame) -> NormalizedLog:
    """Convert raw deliveries into queries, accesses and quarantine, parsing each only once."""
    return split(materialize(parse(deliveries)))


def flatten_events(log: NormalizedLog) -> DataFrame:
    """Left join queries to their accesses; a query with none gets one row with ``access_no`` 0."""
    joined = log.queries.join(log.accesses, "query_id", "left").fillna(0, ["access_no"])
    return joined.select("query_id", "access_no", *_QUERY_COLUMNS, *_ACCESS_FIELDS)


def _is_single_json_value(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since the parser ignores trailing content.

    Wraps the text in an object and verifies that the second key is a sentinel. The sentinel is the
    text's own MD5 hash, so the text cannot spoof it.
    """
    sentinel_key = md5(text)
    wrapped_json = concat(lit('{"value":'), text, lit(',"'), sentinel_key, lit('":0}'))
    return get(json_object_keys(wrapped_json), 1).eqNullSafe(sentinel_key)


def _strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant, returning null on a type mismatch; a plain cast coerces between 7 and "7"."""
    return when(
        schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
    )


def _extract_fields(
    variant: Column, fields: Mapping[str, tuple[str, str]]
) -> list[Column]:
    return [
        _strict_cast(
            try_variant_get(variant, f"$.{field}", "variant"), data_type
        ).alias(name)
        for name, (field, data_type) in fields.items()
    ]
