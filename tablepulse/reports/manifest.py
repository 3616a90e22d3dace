"""Table manifest and keyword search index used as context for an assistant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
)

from tablepulse.functions.general import collect_ordered
from tablepulse.functions.tables import (
    TABLE_KEY_COLUMNS,
    lowercase_table_columns,
    prefixed_table_columns,
)
from tablepulse.mining.together import suggest_joins
from tablepulse.models import inventory
from tablepulse.models.log import QueryLog
from tablepulse.operators.joins import lookup_join, lookup_join_ignore_case
from tablepulse.operators.ranking import with_rank
from tablepulse.reports.context import assign_tiers
from tablepulse.reports.tables import column_usage
from tablepulse.sources.scratch import materialize

# Output array column -> (source metadata field, last tier that includes it).
_COLUMN_LISTS = {
    "column_names": ("column_name", 2),
    "column_types": ("data_type", 2),
    "column_descriptions": ("description", 1),
    "column_samples": ("sample_values", 1),
}
_KEYWORD = r"[\p{L}\p{M}\p{N}]+"


def documented_tables(
    usage: DataFrame,
    dbt_models: DataFrame,
    column_snapshots: DataFrame,
    tier_limits: Sequence[int],
) -> DataFrame:
    """Return each live table with its tier, score, description, owner and column metadata.

    Tier 2 includes column names and types; tier 1 adds descriptions and sample values. The arrays
    are ordered by column position and are null for tables with no column snapshot.
    """
    tables = materialize(assign_tiers(usage, tier_limits, "dbt_owner"))
    columns = inventory.get_current_columns(
        column_snapshots,
        _detailed_tier_tables(tables).select(*lowercase_table_columns()),
    )
    column_metadata = columns.groupBy(*TABLE_KEY_COLUMNS).agg(
        *(
            collect_ordered(source, "ordinal_position").alias(name)
            for name, (source, _) in _COLUMN_LISTS.items()
        )
    )
    descriptions = inventory.get_latest_models(dbt_models, "description").select(
        *TABLE_KEY_COLUMNS, "description"
    )
    for lookup in (descriptions, column_metadata):
        tables = lookup_join_ignore_case(tables, lookup, TABLE_KEY_COLUMNS)
    tiered_columns = (
        when(col("tier") <= max_tier, col(name)).alias(name)
        for name, (_, max_tier) in _COLUMN_LISTS.items()
    )
    return tables.select(
        *TABLE_KEY_COLUMNS,
        "tier",
        "priority_score",
        "description",
        "dbt_owner",
        *tiered_columns,
    )


def with_usage_hints(
    tables: DataFrame, column_reads: DataFrame, log: QueryLog, max_columns: int = 10
) -> DataFrame:
    """Add the most-read columns and suggested join partners, in rank order, to tier 1 and 2 tables.

    Column reads are matched to tables case-insensitively.
    """
    detailed_tables = _detailed_tier_tables(tables)
    reads = column_reads.select(
        "query_id", "usr", "column_names", *lowercase_table_columns()
    )
    top_columns = (
        column_usage(
            reads.join(
                detailed_tables.select(*lowercase_table_columns()),
                TABLE_KEY_COLUMNS,
                "left_semi",
            )
        )
        .where(col("column_rank") <= max_columns)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(collect_ordered("column_name", "column_rank").alias("top_columns"))
    )
    join_partners = (
        suggest_joins(log, tables=detailed_tables)
        .withColumn("partner", concat_ws(".", *prefixed_table_columns("partner")))
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(collect_ordered("partner", "partner_rank").alias("join_partners"))
    )
    hints = lookup_join_ignore_case(
        detailed_tables, top_columns, TABLE_KEY_COLUMNS
    ).join(join_partners, TABLE_KEY_COLUMNS, "left")
    return tables.join(hints, TABLE_KEY_COLUMNS, "left")


def keyword_index(tables: DataFrame) -> DataFrame:
    """Build a ranked inverted index of keywords to tables from :func:`documented_tables`.

    A keyword is a lowercased sequence of Unicode letters, marks and numbers. Matches on the table
    name rank first, with ties broken by descending priority score.
    """
    column_arrays = (
        coalesce(name, array()) for name in ("column_names", "column_descriptions")
    )
    text_fields = concat(
        array("table_name", "schema_name", "description"), *column_arrays
    )
    entries = materialize(
        tables.select(
            *TABLE_KEY_COLUMNS,
            "tier",
            "priority_score",
            posexplode(text_fields).alias("place", "text"),
        )
        .withColumn("word", explode(regexp_extract_all("text", lit(_KEYWORD), 0)))
        .groupBy(
            lower("word").alias("keyword"), *TABLE_KEY_COLUMNS, "tier", "priority_score"
        )
        .agg(
            count("*").alias("occurrences"), bool_or(col("place") == 0).alias("in_name")
        )
    )
    order_by = [desc("in_name"), desc("priority_score"), *TABLE_KEY_COLUMNS]
    table_counts = entries.groupBy("keyword").agg(count("*").alias("table_count"))
    return lookup_join(
        with_rank(entries, ["keyword"], order_by, "match_rank"),
        table_counts,
        ["keyword"],
    ).select(
        "keyword",
        *TABLE_KEY_COLUMNS,
        "tier",
        "occurrences",
        "in_name",
        "table_count",
        "match_rank",
    )


def _detailed_tier_tables(tables: DataFrame) -> DataFrame:
    """Return the keys of tier 1 and 2 tables, materialized so Spark knows the result is small."""
    return materialize(tables.where(col("tier") <= 2).select(*TABLE_KEY_COLUMNS))
