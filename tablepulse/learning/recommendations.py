"""Recommend tables that each user has not read yet but is likely to need.

Users tend to query the same schemas. A table's score is its reader count multiplied by the user's
affinity for its schema: a baseline common to all schemas, plus the user's share of that schema's
readership.

Within a schema, tables rank the same for every user, and outside a user's schemas they follow the
global popularity ranking. Taking candidates from the top of these rankings, with enough extra to
cover already-read tables, gives the exact top-k without scoring every user-table pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from tablepulse.functions.labels import normalized_login, is_human_query
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.functions.times import timestamp_ntz_literal
from tablepulse.models.log import QueryLog
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.ranking import top_per_group, with_rank
from tablepulse.settings import LoginRules
from tablepulse.sources.scratch import materialize, materialize_with_count

_SCHEMA_KEY_COLUMNS = ["catalog_name", "schema_name"]
_PAGE_SIZE = 1000

# Weight of the baseline affinity, as an equivalent number of tables read by the user.
_BASE_READS = 5
# Pseudo-count added to each schema's readership so that small schemas do not inflate affinity.
_SCHEMA_SMOOTHING = 20


def recommend_tables(
    log: QueryLog, rules: LoginRules, cutoff: date, limit: int = 10
) -> DataFrame:
    """Return each user's top ``limit`` unread tables, based on human reads before ``cutoff``."""
    training_log = log.where(
        is_human_query(rules) & (col("create_time") < timestamp_ntz_literal(cutoff))
    )
    user_reads, total_reads = materialize_with_count(
        training_log.only_reads()
        .accesses(normalized_login())
        .select("user_email", *TABLE_KEY_COLUMNS)
        .distinct()
    )
    table_popularity = materialize(
        user_reads.groupBy(*TABLE_KEY_COLUMNS).agg(count("*").alias("readers"))
    )
    schema_popularity = table_popularity.groupBy(*_SCHEMA_KEY_COLUMNS).agg(
        F.sum("readers").alias("readership")
    )
    schema_affinities = lookup_join(
        user_reads.groupBy("user_email", *_SCHEMA_KEY_COLUMNS).count(),
        schema_popularity,
        _SCHEMA_KEY_COLUMNS,
    ).select(
        "user_email",
        *_SCHEMA_KEY_COLUMNS,
        (col("count") / (col("readership") + _SCHEMA_SMOOTHING)).alias("pull"),
    )
    affinity = coalesce("pull", lit(0.0)) + _BASE_READS / max(total_reads, 1)
    scored_candidates = (
        _get_top_candidates(user_reads, table_popularity, _SCHEMA_KEY_COLUMNS, limit)
        .unionByName(_get_top_candidates(user_reads, table_popularity, [], limit))
        .distinct()
        .join(user_reads, ["user_email", *TABLE_KEY_COLUMNS], "left_anti")
        .join(schema_affinities, ["user_email", *_SCHEMA_KEY_COLUMNS], "left")
        .withColumn("score", col("readers") * affinity)
    )
    recommendations = top_per_group(
        scored_candidates, ["user_email"], [desc("score"), *TABLE_KEY_COLUMNS], limit
    )
    rank = col("rank").cast("int").alias("suggestion_rank")
    return recommendations.select("user_email", rank, *TABLE_KEY_COLUMNS, "score")


def _get_top_candidates(
    user_reads: DataFrame,
    table_popularity: DataFrame,
    group_keys: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return the top N tables per group a user has read from, with N = tables read + ``limit``."""
    ranked_tables = with_rank(
        table_popularity, group_keys, [desc("readers"), *TABLE_KEY_COLUMNS]
    )
    max_rank = col("count") + limit
    page_start = col("first")
    # Generate ranks in pages to avoid one oversized array for users who have read many tables.
    candidate_ranks = (
        user_reads.groupBy("user_email", *group_keys)
        .count()
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_PAGE_SIZE))))
        .withColumn(
            "rank",
            explode(sequence(page_start, least(page_start + _PAGE_SIZE - 1, max_rank))),
        )
    )
    return candidate_ranks.join(ranked_tables, [*group_keys, "rank"]).select(
        "user_email", *TABLE_KEY_COLUMNS, "readers"
    )
