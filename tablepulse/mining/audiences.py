"""Find tables with similar audiences (the sets of users who read them)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, struct

from tablepulse.functions.labels import normalized_login, is_human_query
from tablepulse.functions.tables import (
    prefixed_table_columns,
    table_key,
    unpack_table_key,
)
from tablepulse.models.log import QueryLog
from tablepulse.operators.joins import lookup_join, tile_count, tiled_join
from tablepulse.operators.overlap import count_common_elements
from tablepulse.operators.ranking import with_rank
from tablepulse.settings import LoginRules
from tablepulse.sources.scratch import materialize


def find_similar_tables(
    log: QueryLog, rules: LoginRules, min_similarity: float = 0.5, min_audience: int = 5
) -> DataFrame:
    """Return all table pairs whose audiences have Jaccard similarity >= ``min_similarity``."""
    reads = log.where(is_human_query(rules)).only_reads().accesses(normalized_login())
    audience = materialize(reads.select(table_key(), "user_email").distinct())
    candidate_pairs = _generate_candidate_pairs(audience, min_similarity, min_audience)
    overlap = col("shared")
    similarity = overlap / (col("first_size") + col("second_size") - overlap)
    return (
        count_common_elements(candidate_pairs, audience, "table", "user_email")
        .where(similarity >= min_similarity)
        .select(
            "first.*",
            *unpack_table_key("second", prefixed_table_columns("partner")),
            overlap.alias("shared_users"),
            similarity.alias("similarity"),
        )
    )


def _generate_candidate_pairs(
    audience: DataFrame, min_similarity: float, min_audience: int
) -> DataFrame:
    """Generate candidate table pairs by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With each audience sorted by ascending user frequency, two similar audiences must share a user
    in their prefixes. Users who read almost every table sort last, so they generate no candidates.
    Unlike LSH banding, this has no false negatives.
    """
    # The epsilon keeps rounding error from dropping a pair that is exactly at the threshold.
    threshold = min_similarity - 1e-9
    sizes = audience.groupBy("table").agg(count("*").alias("size"))
    user_freq = audience.groupBy("user_email").agg(count("*").alias("reach"))
    members = lookup_join(
        audience, sizes.where(col("size") >= min_audience), ["table"], "inner"
    )
    ranked = with_rank(
        lookup_join(members, user_freq, ["user_email"]),
        ["table"],
        ["reach", "user_email"],
    )

    size = col("size")
    suffix_size = col("size") - col("rank") + 1
    probe_prefixes = materialize(
        ranked.where(suffix_size >= threshold * size).select(
            "user_email",
            tile_count(col("reach") * col("reach")),
            struct(size, "table", suffix_size.alias("rest")).alias("large"),
        )
    )
    small, large = col("small"), col("large")
    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = probe_prefixes.withColumnRenamed("large", "small").where(
        small["rest"] >= overlap_ratio * 2 * small["size"]
    )
    min_overlap = overlap_ratio * (small["size"] + large["size"])
    return (
        tiled_join(index_prefixes, probe_prefixes, "user_email", spread_by="small")
        .where((small < large) & (least(small["rest"], large["rest"]) >= min_overlap))
        .select(
            least(small["table"], large["table"]).alias("first"),
            greatest(small["table"], large["table"]).alias("second"),
        )
        .distinct()
    )
