"""Table co-occurrence analysis: join suggestions, frequent itemsets and subject areas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    get,
    size,
    sort_array,
)

from tablepulse.functions.tables import (
    TABLE_KEY_COLUMNS,
    prefixed_table_columns,
    table_key,
    unpack_table_key,
)
from tablepulse.mining.baskets import Baskets
from tablepulse.models.log import QueryLog
from tablepulse.operators.graph import communities, number_edges, number_nodes
from tablepulse.operators.joins import lookup_join, many_to_many_join
from tablepulse.operators.ranking import with_rank
from tablepulse.sources.scratch import materialize, release


def suggest_joins(
    log: QueryLog, limit: int = 5, min_shared: int = 2, tables: DataFrame | None = None
) -> DataFrame:
    """Return each table's top co-occurring tables, with association rule confidence and lift.

    Pass ``tables`` (distinct catalog, schema and table names) to get suggestions for those only.
    """
    baskets = Baskets.of(log)
    target_tables = None if tables is None else tables.select(table_key())
    partners = baskets.best_links(limit, min_shared, target_tables)
    for side in ("table", "partner"):
        partners = lookup_join(
            partners, baskets.support().toDF(side, f"{side}_queries"), [side]
        )
    confidence = col("shared") / col("table_queries")
    return partners.select(
        "table.*",
        col("rank").alias("partner_rank"),
        *unpack_table_key("partner", prefixed_table_columns("partner")),
        col("shared").alias("shared_queries"),
        confidence.alias("confidence"),
        (confidence / (col("partner_queries") / baskets.query_total())).alias("lift"),
    )


def find_subject_areas(log: QueryLog, min_shared: int = 2) -> DataFrame:
    """Assign frequently co-occurring tables to subject areas using community detection."""
    edges = materialize(
        Baskets.of(log).links(min_shared).withColumnRenamed("shared", "weight")
    )
    weights = edges.groupBy("table").agg(F.sum("weight").alias("link_weight"))
    # Node IDs are used as tie-breakers, so they must not depend on partitioning.
    tables = materialize(with_rank(weights, [], ["table"], "node"))
    labels = communities(number_edges(edges, tables, "table", "table", "partner"))
    return tables.join(labels, "node").select(
        "table.*", "link_weight", col("label").alias("area_id")
    )


def find_frequent_itemsets(
    log: QueryLog, min_queries: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all sets of 2 to ``max_size`` tables that co-occur in at least ``min_queries`` queries.

    Itemsets are extended one table at a time, in ascending order of support, using only frequent
    pairs. The cost therefore scales with the number of frequent itemsets rather than the number
    of subsets of a wide query, and hot tables are always added last.
    """
    baskets = Baskets.of(log, identity=concat_ws(".", *TABLE_KEY_COLUMNS))
    is_frequent = col("queries") >= min_queries
    tables = number_nodes(baskets.support().where(is_frequent), ["queries", "table"])
    indexed_members = lookup_join(baskets.members(), tables, ["table"], "inner")
    members = materialize(indexed_members.select("basket", "weight", "node"))
    pairs = materialize(
        number_edges(
            baskets.pair_counts(min_queries), tables, "table", "first", "second"
        ).select(
            sort_array(array("src", "dst")).alias("nodes"),
            col("shared").alias("queries"),
        )
    )

    levels = [pairs]
    singletons = members.select("basket", "weight", array("node").alias("nodes"))
    occurrences = materialize(_find_supporting_baskets(pairs, singletons, members))
    for _ in range(3, max_size + 1):
        candidates = materialize(_extend_itemsets(levels[-1], pairs))
        prefix_occurrences = occurrences
        occurrences = materialize(
            _find_supporting_baskets(candidates, prefix_occurrences, members)
        )
        release(prefix_occurrences)
        support_counts = occurrences.groupBy("nodes").agg(
            F.sum("weight").alias("queries")
        )
        levels.append(materialize(support_counts.where(is_frequent)))

    return (
        reduce(DataFrame.unionByName, levels)
        .withColumn("node", explode("nodes"))
        .join(tables.drop("queries"), "node")
        .groupBy("nodes", "queries")
        .agg(array_join(sort_array(collect_list("table")), " + ").alias("table_set"))
        .select(
            "table_set",
            size("nodes").alias("set_size"),
            col("queries").alias("query_count"),
            (col("queries") / baskets.query_total()).alias("support"),
        )
    )


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    """Split each itemset into its prefix (``nodes``) and last item (``node``)."""
    prefix = F.slice("nodes", 1, size("nodes") - 1)
    return itemsets.select(prefix.alias("nodes"), element_at("nodes", -1).alias("node"))


def _extend_itemsets(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend each itemset by a table that is frequent with both its last item and its prefix."""
    extensions = pairs.select(
        get("nodes", 0).alias("last"), get("nodes", 1).alias("node")
    )
    split_itemsets = _split_last_item(itemsets)
    return (
        many_to_many_join(
            split_itemsets.withColumnRenamed("node", "last"),
            extensions,
            "last",
            spread_by="nodes",
        )
        .join(split_itemsets, ["nodes", "node"], "left_semi")
        .select(concat("nodes", array("last", "node")).alias("nodes"))
    )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_occurrences: DataFrame, members: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, given the baskets containing its prefix."""
    return (
        many_to_many_join(
            prefix_occurrences, _split_last_item(itemsets), "nodes", spread_by="basket"
        )
        .join(members, ["basket", "node"], "left_semi")
        .select("basket", "weight", concat("nodes", array("node")).alias("nodes"))
    )
