"""Lineage analysis for downstream impact, cleanup safety and migration planning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tablepulse.functions.tables import (
    TABLE_KEY_COLUMNS,
    prefixed_table_columns,
    unpack_table_key,
)
from tablepulse.functions.times import timestamp_ntz_literal
from tablepulse.lineage.extract import LineageGraph
from tablepulse.models.log import QueryLog
from tablepulse.operators import graph
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.spreading import spread, salted_join
from tablepulse.sources.scratch import materialize, materialize_with_count


def compute_downstream_impact(lineage: LineageGraph) -> DataFrame:
    """Compute the number and maximum depth of downstream tables for each linked table."""
    out_degrees = lineage.edges.groupBy("src").count().toDF("node", "direct_count")
    reachability = graph.reach(lineage.edges).toDF(
        "node", "downstream_count", "max_depth", "in_cycle"
    )
    impact = (
        lineage.linked_tables()
        .join(out_degrees, "node", "left")
        .join(reachability, "node", "left")
    )
    return (
        impact.select("table.*", "direct_count", *reachability.columns[1:])
        .fillna(0)
        .fillna(False)
    )


def assess_cleanup_safety(lineage: LineageGraph, since: datetime) -> DataFrame:
    """Compute each table's downstream distance to a table consumed at or after ``since``.

    Tables with no such path can be retired.
    """
    consumed_tables = lineage.tables.where(
        col("last_consumed_ts") >= timestamp_ntz_literal(since)
    )
    distances = graph.distances_from(consumed_tables, _reverse_edges(lineage))
    return lineage.tables.join(distances, "node", "left").select(
        "table.*",
        col("hops").alias("hops_to_consumer"),
        col("hops").isNull().alias("can_retire"),
        "last_write_ts",
    )


def compute_importance(
    lineage: LineageGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each table's query share and propagate it upstream with personalized PageRank."""
    total_queries = lineage.tables.select(F.sum("query_count")).scalar()
    tables = lineage.tables.withColumn("base_share", col("query_count") / total_queries)
    personalization = tables.select("node", col("base_share").alias("value"))
    ranks = graph.personalized_page_rank(
        personalization, _reverse_edges(lineage), iterations, damping
    )
    # Force a sort-merge join. Spark would broadcast the table names based on their file size, but
    # they are far larger in memory.
    return tables.join(ranks.hint("merge"), "node").select(
        "table.*", "base_share", col("value").alias("importance")
    )


def find_migration_groups(lineage: LineageGraph, log: QueryLog) -> DataFrame:
    """Assign each table to its connected component, with the component's size and query count."""
    members = _with_group_labels(
        lineage.tables, graph.connected_components(lineage.edges)
    )
    groups = _summarize_groups(members).join(
        _count_queries_per_group(members, log), "label"
    )
    return lookup_join(members, groups, ["label"]).select(
        "table.*",
        *unpack_table_key("first_member", prefixed_table_columns("group")),
        col("size").alias("group_size"),
        "group_queries",
    )


def compute_migration_order(lineage: LineageGraph) -> DataFrame:
    """Assign linked tables to stages in topological order; a cycle migrates as one unit."""
    strong_components = graph.strong_components(lineage.edges)
    members = _with_group_labels(lineage.linked_tables(), strong_components)
    condensed_edges = (
        graph.relabel(lineage.edges, strong_components)
        .select("src", "dst")
        .where("src != dst")
    )
    condensed_edges = spread(condensed_edges, ["src", "dst"], lineage.edges.count())
    depths = graph.longest_paths(materialize(condensed_edges.distinct()))
    # Tables outside any cycle are singleton units, so they need not be aggregated and joined back.
    units = _summarize_groups(
        lineage.tables.join(strong_components.hint("merge"), "node")
    )
    # Force sort-merge joins to avoid broadcasting the whole graph's depths and units to every task.
    members_with_depth = lookup_join(
        members, depths.withColumnRenamed("node", "label").hint("merge"), ["label"]
    )
    joined = lookup_join(members_with_depth, units.hint("merge"), ["label"])
    return joined.withColumn("first_member", coalesce("first_member", "table")).select(
        "table.*",
        *unpack_table_key("first_member", prefixed_table_columns("unit")),
        coalesce("size", lit(1)).alias("unit_size"),
        (coalesce("length", lit(0)) + 1).alias("stage"),
    )


def _reverse_edges(lineage: LineageGraph) -> DataFrame:
    return lineage.edges.select("dst", "src", "query_count").toDF(
        "src", "dst", "weight"
    )


def _with_group_labels(tables: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each table's group label, defaulting to its own node ID."""
    joined = tables.join(labels, "node", "left")
    return joined.select("table", coalesce("label", "node").alias("label"))


def _summarize_groups(members: DataFrame) -> DataFrame:
    first_member = F.min("table").alias("first_member")
    return members.groupBy("label").agg(first_member, count("*").alias("size"))


def _count_queries_per_group(members: DataFrame, log: QueryLog) -> DataFrame:
    """Count distinct finished queries per group, using salted joins to keep tasks small."""
    labels = members.select("table.*", "label")
    dedup_keys = ["query_id", "label"]
    accesses = log.tracked_tables()
    labeled_accesses = salted_join(
        accesses, labels, TABLE_KEY_COLUMNS, log.access_count, spread_by=["query_id"]
    )
    query_groups = spread(
        labeled_accesses.select(*dedup_keys), dedup_keys, log.access_count
    ).distinct()
    query_groups, row_count = materialize_with_count(query_groups)
    finished_queries = salted_join(
        query_groups,
        log.finished_queries(),
        ["query_id"],
        row_count,
        spread_by=["label"],
    )
    return finished_queries.groupBy("label").agg(count("*").alias("group_queries"))
