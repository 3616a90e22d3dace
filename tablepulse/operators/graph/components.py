"""Weakly and strongly connected components."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
    xxhash64,
)

from tablepulse.operators.graph.nodes import compose_labels, relabel
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_and_clean_up,
    release,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` that has an edge, ignoring edge direction.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020): each node is labeled with the
    highest-priority node among itself and its neighbors, and the labels become the nodes of the
    next, smaller graph. High-degree nodes take priority, so a star contracts in one iteration.
    Ties between nodes of similar degree are broken by hash.
    """
    return materialize_and_clean_up(_contract_graph, edges)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return a strongly connected component ``label`` per ``node``. Omitted nodes are singletons.

    Nodes in the same component share the same minimum upstream and downstream labels. A component
    is resolved when those two labels are equal. Edges between nodes with different labels cannot
    be on a cycle and are removed, which splits the remaining graph for the next pass.
    """
    return materialize_and_clean_up(_find_strong_components, edges)


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_mappings = []
    for iteration in count():
        symmetric_edges = _symmetrize_edges(edges)
        priority = struct(
            floor(log2(F.count("*"))), xxhash64(lit(iteration), "dst"), "dst"
        )
        nodes = symmetric_edges.groupBy("dst").agg(priority.alias("standing"))
        candidates = (
            lookup_join(symmetric_edges, nodes, ["dst"])
            .select("src", "standing")
            .union(nodes)
        )
        labels = (
            candidates.groupBy("src")
            .agg(F.max("standing")["dst"])
            .toDF("node", "label")
        )
        label_mappings.append(materialize(labels))
        contracted = relabel(edges, label_mappings[-1]).select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        edges, edge_count = materialize_with_count(
            contracted.where("src != dst").distinct()
        )
        if not edge_count:
            return compose_labels(label_mappings)


def _find_strong_components(edges: DataFrame) -> DataFrame:
    components = [
        edges.select(col("src").alias("node"), col("src").alias("label")).limit(0)
    ]
    while True:
        edges, edge_count = _trim_sources_and_sinks(edges.select("src", "dst"))
        if not edge_count:
            return reduce(DataFrame.unionByName, components)
        labels = materialize_and_clean_up(_propagate_min_labels, edges)
        is_resolved = col("upstream") == col("downstream")
        components.append(
            labels.where(is_resolved).select("node", col("upstream").alias("label"))
        )
        unresolved = labels.where(~is_resolved)
        edges = edges.join(unresolved.withColumnRenamed("node", "src"), "src").join(
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "upstream", "downstream"],
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward_edge = struct("src", "dst", lit(True).alias("forward"))
    swapped = [col("dst").alias("src"), col("src").alias("dst")]
    reverse_edge = struct(*swapped, lit(False).alias("forward"))
    return edges.select(inline(array(forward_edge, reverse_edge)))


def _trim_sources_and_sinks(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges from sources and into sinks, repeating while the edge count at least halves."""
    previous_count = float("inf")
    while True:
        # Force a sort-merge join: node IDs compress so well that Spark would broadcast both sets.
        non_sources = edges.select(col("dst").alias("src")).distinct().hint("merge")
        non_sinks = edges.select(col("src").alias("dst")).distinct().hint("merge")
        trimmed = lookup_join(
            lookup_join(edges, non_sources, ["src"], "left_semi"),
            non_sinks,
            ["dst"],
            "left_semi",
        )
        edges, edge_count = materialize_with_count(trimmed)
        if not edge_count or edge_count > previous_count / 2:
            return edges, edge_count
        previous_count = edge_count


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Find the lowest-hash ``upstream`` and ``downstream`` node of each ``node``, including itself.

    Labels propagate along the edges and by pointer jumping (adopting the label of a node's own
    label), so long chains converge in few iterations.
    """
    symmetric_edges = _symmetrize_edges(edges).withColumnRenamed("src", "node")
    candidates = symmetric_edges.select(
        col("dst").alias("node"), "forward", explode(array("node", "dst")).alias("mark")
    ).withColumn("held", lit(False))
    previous_checkpoint = None
    while True:
        min_label = min_by("mark", xxhash64("mark"))
        previous_label = F.max(when(col("held"), col("mark")))
        updated = candidates.groupBy("node", "forward").agg(
            min_label.alias("mark"), min_label.eqNullSafe(previous_label).alias("held")
        )
        checkpoint, changed_count = materialize_with_count(updated, ~col("held"))
        if previous_checkpoint is not None:
            release(previous_checkpoint)
        previous_checkpoint = checkpoint
        labels = checkpoint.drop("held")
        if not changed_count:
            break
        propagated = labels.join(symmetric_edges, ["node", "forward"]).select(
            "dst", "forward", "mark"
        )
        parent_labels = labels.toDF("mark", "forward", "next_mark")
        shortcuts = labels.join(parent_labels, ["mark", "forward"]).select(
            "node", "forward", "next_mark"
        )
        new_candidates = propagated.union(shortcuts).withColumn("held", lit(False))
        candidates = labels.withColumn("held", lit(True)).union(new_candidates)

    def get_label(direction: Column) -> Column:
        return coalesce(F.max(when(direction, col("mark"))), "node")

    is_forward = col("forward")
    return labels.groupBy("node").agg(
        get_label(is_forward).alias("upstream"),
        get_label(~is_forward).alias("downstream"),
    )
