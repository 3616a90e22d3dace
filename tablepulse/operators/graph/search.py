"""Graph traversal: reachability, shortest paths and longest paths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    when,
)

from tablepulse.functions.bits import bit_mask, block_index, bitwise_and_not
from tablepulse.functions.general import total
from tablepulse.operators.joins import many_to_many_join
from tablepulse.operators.spreading import spread, salted_aggregate
from tablepulse.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Use multi-hop shortcuts as long as they join at most this many times the rows that single-hop
# iterations would. Long, sparse chains then take a logarithmic number of iterations.
_SHORTCUT_COST_FACTOR = 4


def reach(edges: DataFrame) -> DataFrame:
    """Return ``reaches`` (count of other reachable nodes), ``depth`` and ``on_cycle`` per ``node``.

    Runs a breadth-first search from all nodes at once, each inheriting its successors' frontiers
    from the previous iteration. Visited sets are stored as bitmaps of 64 consecutive node IDs per
    row, so a hub that connects most of the graph does not produce a row for every pair of nodes.
    Each iteration writes only the newly set bits. Nodes without outgoing edges are omitted.
    """
    successors = edges.groupBy("src", block_index("dst").alias("block")).agg(
        bit_or(bit_mask("dst")).alias("seen"),
        bit_or(bit_mask("dst")).alias("frontier"),
        lit(1).alias("depth"),
    )
    visited = newly_visited = materialize(successors)
    depth = 1
    for shortcuts, stride, _ in _iter_shortcuts(edges):
        expanded = _expand_frontier(visited, newly_visited, shortcuts, depth, stride)
        depth += stride
        newly_visited, frontier_count = materialize_with_count(
            expanded, col("frontier") != 0
        )
        visited = visited.unionByName(newly_visited)
        if not frontier_count:
            break
    return visited.groupBy(col("src").alias("node")).agg(
        F.sum(bit_count(bitwise_and_not("seen", _source_bitmask()))).alias("reaches"),
        F.max("depth").alias("depth"),
        bool_or(col("seen").bitwiseAND(_source_bitmask()) != 0).alias("on_cycle"),
    )


def distances_from(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each reachable ``node`` from any ``node`` in ``seeds``."""
    visited, visited_count = materialize_with_count(
        seeds.select("node", lit(0).alias("hops"))
    )
    depth, min_hops = 0, F.min("hops").alias("hops")
    pruned_edges = edges.join(
        seeds.select(col("node").alias("dst")), "dst", "left_anti"
    )
    for shortcuts, stride, count in _iter_shortcuts(materialize(pruned_edges)):
        frontier = visited.where(col("hops") == depth).select(col("node").alias("src"))
        expanded = shortcuts.join(frontier, "src").select(
            "dst", col("hops") + depth, "src"
        )
        depth += stride
        candidates = visited.withColumn("via", col("node")).union(expanded)
        distances, metrics = materialize_with_metrics(
            salted_aggregate(
                candidates, ["node"], visited_count + count, min_hops, spread_by=["via"]
            ),
            reached=F.count("*"),
            open_ends=count_if(col("hops") == depth),
        )
        release(visited)
        visited = distances
        visited_count = metrics["reached"]
        if not metrics["open_ends"]:
            break
    return visited


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return the longest path ``length`` to each ``node`` of a DAG that has an incoming edge.

    Each node tracks the start of its longest known path. Every iteration extends that path by one
    edge to the node's successors and also prepends the longest known path into its start (pointer
    jumping), which doubles the known length along a chain.
    """
    aggs = [max_by("start", "length").alias("start"), F.max("length").alias("length")]
    candidates = edges.select(
        col("dst").alias("node"),
        col("src").alias("start"),
        lit(1).alias("length"),
        "src",
    )
    candidate_count = edge_count = edges.count()
    previous_sum = previous_paths = None
    while True:
        longest = salted_aggregate(
            candidates, ["node"], candidate_count, *aggs, spread_by=["src"]
        )
        paths, metrics = materialize_with_metrics(
            longest, sum=total("length"), nodes=F.count("*")
        )
        if previous_paths is not None:
            release(previous_paths)
        if metrics["sum"] == previous_sum:
            return paths.select("node", "length")
        previous_sum = metrics["sum"]
        previous_paths = paths
        extended = paths.join(edges, col("node") == col("src")).select(
            col("dst").alias("node"),
            "start",
            (col("length") + 1).alias("length"),
            "src",
        )
        prefixes = paths.toDF("start", "earlier_start", "earlier_length")
        spliced = paths.join(prefixes, "start").select(
            "node",
            col("earlier_start").alias("start"),
            (col("length") + col("earlier_length")).alias("length"),
        )
        candidates = (
            paths.unionByName(spliced)
            .withColumn("src", col("node"))
            .unionByName(extended)
        )
        candidate_count = edge_count + 2 * metrics["nodes"]


def _expand_frontier(
    visited: DataFrame,
    newly_visited: DataFrame,
    shortcuts: DataFrame,
    depth: int,
    stride: int,
) -> DataFrame:
    """Return the bits one :func:`reach` iteration adds, up to ``stride`` hops past ``depth``."""
    frontiers = newly_visited.where("frontier != 0").select(
        col("src").alias("dst"), "block", "frontier"
    )
    candidates = many_to_many_join(shortcuts, frontiers, "dst", spread_by="src").select(
        "src",
        "block",
        (col("hops") + depth).alias("hops"),
        col("frontier").alias("bits"),
    )
    visited_bits = visited.select("src", "block", lit(0), "seen")
    hops_window = Window.partitionBy("src", "block").orderBy("hops")
    preceding_bits = bit_or("bits").over(
        hops_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier_bits = when(col("hops") == depth + stride, col("new")).otherwise(0)
    return (
        candidates.union(visited_bits)
        .groupBy("src", "block", "hops")
        .agg(bit_or("bits").alias("bits"))
        .withColumn("new", bitwise_and_not("bits", coalesce(preceding_bits, lit(0))))
        .where("hops > 0 AND new != 0")
        .groupBy("src", "block")
        .agg(
            bit_or("new").alias("seen"),
            bit_or(frontier_bits).alias("frontier"),
            F.max(
                when(bitwise_and_not("new", _source_bitmask()) != 0, col("hops"))
            ).alias("depth"),
        )
    )


def _iter_shortcuts(edges: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield (all shortest paths of up to ``stride`` hops, stride, path count) per iteration."""
    shortcuts = edges.select("src", "dst", lit(1).alias("hops"))
    stride = 1
    count = edge_count = edges.count()
    # Most searches finish within a few iterations, before longer shortcuts are worth computing.
    yield from repeat((shortcuts, stride, count), 3)
    while True:
        if (
            added_rows := _estimate_doubling_rows(shortcuts, stride)
        ) <= _SHORTCUT_COST_FACTOR * stride * edge_count:
            longest = shortcuts.where(col("hops") == stride).select(
                "src", col("dst").alias("via")
            )
            extended = longest.join(shortcuts.withColumnRenamed("src", "via"), "via")
            combined = shortcuts.union(
                extended.select("src", "dst", col("hops") + stride)
            )
            grouped = spread(combined, ["src", "dst"], count + int(added_rows)).groupBy(
                "src", "dst"
            )
            shortcuts, count = materialize_with_count(
                grouped.agg(F.min("hops").alias("hops"))
            )
            stride *= 2
        yield shortcuts, stride, count


def _estimate_doubling_rows(shortcuts: DataFrame, stride: int) -> float:
    """Estimate the row count of the join that doubles the stride, using only node degrees."""
    in_degrees = (
        shortcuts.where(col("hops") == stride).groupBy(col("dst").alias("via")).count()
    )
    out_degrees = shortcuts.groupBy(col("src").alias("via")).agg(
        F.count("*").cast("double").alias("out")
    )
    return (
        in_degrees.join(out_degrees, "via")
        .agg(total(col("count") * col("out")))
        .first()[0]
    )


def _source_bitmask() -> Column:
    return when(col("block") == block_index("src"), bit_mask("src")).otherwise(0)
