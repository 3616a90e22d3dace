"""Personalized PageRank on a weighted, directed graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablepulse.functions.general import sum_columns, total
from tablepulse.operators.joins import lookup_join
from tablepulse.sources.scratch import materialize, materialize_with_metrics


def personalized_page_rank(
    personalization: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank ``value`` of each ``node`` after the given number of iterations.

    Ranks start from ``personalization``, whose values must sum to 1. Each node distributes its
    rank to its successors in proportion to ``weight``. Mass lost to damping or dangling nodes is
    redistributed according to ``personalization``.

    That restart mass is the only global term, and it is a multiple of ``personalization``. The
    vector is therefore propagated through the graph only once, as a frontier that shrinks as it
    reaches dangling nodes, and the result is a weighted sum of the frontiers from each step.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transition_weight = damping * col("weight") / col("outflow")
    transitions = materialize(
        lookup_join(edges, out_weights, ["src"])
        .select("src", "dst", transition_weight)
        .toDF("node", "dst", "part")
    )
    frontiers = [personalization.select("node", "value")]
    masses = []
    while len(masses) < iterations and all(masses):
        contributions = (
            frontiers[-1].join(transitions, "node").groupBy(col("dst").alias("node"))
        )
        frontier, metrics = materialize_with_metrics(
            contributions.agg(F.sum(col("value") * col("part")).alias("value")),
            mass=total("value"),
        )
        frontiers.append(frontier)
        masses.append(metrics["mass"])

    # Restart mass per iteration: the multiple of ``personalization`` that brings the total to 1.
    restarts = [1.0]
    for _ in range(iterations):
        restarts.append(
            1 - sum(mass * weight for mass, weight in zip(masses, reversed(restarts)))
        )
    weighted = (
        frontier.withColumn("value", col("value") * weight)
        for frontier, weight in zip(frontiers, reversed(restarts))
    )
    return (
        reduce(DataFrame.unionByName, weighted)
        .groupBy("node")
        .agg(*sum_columns("value"))
    )
