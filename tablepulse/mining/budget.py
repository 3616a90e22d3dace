"""Greedy selection of a fixed number of tables to maximize query coverage."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    collect_list,
    desc,
    expr,
    get,
    lit,
    size,
    sort_array,
    when,
)

from tablepulse.functions.general import total
from tablepulse.functions.labels import is_human_query
from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.mining.baskets import Baskets
from tablepulse.models import inventory
from tablepulse.models.log import QueryLog
from tablepulse.operators.graph import number_nodes
from tablepulse.operators.joins import lookup_join_ignore_case
from tablepulse.settings import LoginRules
from tablepulse.sources.scratch import materialize, release

_PICKS_PER_REWRITE = 10


def select_tables(
    log: QueryLog, listings: DataFrame, rules: LoginRules, budget: int = 50
) -> DataFrame:
    """Greedily select up to ``budget`` existing tables to fully cover the most human queries.

    Ties are broken by higher query count, then by table name. Each iteration scans the distinct
    table sets that can still be covered, rather than the full log. That data shrinks as selection
    proceeds, because sets missing the same tables are merged.
    """
    baskets = Baskets.of(log.where(is_human_query(rules)), narrow=budget)
    tables = number_nodes(
        _get_candidate_tables(baskets, listings, budget), [desc("queries"), "table"]
    )
    completable_sets = (
        baskets.members()
        .where(col("width") <= budget)
        .join(tables, "table")
        .groupBy("basket", "weight", "width")
        .agg(collect_list("node").alias("nodes"))
        .where(size("nodes") == col("width"))
        .select("nodes", "weight")
    )
    # Add a zero-weight singleton per table so that tables with no marginal gain remain candidates.
    table_sets = materialize(
        completable_sets.union(tables.select(array("node"), lit(0)))
    )

    selected: dict[int, int] = {}
    while len(selected) < budget and (
        best := _compute_marginal_gains(table_sets, list(selected)).first()
    ):
        selected[best.node] = best.gain
        if len(selected) % _PICKS_PER_REWRITE == 0 and len(selected) < budget:
            previous_sets = table_sets
            table_sets = materialize(
                _get_completable_sets(table_sets, list(selected), budget)
            )
            release(previous_sets)

    gains = list(selected.values())
    position = array_position(_bigint_array_literal(list(selected)), col("node")).cast(
        "int"
    )
    return (
        tables.where(position > 0)
        .select(
            position.alias("pick_no"),
            *TABLE_KEY_COLUMNS,
            get(_bigint_array_literal(gains), position - 1).alias("queries_gained"),
            get(_bigint_array_literal(list(accumulate(gains))), position - 1).alias(
                "queries_answerable"
            ),
        )
        .orderBy("pick_no")
    )


def _get_candidate_tables(
    baskets: Baskets, listings: DataFrame, budget: int
) -> DataFrame:
    """Return the existing tables eligible for selection, with their query count in ``queries``.

    In every iteration, at least one of the top ``budget`` tables by single-table query count is
    still unselected. The lowest of those counts is therefore a lower bound on the best gain, and
    tables whose total query count is below it can be pruned.
    """
    query_counts = (
        baskets.members()
        .groupBy("table")
        .agg(
            F.sum("weight").alias("queries"),
            total(when(col("width") == 1, col("weight"))).alias("alone"),
        )
    )
    current_tables = inventory.get_current_tables(listings)
    tables = materialize(
        lookup_join_ignore_case(
            query_counts.select("*", "table.*"),
            current_tables,
            TABLE_KEY_COLUMNS,
            "semi",
        )
    )
    min_gain = (
        tables.orderBy(desc("alone")).limit(budget).select(F.min("alone")).scalar()
    )
    return tables.where(col("queries") >= min_gain)


def _get_completable_sets(
    table_sets: DataFrame, selected: list[int], budget: int
) -> DataFrame:
    """Sum ``weight`` by missing ``nodes``, keeping only sets that fit the remaining budget."""
    return (
        table_sets.withColumn(
            "nodes", sort_array(array_except("nodes", _bigint_array_literal(selected)))
        )
        .where(size("nodes").between(1, budget - len(selected)))
        .groupBy("nodes")
        .agg(F.sum("weight").alias("weight"))
    )


def _compute_marginal_gains(table_sets: DataFrame, selected: list[int]) -> DataFrame:
    """Return the marginal ``gain`` of each unselected ``node``, in descending order."""
    return (
        table_sets.withColumn(
            "missing", array_except("nodes", _bigint_array_literal(selected))
        )
        .where(size("missing") == 1)
        .groupBy(get("missing", 0).alias("node"))
        .agg(F.sum("weight").alias("gain"))
        .orderBy(desc("gain"), "node")
    )


def _bigint_array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})").cast("array<bigint>")
