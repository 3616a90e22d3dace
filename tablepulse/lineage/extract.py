"""Build the lineage graph: edges link each table a query reads to each other table it writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lower, when

from tablepulse.functions.tables import TABLE_KEY_COLUMNS, table_key
from tablepulse.models.log import QueryLog, with_query_totals
from tablepulse.operators.graph import number_edges, number_nodes
from tablepulse.operators.joins import tile_count, tiled_join
from tablepulse.settings import LoginRules
from tablepulse.sources.scratch import materialize


@dataclass(frozen=True)
class LineageGraph:
    """A directed graph of accessed tables and the lineage edges between them.

    Attributes:
        tables: One row per ``table``, with its ``node`` ID (assigned in name order),
            ``query_count``, ``last_used_ts``, ``last_write_ts`` and ``last_consumed_ts`` (the
            latest read by a read-only, non-system query).
        edges: ``src`` and ``dst`` node IDs, with the ``query_count`` for each edge.
    """

    tables: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, log: QueryLog, rules: LoginRules) -> LineageGraph:
        """Build the nodes and edges in a single pass over the log."""
        table_usage = _aggregate_table_usage(log, rules)
        tables = table_usage.groupBy("table").agg(
            F.sum("queries").alias("query_count"),
            F.max("at").alias("last_used_ts"),
            F.max(when(col("wrote"), col("at"))).alias("last_write_ts"),
            F.max("consumed_at").alias("last_consumed_ts"),
        )
        tables = number_nodes(tables, ["table"])
        edges = number_edges(
            _build_edges(table_usage), tables, "table", "source", "target"
        )
        return cls(tables, materialize(edges.select("src", "dst", "query_count")))

    def linked_tables(self) -> DataFrame:
        """Return tables with at least one incoming or outgoing edge."""
        linked_nodes = self.edges.select(
            explode(array("src", "dst")).alias("node")
        ).distinct()
        return self.tables.join(linked_nodes, "node", "left_semi")


def extract_named_edges(log: QueryLog, rules: LoginRules) -> DataFrame:
    """Return ``source`` and ``target`` table pairs with query counts and first/last seen times."""
    return _build_edges(_aggregate_table_usage(log, rules))


def _aggregate_table_usage(log: QueryLog, rules: LoginRules) -> DataFrame:
    """Aggregate usage per table, keeping separate rows for queries that both read and write."""
    is_read = col("read_count") > 0
    is_write = col("write_count") > 0
    is_system_query = lower("usr").eqNullSafe(rules.system_login).alias("by_system")
    required_columns = [
        "query_id",
        "create_time",
        "by_system",
        *TABLE_KEY_COLUMNS,
        "read_count",
        "write_count",
    ]
    accesses = with_query_totals(
        log.touches(is_system_query).select(*required_columns),
        sources=count_if(is_read),
        targets=count_if(is_write),
    )
    pair_count = col("sources") * col("targets")
    is_consumer_read = is_read & (col("targets") == 0) & ~col("by_system")
    return materialize(
        accesses.groupBy(
            table_key(),
            when(pair_count > 0, col("query_id")).alias("builder"),
            is_read.alias("read"),
            is_write.alias("wrote"),
            tile_count(pair_count),
        ).agg(
            count("*").alias("queries"),
            F.max("create_time").alias("at"),
            F.max(when(is_consumer_read, col("create_time"))).alias("consumed_at"),
        )
    )


def _build_edges(table_usage: DataFrame) -> DataFrame:
    lineage_accesses = table_usage.where(col("builder").isNotNull())
    sources = lineage_accesses.where("read").select(
        "builder", "tiles", col("table").alias("source")
    )
    targets = lineage_accesses.where("wrote").select(
        "builder", "tiles", col("table").alias("target"), "at"
    )
    return (
        tiled_join(
            sources,
            targets,
            "builder",
            spread_by="source",
            count=lineage_accesses.count(),
        )
        .where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(
            count("*").alias("query_count"),
            F.min("at").alias("first_seen_ts"),
            F.max("at").alias("last_seen_ts"),
        )
    )
