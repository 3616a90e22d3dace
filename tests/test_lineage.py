"""Compare the lineage jobs with reference graph algorithms."""

from collections import Counter

import pytest

from tablepulse.definitions import get_definition
from tablepulse.lineage import jobs
from tests import plain_graphs as plain
from tests.support import (
    access,
    query_duckdb,
    assert_same_rows,
    collect_sorted,
    query,
    write_inputs,
)


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def edge_weights(data_dir):
    rows = query_duckdb(data_dir, get_definition("lineage_edges"))
    return {(row[:3], row[3:6]): row[6] for row in rows}


def load_table_accesses(data_dir):
    facts_sql = get_definition("table_access_facts")
    rows = query_duckdb(
        data_dir, f"SELECT DISTINCT query_id, COLUMNS('_name$') FROM ({facts_sql})"
    )
    return [(row[0], row[1:]) for row in rows]


def test_importance_matches_reference_page_rank(spark, data):
    query_counts = Counter(table for _, table in load_table_accesses(data))
    personalization = {
        table: count / query_counts.total() for table, count in query_counts.items()
    }
    reversed_edges = {edge[::-1]: weight for edge, weight in edge_weights(data).items()}
    ranks = plain.page_rank(personalization, reversed_edges)
    expected = [
        (*table, personalization[table], ranks[table]) for table in personalization
    ]
    assert_same_rows(jobs.lineage_importance(spark, data).collect(), expected)


def test_migration_groups(spark, data):
    accesses = load_table_accesses(data)
    groups = {
        table: frozenset([table]) for _, table in accesses
    } | plain.weakly_connected_components(edge_weights(data))
    query_counts = Counter(
        group
        for _, group in {(query_id, groups[table]) for query_id, table in accesses}
    )
    expected = [
        (*table, *min(g), len(g), query_counts[g]) for table, g in groups.items()
    ]
    assert_same_rows(jobs.migration_groups(spark, data).collect(), expected)


def test_migration_order(spark, data):
    edges = edge_weights(data)
    sccs = plain.strongly_connected_components(edges)
    depths = plain.longest_path_lengths(
        {(sccs[a], sccs[b]) for a, b in edges if sccs[a] != sccs[b]}
    )
    expected = [
        (*table, *min(scc), len(scc), depths.get(scc, 0) + 1)
        for table, scc in sccs.items()
    ]
    assert_same_rows(jobs.migration_order(spark, data).collect(), expected)


def test_cleanup_retains_only_tables_that_feed_a_consumer(spark, tmp_path):
    read_write_pairs = [
        ("raw", "stage"),
        ("stage", "mart"),
        ("ping", "pong"),
        ("pong", "ping"),
    ]
    # A query that writes only a temporary table is a consumer of its inputs and adds no edge.
    read_write_pairs += [("explored", "tmp_step"), ("tmp_step", "mart")]
    accesses = [
        access(query_id, table, is_output)
        for query_id, pair in enumerate(read_write_pairs)
        for table, is_output in zip(pair, (False, True))
    ]
    read_queries = [
        query(10, usr=None),
        query(11, usr="<SEP-system-user>"),
        query(12, "2025-04-01"),
    ]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[*map(query, range(len(read_write_pairs))), *read_queries],
        query_tables=[
            *accesses,
            access(10, "mart"),
            access(11, "ping"),
            access(12, "pong"),
        ],
    )
    assert collect_sorted(
        jobs.lineage_safe_cleanup(spark, data_dir), "table_name", "hops_to_consumer"
    ) == [
        ("explored", 0),
        ("mart", 0),
        ("ping", None),
        ("pong", None),
        ("raw", 2),
        ("stage", 1),
    ]
