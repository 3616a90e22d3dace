"""Tests for the table co-occurrence mining jobs against brute-force reference implementations."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from tablepulse import LoginRules
from tablepulse.definitions import get_definition
from tablepulse.mining import budget, jobs
from tablepulse.mining.baskets import Baskets
from tablepulse.mining.wide import WideBaskets
from tablepulse.plans.workspace import Workspace
from tests import plain_graphs as plain
from tests.support import (
    FORCE_SHUFFLE_CONF,
    access,
    query_duckdb,
    assert_same_rows,
    configured,
    collect_sorted,
    query,
    write_inputs,
)


def load_baskets(data_dir, reads_sql):
    rows = query_duckdb(data_dir, f"SELECT query_id, node.* FROM ({reads_sql})")
    return list(plain.successors((row[0], row[1:]) for row in rows).values())


def write_baskets(folder, baskets):
    accesses = [
        access(n, table) for n, basket in enumerate(baskets) for table in basket
    ]
    queries = [query(n) for n in range(len(baskets))]
    return write_inputs(folder, completed_queries=queries, query_tables=accesses)


def reference_greedy_selection(data_dir, max_tables):
    baskets = load_baskets(data_dir, get_definition("human_reads"))
    is_latest = "listed_on = (SELECT max(listed_on) FROM existing_tables)"
    columns = "lower(table_catalog), lower(table_schema), lower(table_name)"
    existing = set(
        query_duckdb(
            data_dir, f"SELECT {columns} FROM existing_tables WHERE {is_latest}"
        )
    )
    query_counts = Counter(table for basket in baskets for table in basket)
    candidates = {
        table for table in query_counts if tuple(map(str.lower, table)) in existing
    }
    selected, rows, covered_queries = set(), [], 0
    while len(rows) < max_tables and candidates - selected:
        gains = Counter(
            min(missing) for basket in baskets if len(missing := basket - selected) == 1
        )
        best = min(
            candidates - selected,
            key=lambda table: (-gains[table], -query_counts[table], table),
        )
        selected.add(best)
        covered_queries += gains[best]
        rows.append((len(selected), *best, gains[best], covered_queries))
    return rows


@pytest.mark.parametrize("min_shared", [1, 2, 5])
def test_pair_counts_are_exact_across_narrow_and_wide_queries(
    spark, tmp_path, min_shared
):
    rng = Random(5)
    tables = [f"t{n:02d}" for n in range(40)]
    baskets = [rng.sample(tables, rng.choice([1, 2, 4, 5, 12, 30])) for _ in range(30)]
    baskets += baskets[:8]
    log = Workspace(spark, write_baskets(tmp_path, baskets)).log
    expected_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = Baskets.of(log, narrow=4).pair_counts(min_shared)
    assert_same_rows(
        pairs_df.select("first.table_name", "second.table_name", "shared").collect(),
        [
            (*pair, count)
            for pair, count in expected_counts.items()
            if count >= min_shared
        ],
    )


def test_full_catalog_query_is_not_expanded_into_pairs(spark, tmp_path):
    # Expanding this query into its 450 million pairs would take many minutes.
    catalog = [f"t{n}" for n in range(30_000)]
    data_dir = write_baskets(tmp_path, [catalog, ["t1", "t2"]])
    suggestions_df = jobs.join_suggestions(spark, data_dir)
    actual = collect_sorted(
        suggestions_df, "table_name", "partner_table", "shared_queries"
    )
    assert actual == [("t1", "t2", 2), ("t2", "t1", 2)]


def test_recurring_full_catalog_query_is_not_expanded_into_pairs(spark, tmp_path):
    catalog = [f"t{n:05d}" for n in range(30_000)]
    data_dir = write_baskets(
        tmp_path, [catalog, catalog, catalog[1:], ["t29998", "t29999"]]
    )
    suggestions_df = jobs.join_suggestions(spark, data_dir)
    assert suggestions_df.count() == 5 * len(catalog)
    last_table_df = suggestions_df.where("table_name = 't29999'")
    assert collect_sorted(
        last_table_df, "partner_rank", "partner_table", "shared_queries"
    ) == [
        (1, "t29998", 4),
        *((rank, catalog[rank - 1], 3) for rank in range(2, 6)),
    ]


def reference_top_partners(baskets):
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    partners = plain.successors(
        (table, (-n, partner)) for (table, partner), n in pair_counts.items() if n > 1
    )
    return [
        (table, partner, -n)
        for table in partners
        for n, partner in sorted(partners[table])[:5]
    ]


@pytest.mark.parametrize("sweeps, width", [(30, 270), (150, 40)])
def test_join_suggestions_match_reference_for_overlapping_wide_queries(
    spark, tmp_path, sweeps, width
):
    rng = Random(6)
    tables = [f"t{n:03d}" for n in range(300)]
    baskets = [rng.sample(tables, width) for _ in range(sweeps)]
    baskets += (
        baskets[:3] * 2 + baskets[:1] * 8 + [rng.sample(tables, 3) for _ in range(200)]
    )
    suggestions_df = jobs.join_suggestions(spark, write_baskets(tmp_path, baskets))
    actual = suggestions_df.select(
        "table_name", "partner_table", "shared_queries"
    ).collect()
    assert_same_rows(actual, reference_top_partners(baskets))


def test_wide_query_candidate_pairs_scale_linearly_with_table_count(
    spark, tmp_path, monkeypatch
):
    original_counts = WideBaskets.counts
    pairs_by_size = Counter()

    def counts_spy(self, pairs):
        pairs_by_size[size] += pairs.count()
        return original_counts(self, pairs)

    monkeypatch.setattr(WideBaskets, "counts", counts_spy)
    for size in (300, 1200):
        rng = Random(7)
        is_read = {
            f"t{n:04d}": [rng.random() < 0.9 for _ in range(30)] for n in range(size)
        }
        baskets = [
            [table for table in is_read if is_read[table][query_id]]
            for query_id in range(30)
        ]
        jobs.join_suggestions(spark, write_baskets(tmp_path / str(size), baskets))
    assert pairs_by_size[1200] < 5 * pairs_by_size[300]


@pytest.mark.parametrize("inputs", ["medium_dir", "messy_dir"])
def test_budget_selection_matches_greedy_reference(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    actual = jobs.context_budget_selection(spark, data_dir).collect()
    assert list(map(tuple, actual)) == reference_greedy_selection(data_dir, 50)


@pytest.mark.parametrize("places", [1, 8, 10, 500])
def test_budget_selection_matches_greedy_reference_for_custom_budgets(
    spark, messy_dir, places
):
    workspace = Workspace(spark, messy_dir)
    listings_df = workspace.sources["existing_tables"]
    actual = budget.select_tables(
        workspace.log, listings_df, LoginRules(), places
    ).collect()
    assert list(map(tuple, actual)) == reference_greedy_selection(messy_dir, places)


@pytest.mark.parametrize("inputs", ["medium_dir", "messy_dir"])
def test_subject_area_modularity_is_at_least_schema_modularity(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    baskets = load_baskets(
        data_dir, f"FROM ({get_definition('table_uses')}) WHERE NOT is_output"
    )
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    edges = {pair: weight for pair, weight in pair_counts.items() if weight >= 2}
    weighted_degrees = Counter()
    for (table, _), weight in edges.items():
        weighted_degrees[table] += weight

    rows = jobs.subject_areas(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*table, w) for table, w in weighted_degrees.items()],
    )
    areas = {row[:3]: row.area_id for row in rows}
    components = plain.weakly_connected_components(edges)
    assert all(
        area <= components[min(area)] for area in plain.group_by_label(areas.items())
    )
    schemas = {table: table[:2] for table in areas}
    assert plain.modularity(edges, areas) >= plain.modularity(edges, schemas)

    volumes, area_edges = Counter(), Counter()
    for (table, partner), weight in edges.items():
        volumes[areas[table]] += weight
        area_edges[areas[table], areas[partner]] += weight
    for (src, dst), weight in area_edges.items():
        assert src == dst or weight * volumes.total() <= volumes[src] * volumes[dst]


def test_subject_areas_are_independent_of_partitioning(spark, medium_dir):
    expected = jobs.subject_areas(spark, medium_dir).collect()
    with configured(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(jobs.subject_areas(spark, medium_dir).collect(), expected)
