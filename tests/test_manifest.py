"""Tests for the assistant's context manifest and keyword index, using one test table per tier."""

from datetime import date

import pytest

from tablepulse import Settings
from tablepulse.reports import jobs
from tests.support import access, listed, collect_sorted, query, write_inputs

ONE_PER_TIER = Settings(tier_limits=(1, 2))
TABLES = ["Sales Q1", "orders", "sales_old"]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    column_snapshots = [
        (2, 2, "total", "Sales"),
        (2, 1, "id", None),
        (2, 2, "sales", "Net sales, été"),
    ]
    column_snapshots += [(1, 3, "outdated", None)]
    column_rows = [
        {
            **listed(table.upper()),
            "entry_id": 10 * table_index + entry_index,
            "captured_on": date(2025, 6, day),
            "ordinal_position": position,
            "column_name": name,
            "description": description,
        }
        for table_index, table in enumerate(TABLES)
        for entry_index, (day, position, name, description) in enumerate(
            column_snapshots
        )
    ]
    accessed_object = {
        "object_domain": "Table",
        "object_name": 'LAKEHOUSE.CORE."Sales Q1"',
    }
    return write_inputs(
        tmp_path_factory.mktemp("manifest"),
        completed_queries=[query(n) for n in (1, 2, 3)],
        query_tables=[access(n, table) for n in (1, 2, 3) for table in TABLES[:n]],
        existing_tables=list(map(listed, TABLES)),
        access_history=[
            {
                "query_id": "h",
                "objects_accessed": [accessed_object | {"column_names": ["ID"]}],
            }
        ],
        table_columns=column_rows,
    )


def test_manifest_includes_metadata_per_tier_regardless_of_case(spark, data):
    manifest_df = jobs.context_manifest(spark, data, ONE_PER_TIER)
    metadata_columns = [
        "column_names",
        "column_descriptions",
        "top_columns",
        "join_partners",
    ]
    assert collect_sorted(manifest_df, "tier", *metadata_columns) == [
        (
            1,
            ["id", "sales"],
            [None, "Net sales, été"],
            ["id"],
            ["lakehouse.core.orders"],
        ),
        (2, ["id", "sales"], None, None, ["lakehouse.core.Sales Q1"]),
        (3, None, None, None, None),
    ]


def test_keyword_index_ranks_table_name_matches_first(spark, data):
    index_df = jobs.context_keyword_index(spark, data, ONE_PER_TIER)
    keywords = [
        word
        for (word,) in collect_sorted(index_df.select("keyword").distinct(), "keyword")
    ]
    assert keywords == ["core", "id", "net", "old", "orders", "q1", "sales", "été"]
    sales_matches = collect_sorted(
        index_df.where("keyword = 'sales'"), "match_rank", "table_name", "occurrences"
    )
    assert sales_matches == [(1, "Sales Q1", 3), (2, "sales_old", 1), (3, "orders", 1)]
