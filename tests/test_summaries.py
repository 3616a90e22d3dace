"""Tests that compare estimates from stored sketches with exact results."""

import math

import pytest

from tablepulse.definitions import get_definition
from tablepulse.reports import jobs
from tests.support import access, query_duckdb, query, write_inputs


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Inputs with enough distinct users and wall times to force the sketches to approximate."""
    query_ids = range(90_000)
    return write_inputs(
        tmp_path_factory.mktemp("crowd"),
        completed_queries=[
            query(
                n,
                f"2025-0{1 + n % 3}-1{n % 7}",
                usr=f"user{n % 50_000}",
                wall_time_ms=n * n,
            )
            for n in query_ids
        ],
        query_tables=[access(n, f"t{n % 11}") for n in query_ids],
    )


@pytest.fixture(params=["medium_dir", "messy_dir", "crowd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_user_estimates_are_within_tolerance_at_every_rollup_level(spark, data):
    counts_sql = f"""
        SELECT catalog_name, schema_name, table_name,
               count(DISTINCT date_trunc('month', query_date)), count(DISTINCT lower(usr))
        FROM ({get_definition("table_access_facts")}) WHERE usr IS NOT NULL
        GROUP BY catalog_name, ROLLUP (schema_name, table_name)
    """
    exact = {row[:3]: row[3:] for row in query_duckdb(data, counts_sql)}
    rows = jobs.approx_table_users(spark, data).collect()
    assert len(rows) == len(exact)
    for level, *group_key, month_count, user_count in rows:
        assert level == ["table", "schema", "catalog"][group_key.count(None)]
        assert month_count == exact[tuple(group_key)][0]
        assert user_count == pytest.approx(exact[tuple(group_key)][1], rel=0.03)


def test_monthly_percentiles_overestimate_by_at_most_one_bucket(spark, data):
    wall_times_sql = f"""
        SELECT resource_group_id, date_trunc('month', create_time)::DATE,
               list_sort(list(wall_time_ms))
        FROM ({get_definition("single_queries")}) WHERE wall_time_ms >= 0 GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in query_duckdb(data, wall_times_sql)}
    rows = jobs.approx_latency_rollup(spark, data).collect()
    assert len(rows) == len(exact)
    for row in rows:
        wall_times = exact[row[:2]]
        assert (row.query_count, row.max_wall_ms) == (len(wall_times), wall_times[-1])
        for percentile in (50, 95, 99):
            exact_value = wall_times[math.ceil(len(wall_times) * percentile / 100) - 1]
            assert exact_value <= row[f"p{percentile}_wall_ms"] <= exact_value * 1.015
