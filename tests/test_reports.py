"""Tests for report behavior the SQL definitions do not cover: row order and published lists."""

import pytest

from tablepulse import Settings
from tablepulse.reports import context, jobs
from tablepulse.sources.store import StoredTable
from tests.support import (
    access,
    assert_same_rows,
    employee,
    listed,
    collect_sorted,
    query,
    write_inputs,
)


@pytest.mark.parametrize(
    "job, column",
    [
        (jobs.top_tables, "priority_score"),
        (jobs.context_recommendation, "priority_score"),
        (jobs.priority_list, "priority_score"),
        (jobs.top_by_query_count, "total_query_count"),
        (jobs.team_totals, "queries"),
        (jobs.stale_candidates, "days_since_last_access"),
        (jobs.stale_list, "days_since_last_access"),
    ],
)
def test_reports_are_sorted_descending(spark, medium_dir, job, column):
    values = [row[column] for row in job(spark, medium_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, reverse=True)


def test_usage_by_team_is_sorted_by_team_and_rank(spark, medium_dir):
    rows = jobs.usage_by_team(spark, medium_dir).collect()
    sort_keys = [(row.cost_center, row.rank_within_team) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_top_users_include_unmatched_logins_and_one_entry_per_client(spark, tmp_path):
    runs = (
        [("sa_etl", "dbt")] * 5 + [("ann.lee", "cli")] * 4 + [("stranger", "cli")] * 3
    )
    runs += [("ann.lee", "bi")] * 2 + [("bo.kim", "bi")]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(n, usr=login, source=client) for n, (login, client) in enumerate(runs)
        ],
        query_tables=[access(n, "a") for n in range(len(runs))],
        existing_tables=[listed("a")],
        employee_list=[
            employee(1, "Ann", "Lee", cost_center="Risk"),
            employee(2, "Bo", "Kim"),
        ],
    )
    (row,) = jobs.context_recommendation(spark, data_dir).collect()
    assert (row.top_users, row.teams) == (["Ann Lee", None, "Ann Lee"], ["Risk", None])
    assert (row.primary_source, row.priority_score) == ("cli", 60.0)
    top_users = collect_sorted(
        jobs.top_users_per_table(spark, data_dir), "user_rank", "user_email"
    )
    assert top_users == [(1, "ann.lee"), (2, "stranger"), (3, "bo.kim")]


def test_top_users_merge_logins_per_employee_and_exclude_null_logins(spark, tmp_path):
    logins = (
        [None] * 9 + ["stranger"] * 4 + ["ann.lee@legacy.example"] * 3 + ["Ann.Lee"] * 2
    )
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(n, usr=login) for n, login in enumerate(logins)],
        query_tables=[access(n, "a") for n in range(len(logins))],
        employee_list=[employee(1, "Ann", "Lee")],
    )
    top_users = collect_sorted(
        jobs.top_users_per_table(spark, data_dir),
        "user_rank",
        "user_email",
        "query_count",
    )
    assert top_users == [(1, "ann.lee@legacy.example", 5), (2, "stranger", 4)]


def test_tier_lists_fully_overwrite_previous_output(spark, small_dir, folder):
    tiers_table = StoredTable(folder / "context_tiers")
    for limits, expected_partitions in (((5, 10), 3), ((5, 1000), 2)):
        settings = Settings(tier_limits=limits, output_dir=folder.path)
        result_df = jobs.context_tiers(spark, small_dir, settings)
        included_df = result_df.where("tier != 'Excluded'").drop("exclusion_reason")
        assert_same_rows(tiers_table.read().collect(), included_df.collect())
        assert (
            len({path.split("/")[-2] for path in tiers_table.read().inputFiles()})
            == expected_partitions
        )


def test_each_team_gets_own_partition_regardless_of_name(spark, tmp_path, folder):
    teams = ["Growth", "growth", "", "Risk & Légal/EU", "x" * 400]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(n, usr=f"user.{n}") for n in range(5)],
        query_tables=[access(n, f"t{n}") for n in range(5)],
        existing_tables=[listed(f"t{n}") for n in range(5)],
        employee_list=[
            employee(n, "User", str(n), cost_center=teams[n]) for n in range(5)
        ],
    )
    jobs.team_context_tiers(spark, data_dir, Settings(output_dir=folder.path))
    tiers_table = StoredTable(folder / "team_context_tiers")
    assert len(
        {path.split("/")[-2] for path in tiers_table.read().inputFiles()}
    ) == len(teams)
    for n, team in enumerate(teams):
        team_df = context.read_team_list(tiers_table, team)
        assert collect_sorted(team_df, "cost_center", "table_name") == [(team, f"t{n}")]
