"""Tests for the table usage model using handwritten input rows."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from tablepulse import NoiseRules, Settings
from tablepulse.models import jobs, running_totals
from tablepulse.plans.workspace import Workspace
from tablepulse.sources.inputs import combine_listings
from tests.support import access, listed, collect_sorted, query, write_inputs


def build_table_usage(spark, tmp_path, queries, accesses, listings=(), **settings):
    data_dir = write_inputs(
        tmp_path,
        completed_queries=queries,
        query_tables=accesses,
        existing_tables=list(listings),
    )
    return Workspace(spark, data_dir, Settings(**settings)).table_usage()


def test_duplicates_affect_sums_but_not_query_count(spark, tmp_path):
    accesses = [
        access(1, "a", physical_bytes=10),
        access(1, "a", physical_bytes=10),
        access(1, "a", is_output=True),
        access(1, "a", is_output=None, physical_bytes=1),
        access(2, "a", physical_bytes=500),
    ]
    model = build_table_usage(
        spark, tmp_path, [query(1)] * 3 + [query(2, query_state="FAILED")], accesses
    )
    counts = collect_sorted(
        model, "total_query_count", "read_count", "write_count", "total_bytes_scanned"
    )
    assert counts == [(1, 6, 3, 63)]


def test_status_changes_one_day_after_each_threshold(spark, tmp_path):
    idle_days = [30, 31, 90, 91, 180, 181]
    queries = [
        query(days, str(date(2025, 7, 1) - timedelta(days))) for days in idle_days
    ]
    model = build_table_usage(
        spark,
        tmp_path,
        queries,
        [access(n, f"t{n}") for n in idle_days],
        lookback_days=365,
    )
    statuses = ["active", "low_usage", "low_usage", "unused", "unused", "stale"]
    assert collect_sorted(model, "days_since_last_access", "usage_status") == list(
        zip(idle_days, statuses)
    )


def test_window_includes_start_and_excludes_run_time(spark, tmp_path):
    queries = [
        query(1, "2025-01-02 05:59:59.999999"),
        query(2, "2025-01-02 06:00"),
        query(3, logged="2025-07-01 05:59:59.999999"),
        query(4, logged="2025-07-01 06:00"),
    ]
    model = build_table_usage(
        spark, tmp_path, queries, [access(n, f"t{n}") for n in range(1, 5)]
    )
    assert collect_sorted(model, "table_name") == [("t2",), ("t3",)]


def test_login_case_folding_is_opt_in(spark, tmp_path):
    queries = [query(1, usr="ann"), query(2, usr="ANN"), query(3, usr=None)]
    accesses = [access(n, "a") for n in (1, 2, 3)]
    assert collect_sorted(
        build_table_usage(spark, tmp_path / "a", queries, accesses), "unique_users"
    ) == [(2,)]
    case_folded_df = build_table_usage(
        spark, tmp_path / "b", queries, accesses, fold_login_case=True
    )
    assert collect_sorted(case_folded_df, "unique_users") == [(1,)]


def test_keeping_temp_table_lookalikes_is_opt_in(spark, tmp_path):
    accesses = [
        access(1, name) for name in ("tmp", "tmp_x", "tmpl", "a__dbt_tmp", "a$files")
    ]
    assert collect_sorted(
        build_table_usage(spark, tmp_path / "a", [query(1)], accesses), "table_name"
    ) == [("tmp",)]
    lenient_rules = NoiseRules(keep_temp_lookalikes=True)
    lenient_df = build_table_usage(
        spark, tmp_path / "b", [query(1)], accesses, noise=lenient_rules
    )
    assert collect_sorted(lenient_df, "table_name") == [("tmp",), ("tmpl",)]


def test_existence_check_ignores_case_and_drops_require_verified_catalog(
    spark, tmp_path
):
    accesses = [
        access(1, "Kept"),
        access(1, "gone"),
        access(1, "other", catalog_name="appdb"),
    ]
    listings = [listed("kept"), listed("KEPT"), listed("gone", "2025-06-30")]
    model = build_table_usage(spark, tmp_path, [query(1)], accesses, listings)
    assert collect_sorted(
        model, "table_name", "table_exists", "removed_at", "is_dbt_model"
    ) == [
        ("Kept", True, None, False),
        ("gone", False, date(2025, 7, 1), False),
        ("other", False, None, False),
    ]


def test_incremental_runs_freeze_counts_update_status_and_track_drops(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(1, "2024-12-20"), query(2, "2025-06-28")],
        query_tables=[
            access(1, name) for name in ("busy", "dormant", "dropped", "returned")
        ]
        + [access(2, "busy"), access(2, "new")],
        existing_tables=[listed("dropped", "2025-06-17")]
        + [listed(name) for name in ("busy", "dormant", "returned", "new")],
    )
    model = jobs.table_usage_incremental(spark, data_dir)
    assert collect_sorted(
        model, "table_name", "total_query_count", "usage_status", "removed_at"
    ) == [
        ("busy", 1, "active", None),
        ("dormant", 1, "stale", None),
        ("dropped", 1, "stale", date(2025, 6, 24)),
        ("new", 1, "active", None),
        ("returned", 1, "stale", None),
    ]


def test_running_totals_count_late_queries_once_and_deduplicate_users(
    spark, tmp_path, folder
):
    queries = [
        query(1, "2025-06-01"),
        query(2, "2025-06-02", logged="2025-06-30"),
        query(3, "2025-06-29", usr="bo"),
    ]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=queries,
        query_tables=[access(n, "a") for n in (1, 2, 3)],
    )
    log = Workspace(spark, data_dir).log
    current_run = Settings()
    first_run = replace(current_run, run_time=datetime(2025, 6, 10))
    for settings, expected in (
        (first_run, (1, 1)),
        (current_run, (3, 2)),
        (current_run, (3, 2)),
        (first_run, (3, 2)),
    ):
        totals = running_totals.accumulate_table_usage(log, folder, settings)
        assert collect_sorted(totals, "total_query_count", "unique_users") == [expected]


def test_combine_listings_deduplicates_and_adds_listing_date(spark):
    schema = "table_catalog string, table_schema string, table_name string"
    lake = spark.createDataFrame([("lake", "core", "a")] * 2, schema)
    warehouse = spark.createDataFrame([("warehouse", "core", "a")], schema)
    listing = combine_listings([lake, warehouse], date(2025, 7, 1))
    assert collect_sorted(listing, "table_catalog", "listed_on") == [
        ("lake", date(2025, 7, 1)),
        ("warehouse", date(2025, 7, 1)),
    ]
