"""Boundary tests for the capacity, cost and table reports, with hand-computed expected values."""

from datetime import date, datetime

from tablepulse import Settings
from tablepulse.reports import jobs
from tablepulse.sources.store import StoredTable
from tests.support import access, employee, listed, collect_sorted, query, write_inputs


def write_table_accesses(folder, *events, **extra_tables):
    """Write one query and one table access for each (timestamp, table[, is_output]) tuple."""
    queries = [query(n, ts, cpu_time_ms=10) for n, (ts, *_) in enumerate(events)]
    accesses = [access(n, *access_args) for n, (_, *access_args) in enumerate(events)]
    return write_inputs(
        folder, completed_queries=queries, query_tables=accesses, **extra_tables
    )


def test_back_to_back_queries_are_not_concurrent(spark, tmp_path):
    runs = [
        ("06-01 22:00", 60),
        ("06-01 23:00", 60),
        ("06-03 23:00", 61),
        ("06-04 00:00", 1),
    ]
    queries = [
        query(n, f"2025-{ts}", wall_time_ms=minutes * 60_000)
        for n, (ts, minutes) in enumerate(runs)
    ]
    peaks_df = jobs.peak_concurrency(
        spark, write_inputs(tmp_path, completed_queries=queries * 2)
    )
    assert collect_sorted(
        peaks_df, "date", "query_count", "peak_queries", "peak_at"
    ) == [
        (date(2025, 6, 1), 2, 1, datetime(2025, 6, 1, 22)),
        (date(2025, 6, 3), 1, 1, datetime(2025, 6, 3, 23)),
        (date(2025, 6, 4), 2, 2, datetime(2025, 6, 4)),
    ]


def test_1s_and_10s_queue_time_thresholds_are_exclusive(spark, tmp_path):
    queue_times = [0] * 17 + [1000, 10_000, 10_001, None]
    queries = [
        query(n, usr=["B", "a", None][n % 3], queued_time_ms=queued_ms, cpu_time_ms=1)
        for n, queued_ms in enumerate(queue_times)
    ]
    hourly_df = jobs.queue_pressure_hourly(
        spark, write_inputs(tmp_path, completed_queries=queries)
    )
    assert hourly_df.first() == (
        "(unassigned)",
        datetime(2025, 6, 30, 12),
        21,
        2,
        1,
        10_000,
        21,
        "a",
    )


def test_latency_of_exactly_twice_baseline_is_not_a_regression(spark, tmp_path):
    runs = (
        [(day, 100) for day in range(1, 8)] + [(8, 200), (9, 201)] * 5 + [(10, 900)] * 4
    )
    queries = [
        query(n, f"2025-06-{day:02d}", wall_time_ms=ms)
        for n, (day, ms) in enumerate(runs)
    ]
    daily_df = jobs.latency_regressions(
        spark, write_inputs(tmp_path, completed_queries=queries)
    )
    actual = [
        row[1:]
        for row in collect_sorted(daily_df, "date", "baseline_ms", "is_regression")
    ]
    assert actual == [(None, False)] * 7 + [(100, False), (100, True), (100, False)]


def test_scanned_bytes_are_attributed_to_teams_and_rolled_up(spark, tmp_path):
    bytes_by_login = {"ann.lee": 60, "bo.kim": 20, "sa_loader": 20}
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(n, usr=login) for n, login in enumerate(bytes_by_login)
        ],
        query_tables=[
            access(n, "a", physical_bytes=b)
            for n, b in enumerate(bytes_by_login.values())
        ],
        employee_list=[
            employee(
                1, "Ann", "Lee", cost_center="Risk", cost_center_hierarchy="Ops/Risk"
            ),
            employee(2, "Bo", "Kim", cost_center="Risk", cost_center_hierarchy="Ops"),
        ],
    )
    assert collect_sorted(
        jobs.cost_attribution(spark, data_dir), "level", "cost_center", "bytes_share"
    ) == [
        ("team", None, 0.2),
        ("team", "Risk", 0.8),
        ("user", None, 0.2),
        ("user", "Risk", 0.2),
        ("user", "Risk", 0.6),
    ]
    rollup_df = jobs.cost_hierarchy_rollup(spark, data_dir)
    actual = collect_sorted(rollup_df, "org_path", "login_count", "share_of_parent")
    assert actual == [("(unassigned)", 1, 0.2), ("Ops", 2, 0.8), ("Ops/Risk", 1, 0.75)]


def test_cpu_time_is_allocated_by_bytes_with_equal_split_fallback(spark, tmp_path):
    scans = [(1, "a", 30), (1, "b", 10), (1, "b", -99), (2, "a", None), (2, "b", 0)]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(1, cpu_time_ms=100), query(2, cpu_time_ms=8)] * 2,
        query_tables=[
            access(n, table, physical_bytes=size) for n, table, size in scans
        ],
    )
    allocations = collect_sorted(
        jobs.table_cpu_allocation(spark, data_dir), "table_name", "allocated_cpu_ms"
    )
    assert allocations == [("a", 79.0), ("b", 29.0)]


def test_query_pattern_ties_at_limit_are_broken_by_text(spark, tmp_path):
    texts = ["x" * length for length in range(60, 0, -1)] + [
        "Z IN (1, 2)",
        "z  in ('a')",
    ]
    queries = [query(n, query_text=text, cpu_time_ms=5) for n, text in enumerate(texts)]
    data_dir = write_inputs(tmp_path, completed_queries=queries * 2)
    actual = collect_sorted(
        jobs.expensive_query_patterns(spark, data_dir),
        "cost_rank",
        "pattern",
        "sum_cpu_ms",
    )
    assert actual == [(1, "z in (?)", 10), *((n + 1, "x" * n, 5) for n in range(1, 50))]


def test_inactive_month_is_zero_filled_and_next_month_has_null_growth(spark, tmp_path):
    data_dir = write_table_accesses(
        tmp_path, ("2025-03-31 23:59", "a"), ("2025-05-01", "a")
    )
    actual = collect_sorted(
        jobs.table_usage_trend(spark, data_dir), "month_start", "query_count", "growth"
    )
    assert [row[1:] for row in actual] == [(1, None), (0, -1.0), (1, None)]


def test_active_user_windows_span_exactly_7_and_30_days(spark, tmp_path):
    events = [(1, "ann"), (7, "bo"), (8, "bo"), (30, "bo"), (31, "BO")]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(day, f"2025-05-{day:02d}", usr=login) for day, login in events
        ],
        query_tables=[access(day, "a") for day, _ in events],
    )
    actual = collect_sorted(
        jobs.rolling_active_users(spark, data_dir),
        "query_date",
        "users_7d",
        "users_30d",
    )
    assert [row[1:] for row in actual] == [(1, 1), (2, 2), (1, 2), (1, 2), (1, 1)]


def test_168_hour_freshness_threshold_is_exclusive(spark, tmp_path):
    reads = [(f"2025-06-{ts}", "a") for ts in ("01", "08", "08 00:30")]
    data_dir = write_table_accesses(tmp_path, ("2025-06-01", "a", True), *reads)
    assert jobs.read_freshness(spark, data_dir).first()[3:] == (3, 2, 1, 168.25, 168.5)


def test_720_hour_unread_write_threshold_is_exclusive(spark, tmp_path):
    writes = [("2025-05-31", "a", True), ("2025-05-31 00:00:01", "b", True)]
    data_dir = write_table_accesses(
        tmp_path, ("2025-05-01", "a"), ("2025-05-01", "b"), *writes
    )
    assert collect_sorted(
        jobs.unread_writes(spark, data_dir), "table_name", "wasted_cpu_ms"
    ) == [("b", 10)]


def test_migration_waves_end_at_exactly_80_and_95_percent(spark, tmp_path):
    reads = [("2025-06-30", table) for table in "a" * 16 + "bbb" + "c"]
    data_dir = write_table_accesses(
        tmp_path, *reads, existing_tables=list(map(listed, "abc"))
    )
    actual = collect_sorted(
        jobs.migration_priority(spark, data_dir),
        "table_name",
        "cumulative_share",
        "wave",
    )
    assert actual == [("a", 0.8, 1), ("b", 0.95, 2), ("c", 1.0, 3)]


def test_performance_profile_counts_failed_queries_once_per_table(spark, tmp_path):
    states = ["FINISHED", "FINISHED", "CANCELED", "FAILED"]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(n, query_state=state) for n, state in enumerate(states)
        ],
        query_tables=[access(n, "a") for n in (0, 1, 2, 3, 3)],
        existing_tables=[listed("a")],
    )
    assert collect_sorted(
        jobs.table_performance_profile(spark, data_dir), "failure_rate"
    ) == [(0.25,)]


def test_reclaimable_storage_uses_first_matching_reason_and_latest_size(
    spark, tmp_path, folder
):
    def make_size_record(table, ts, size):
        table_key = {
            "database_name": "lakehouse",
            "schema_name": "CORE",
            "table_name": table,
        }
        return {
            **table_key,
            "valid_from": datetime.fromisoformat(ts),
            "stored_bytes": size,
        }

    data_dir = write_table_accesses(
        tmp_path,
        ("2025-04-01 23:59", "idle"),
        ("2025-04-02 05:00", "spare"),
        ("2025-06-30", "written", True),
        ("2025-01-01", "busy"),
        ("2025-06-30", "BUSY"),
        existing_tables=list(
            map(listed, ["never", "idle", "spare", "written", "busy"])
        ),
        table_dictionary=[
            make_size_record("never", "2025-06-10", 1),
            make_size_record("idle", "2025-06-10", 900),
            make_size_record("idle", "2025-06-17 01:00", 20),
            make_size_record("idle", "2025-06-17 02:00", 10),
            make_size_record("idle", "2025-06-24", -1),
            make_size_record("spare", "2025-06-24", 300),
        ],
    )
    owners_df = jobs.reclaimable_storage(
        spark, data_dir, Settings(output_dir=folder.path)
    )
    assert owners_df.collect() == [(None, 4, 1, 1, 20, 300, 321)]
    assert dict(
        collect_sorted(
            StoredTable(folder / "drop_candidates").read(), "table_name", "reason"
        )
    ) == {
        "never": "never_queried",
        "idle": "idle",
        "spare": "retirable",
        "written": "retirable",
    }
