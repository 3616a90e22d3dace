"""Tests for the audit jobs, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime

import pytest

from tablepulse.audits import jobs
from tests.support import access, employee, collect_sorted, query, write_inputs


@pytest.fixture(scope="module")
def people_dir(spark, tmp_path_factory):
    """Write inputs with active (Ann) and former (Bo, Cy) employees, plus hard-to-resolve logins."""
    logins = [
        "ann.lee@legacy.example",
        "annabel.lee@corp.example",
        "boss",
        "bo.kim@corp.example",
    ]
    queries = [
        query(n, usr=login) for n, login in enumerate([*logins, "bo.kim@other.example"])
    ]
    queries += [
        query(5, "2025-04-02 06:00"),
        query(6, "2025-04-02 05:59:59"),
        queries[1],
    ]
    queries += [
        query(7, "2025-06-01 05:59:59", usr="cy.roe"),
        query(8, usr="sa_loader"),
    ]
    aliases = {
        "boss": "ann.lee@corp.example",
        "bo.kim@other.example": "ann.lee@corp.example",
    }
    grants = [
        ("Ann.Lee@corp.example", 1),
        ("ann.lee@corp.example", 2),
        ("nobody", 1),
        (None, 3),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("people"),
        completed_queries=queries,
        query_tables=[access(n, f"t{n}", is_output=n == 6) for n in range(9)],
        employee_list=[
            employee(1, "Ann", "Lee"),
            employee(2, "Bo", "Kim", active_status=0),
            employee(3, "Cy", "Roe", active_status=None),
        ],
        email_aliases=[
            {"login_email": login, "hr_email": hr_email}
            for login, hr_email in aliases.items()
        ],
        access_roles=[
            {"id": n, "name": "idle" if n == 3 else "reader"} for n in (1, 2, 3)
        ],
        role_grants=[
            {"subject_user": login, "role_id": role_id} for login, role_id in grants
        ],
    )


def test_quality_report_counts_failed_rows_per_check(spark, tmp_path):
    valid_query = query(1, wall_time_ms=0)
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            valid_query,
            valid_query,
            valid_query,
            query(2, usr=None, wall_time_ms=-1),
        ],
        query_tables=[access(1, "a"), access(1, None), access(9, "a", None)],
        access_roles=[{"id": 1, "name": "reader"}],
        role_grants=[{"role_id": 1}, {"role_id": 2}],
        email_aliases=[
            {"login_email": "a", "hr_email": hr_email} for hr_email in ("b", "b", None)
        ],
        employee_list=[employee(1, "Ann", "Lee"), employee(2, "Bo", None)],
        dbt_models=[{"unique_id": "nameless"}],
    )
    report_df = jobs.source_quality_report(spark, data_dir)
    assert collect_sorted(
        report_df, "check_name", "rows_checked", "rows_failed", "passed"
    ) == [
        ("access_no_direction", 3, 1, False),
        ("access_no_name", 3, 1, False),
        ("access_orphan", 3, 1, False),
        ("alias_conflict", 3, 0, True),
        ("employee_unusable", 2, 1, False),
        ("grant_unknown_role", 2, 1, False),
        ("model_no_name", 1, 1, False),
        ("query_bad_wall", 4, 1, False),
        ("query_no_tables", 4, 1, False),
        ("query_no_user", 4, 1, False),
        ("query_repeated", 4, 2, False),
    ]


def test_late_arrival_thresholds_are_exclusive(spark, tmp_path):
    log_times = ["06-01 01:00", "06-04 00:00", "06-08 00:00", "06-08 00:00:00.9"]
    queries = [
        query(n, "2025-06-01", f"2025-{log_time}")
        for n, log_time in enumerate(log_times)
    ]
    audit_df = jobs.late_arrival_audit(
        spark, write_inputs(tmp_path, completed_queries=queries * 2)
    )
    assert audit_df.collect() == [(date(2025, 6, 1), 4, 3, 2, 1, 3, 168 * 3600)]


def test_noise_exclusion_assigns_first_matching_outcome(spark, tmp_path):
    table_names = ["tmp", "xdbt_tmp", "tmp_$", "tmpl", "xydbt_tmp$", "a$b", None]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[query(1), query(1), query(2, query_state="FAILED")],
        query_tables=[
            *(access(1, name) for name in table_names),
            access(2, None),
            access(3, None),
        ],
    )
    assert dict(
        collect_sorted(
            jobs.noise_exclusion_audit(spark, data_dir), "outcome", "access_rows"
        )
    ) == {
        "kept": 2,
        "temp_table": 1,
        "temp_lookalike": 1,
        "build_temp": 1,
        "hidden_table": 1,
        "null_name": 1,
        "not_finished": 1,
        "no_query": 1,
    }


def test_incremental_drift_counts_late_rows_behind_watermark(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(1, "2025-06-16"),
            query(2, "2025-06-16", logged="2025-06-20"),
        ],
        query_tables=[access(1, "a"), access(1, "b"), access(2, "b", physical_bytes=5)],
    )
    drift_rows = jobs.incremental_drift_audit(spark, data_dir).collect()
    assert drift_rows == [("lakehouse", "core", "b", 2, 1, 1, 5, 0)]


def test_reports_gaps_between_identity_matching_strategies(spark, people_dir):
    assert collect_sorted(
        jobs.identity_gap_audit(spark, people_dir), "user_email", "gap", "query_count"
    ) == [
        ("annabel.lee@corp.example", "unmatched", 1),
        ("bo.kim@other.example", "different", 1),
        ("boss", "full_only", 1),
    ]


def test_resolves_legacy_login_via_domain_mapping(spark, people_dir):
    rows = collect_sorted(
        jobs.legacy_domain_logins(spark, people_dir), "user_email", "resolved_by"
    )
    assert rows == [("ann.lee@legacy.example", "bridge")]


def test_suggests_alias_for_long_form_of_name(spark, people_dir):
    suggestions = jobs.alias_suggestions(spark, people_dir).collect()
    assert suggestions == [("annabel.lee@corp.example", "ann.lee", 1, "Ann Lee", 1)]


def test_role_usage_includes_90_day_lookback_boundary(spark, people_dir):
    usage_df = jobs.role_usage(spark, people_dir)
    assert collect_sorted(usage_df, *usage_df.columns) == [
        ("idle", 0, 0, 0, 0, 0),
        ("reader", 2, 1, 0, 1, 1),
    ]


def test_reports_former_employee_without_roles_only_if_active_within_30_days(
    spark, people_dir
):
    audit_df = jobs.leaver_access_audit(spark, people_dir)
    rows = collect_sorted(
        audit_df, "user_email", "role_count", "recent_queries", "last_accessed_ts"
    )
    assert rows == [("bo.kim@corp.example", 0, 1, datetime(2025, 6, 30, 12))]
