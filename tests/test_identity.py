"""Tests for resolving logins to employees. All people and email addresses are fictional."""

import pytest

from tablepulse import LoginRules
from tablepulse.models.identity import People
from tablepulse.sources.inputs import Sources
from tests.support import employee, collect_sorted, write_inputs


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    aliases = [
        ("nick@corp.example", "bo.kim@corp.example"),
        ("nick@corp.example", "zed@corp.example"),
        ("alee@legacy.example", "bo.kim@unknown.example"),
        ("void@corp.example", None),
    ]
    grants = [
        ("ALEE@corp.example", 2),
        ("alee@corp.example", 1),
        ("alee@corp.example", 3),
    ]
    data_dir = write_inputs(
        tmp_path_factory.mktemp("people"),
        employee_list=[
            employee(
                1, "Ann", "Lee", primary_work_email="ALee@corp.example", active_status=0
            ),
            employee(2, "Ann", "Lee", primary_work_email="alee@corp.example"),
            employee(3, "Ann", "Lee", primary_work_email="alee2@corp.example"),
            employee(4, "Bo", "Kim"),
            employee(5, "Cy", "Roe", is_deleted=None),
        ],
        email_aliases=[
            {"login_email": login, "hr_email": hr_email} for login, hr_email in aliases
        ],
        access_roles=[
            {"id": n, "name": name} for n, name in enumerate(["b", "B", "b"], 1)
        ],
        role_grants=[
            {"subject_user": user, "role_id": n} for user, n in [*grants, (None, 1)]
        ],
    )
    return Sources(spark, data_dir)


def resolve(people, logins):
    logins_df = people.employees.sparkSession.createDataFrame(
        [(x,) for x in logins], ["user_email"]
    )
    return {row.user_email: row for row in people.resolve(logins_df).collect()}


def test_resolution_precedence_is_alias_bridge_email_handle(sources):
    expected = {
        "nick@corp.example": ("alias", "email", 4),
        "alee@legacy.example": ("alias", "handle", 4),
        "alee2@legacy.example": ("bridge", "email", 3),
        "ann.lee@legacy.example": ("login", "handle", 2),
        "alee@corp.example": ("login", "email", 2),
        "bo.kim": ("login", "handle", 4),
        "bo.kim ": ("login", "none", None),
        "void@corp.example": ("login", "none", None),
        "cy.roe@corp.example": ("login", "none", None),
    }
    resolved = resolve(People.of(sources, LoginRules()), expected)
    assert {
        k: (r.resolved_by, r.matched_by, r.record_id) for k, r in resolved.items()
    } == expected


def test_without_overrides_matches_on_login_only(sources):
    people = People.of(sources, LoginRules()).without_overrides()
    resolved = resolve(people, ["nick@corp.example", "alee2@legacy.example"])
    assert {row.record_id for row in resolved.values()} == {None}


def test_resolves_multiple_legacy_domains(sources):
    domain_pairs = (("old.example", "corp.example"), ("older.example", "corp.example"))
    expected = {
        "alee2@old.example": 3,
        "alee2@older.example": 3,
        "alee2@legacy.example": None,
    }
    resolved = resolve(
        People.of(sources, LoginRules(domain_pairs=domain_pairs)), expected
    )
    assert {login: row.record_id for login, row in resolved.items()} == expected


def test_service_account_prefix_is_matched_literally(sources):
    expected = {
        "sa_etl": "service_account",
        "sam.ito": "human",
        "<sep-system-user>": "system",
    }
    resolved = resolve(People.of(sources, LoginRules()), expected)
    assert {login: row.user_type for login, row in resolved.items()} == expected


def test_roles_are_distinct_and_sorted(sources):
    roles_df = People.of(sources, LoginRules()).roles()
    assert collect_sorted(roles_df, "user_email", "roles") == [
        ("alee@corp.example", ["B", "b"])
    ]
