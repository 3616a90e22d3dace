"""Generate small input tables that consist mostly of edge cases.

All people, names and payloads are synthetic, and some payloads are deliberately malformed.
Values are drawn from short lists so that ties, duplicates and boundary values are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

Rows = list[dict]

RUN_TIME = datetime(2025, 7, 1, 6)

LOGINS = [
    *(
        f"{name}@corp.example"
        for name in ("ann.lee", "bo.kim", "cy.roe", "di.fox", "al.lee")
    ),
    "Ann.Lee@Corp.Example",
    "ann.lee@legacy.example",
    "bo.kim@legacy.example",
    "annabel.lee@corp.example",
    "a.lee@partner.example",
    "ÉVA.NAGY@corp.example",
    "cy.roe",
    "cy.roe ",
    "sam.ito@corp.example",
    "sa_loader",
    "SA_Loader",
    "<sep-system-user>",
    ".lee@corp.example",
    "",
    None,
]
TABLES = [
    *(("lakehouse", "core", f"t{i}") for i in range(12)),
    *(("warehouse", "mart", f"m{i}") for i in range(6)),
    ("lakehouse", "core", "T0"),
    ("Lakehouse", "core", "t1"),
    ("lakehouse", "a.b", "c"),
    ("lakehouse", "a", "b.c"),
    ("lakehouse", "a b", "étage"),
    ("lakehouse", "core", ""),
    ("lakehouse", "core", "tmp"),
    ("lakehouse", "core", "xdbt_tmp"),
    ("warehouse", "pg_catalog", "pg_class"),
    ("appdb", "public", "users"),
]
NOISE_TABLES = [
    ("lakehouse", "core", "tmp_x"),
    ("lakehouse", "core", "tmpl"),
    ("lakehouse", "core", "xydbt_tmp"),
    ("lakehouse", "core", "t0$files"),
    ("lakehouse", "information_schema", "tables"),
    ("system", "runtime", "nodes"),
    (None, "core", "t0"),
    ("lakehouse", None, "t0"),
    ("lakehouse", "core", None),
]
RARE_TABLES = [("lakehouse", "archive", f"r{i:02d}") for i in range(70)]


def generate_messy_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    queries, accesses = _query_logs(rng)
    return {
        "completed_queries": queries,
        "query_tables": accesses,
        "existing_tables": _listings(rng),
        "dbt_models": _model_uploads(rng),
        "employee_list": _employees(rng),
        "email_aliases": _aliases(),
        "access_roles": [
            {"id": role_id, "name": name}
            for role_id, name in enumerate(
                ["reader", "Reader", "writer", "writer", "idle"]
            )
        ],
        "role_grants": [
            {
                "subject_user": rng.choice(LOGINS),
                "role_id": rng.choice([0, 1, 2, 3, 99]),
            }
            for _ in range(30)
        ],
        "listener_events": _deliveries(rng),
        "access_history": _access_history(rng),
        "job_history": _job_history(rng),
        "lineage_log": _lineage_log(rng),
        "table_columns": _captured_columns(rng),
        "statement_log": _statements(rng),
        "scan_log": _step_slices(rng),
        "table_dictionary": _data_dictionary(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    """Return a random timestamp that falls on or next to a window boundary half of the time."""
    if rng.random() < 0.5:
        return RUN_TIME - timedelta(
            minutes=15 * rng.randrange(96 * rng.choice([5, 40, 270]))
        )
    days = rng.choice(
        [0, 1, 2, 3, 4, 7, 10, 14, 17, 30, 90, 114, 180, 181, 182, 187, 194]
    )
    return RUN_TIME - timedelta(
        days=days,
        hours=rng.choice([0, 0, 0, 3.5, 6]),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )


def _with_duplicates(rng: Random, rows: Rows) -> Rows:
    rows = rows + rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _query_logs(rng: Random) -> tuple[Rows, Rows]:
    metric_values = [
        None,
        -5,
        0,
        0,
        1,
        7,
        7,
        1000,
        1001,
        10_000,
        10_001,
        65_000,
        1_800_000,
        90_000_000,
    ]
    metric_columns = """wall_time_ms cpu_time_ms queued_time_ms peak_user_memory_bytes completed_splits
        peak_task_total_memory total_bytes total_rows output_bytes""".split()
    query_texts = [
        None,
        "",
        "SELECT 1",
        "select  22\n",
        "a IN (1, 2,3) , 'x''y' 'open",
        "É\tWHERE x = ?",
    ]
    queries, accesses = [], []
    for query_id in rng.sample(range(5000), 900):
        create_time = _random_timestamp(rng)
        delay = timedelta(hours=rng.choice([0, 0, 0, 0, -0.0004, 1, 30, 72, 168, 300]))
        queries.append(
            {
                "query_id": query_id,
                "create_time": create_time,
                "logged_at": create_time + delay,
                "usr": rng.choice(LOGINS),
                "source": rng.choice(["cli", "CLI", "", "<unknown>", None]),
                "resource_group_id": rng.choice(
                    ["adhoc", "adhoc", "(unassigned)", None]
                ),
                "query_state": rng.choice(["FINISHED"] * 6 + ["FAILED", "CANCELED"]),
                "query_text": rng.choice(query_texts),
                **{column: rng.choice(metric_values) for column in metric_columns},
            }
        )
        tables = rng.choices(TABLES[:5] * 6 + TABLES + NOISE_TABLES, k=rng.randrange(8))
        if rng.random() < 0.1:
            tables += TABLES[:4]
        if rng.random() < 0.15:
            tables.append(rng.choice(RARE_TABLES))
        if create_time < RUN_TIME - timedelta(days=91) and rng.random() < 0.03:
            tables += rng.sample(RARE_TABLES, rng.choice([45, 68]))
        accesses += [
            {
                "query_id": query_id if rng.random() < 0.98 else -query_id - 1,
                **dict(zip(["catalog_name", "schema_name", "table_name"], table)),
                "is_output": rng.choice([False] * 22 + [True, None]),
                "physical_bytes": rng.choice(metric_values),
                "physical_rows": rng.choice(metric_values),
            }
            for table in tables
        ]
    return _with_duplicates(rng, queries + queries[:3] * 20), _with_duplicates(
        rng, accesses
    )


def _listings(rng: Random) -> Rows:
    listing_dates = [date(2025, 6, day) for day in (10, 17, 24, 29, 30)] + [
        RUN_TIME.date()
    ]
    tables = (
        TABLES + RARE_TABLES + NOISE_TABLES[:5] + [("warehouse", "mart", "never_used")]
    )
    rows = [
        {
            "table_catalog": catalog,
            "table_schema": rng.choice([schema, schema, schema.upper()]),
            "table_name": name,
            "listed_on": listing_date,
        }
        for listing_date in listing_dates
        for catalog, schema, name in tables
        if catalog != "appdb" and rng.random() < 0.75
    ]
    system_only_listing = rows[0] | {
        "table_schema": "pg_catalog",
        "listed_on": date(2025, 6, 20),
    }
    return _with_duplicates(rng, [*rows, system_only_listing])


def _model_uploads(rng: Random) -> Rows:
    return [
        {
            "unique_id": rng.choice(["model.a", "model.b"]),
            "database_name": catalog,
            "schema_name": rng.choice([schema, schema.upper()]),
            "alias": rng.choice([name] * 5 + [None]),
            "materialization": rng.choice(["table", "view", None]),
            "owner": rng.choice(["ann.lee@corp.example", "", None]),
            "tags": rng.choice(['["nightly"]', None]),
            "path": f"models/{name}.sql",
            "package_name": rng.choice(["core", None]),
            "description": rng.choice(["One row per account.", "", None]),
            "generated_at": rng.choice([None, RUN_TIME, RUN_TIME - timedelta(days=9)]),
        }
        for catalog, schema, name in rng.choices(TABLES[::2] + RARE_TABLES[::5], k=120)
    ]


def _employees(rng: Random) -> Rows:
    people = [
        ("Ann", "Lee"),
        ("Bo", "Kim"),
        ("Cy", "Roe"),
        ("Éva", "Nagy"),
        ("Alex", "Lee"),
    ]
    people += [("Di", None), ("", "Lee"), ("Sam", "Ito")]
    cost_centers = ["Growth", "growth", "Risk & Légal/EU", "", None]
    hierarchy_paths = [
        "Ops/Growth",
        "Ops/Risk/EU",
        "Ops",
        "/Ops//X/",
        "",
        "(unassigned)/Y",
        None,
    ]
    return [
        {
            "record_id": record_id,
            "primary_work_email": rng.choice(
                [f"{first}.{last}@corp.example", f"{first}@people.example", None]
            ),
            "first_name": first,
            "last_name": last,
            "full_name": rng.choice([f"{first} {last}"] * 3 + [None]),
            "job_title": rng.choice(["Analyst", "Engineer", None]),
            "cost_center": rng.choice(cost_centers),
            "cost_center_hierarchy": rng.choice(hierarchy_paths),
            "active_status": rng.choice([1, 0, 0, None]),
            "is_deleted": rng.choice([False] * 5 + [True, None]),
            "added_at": rng.choice([datetime(2024, 1, 1), datetime(2025, 4, 1)]),
        }
        for record_id, (first, last) in enumerate(rng.choices(people, k=32))
    ]


def _aliases() -> Rows:
    pairs = [
        ("di.fox@corp.example", "bo.kim@corp.example"),
        ("di.fox@corp.example", "sam.ito@elsewhere.example"),
        ("di.fox@corp.example", None),
        ("cy.roe@corp.example", "Ann.Lee@corp.example"),
        ("cy.roe", "ann.lee@corp.example"),
        ("Bo.Kim@corp.example", "ann.lee@corp.example"),
        ("bo.kim@legacy.example", None),
        (None, "ann.lee@corp.example"),
        (None, "bo.kim@corp.example"),
    ]
    return [{"login_email": login, "hr_email": hr_email} for login, hr_email in pairs]


def _deliveries(rng: Random) -> Rows:
    timestamps = [
        "2025-03-01T23:30:00.250Z",
        "2025-03-09T02:30:00Z",
        "2025-03-02T01:00:00+05:30",
    ] * 4
    timestamps += [
        "2025-11-02T04:45:00Z",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
    ]
    timestamps += [
        "2025-03-01T10:00:00",
        "2025-03-01 10:00:00Z",
        "2025-03-01T10:00:00Z\n",
        5,
        None,
    ]
    metric_values = [1, 1, 2**40, -3, 2**70, 1.5, "n/a", "7", True, None]

    def make_table_entry() -> object:
        catalog, schema, table = rng.choice(TABLES + NOISE_TABLES)
        fields = {
            "catalog": catalog,
            "schema": schema,
            "table": rng.choice([table] * 6 + [7, {"name": table}]),
            "output": rng.choice([True, False, False, "true", 1, None]),
            "bytes": rng.choice(metric_values),
            "rows": rng.choice(metric_values),
        }
        return rng.choice([fields] * 8 + [None, "t0", [], {}])

    def make_payload() -> str | None:
        event = {
            "query_id": rng.choice(
                [f"q{rng.randrange(120)}"] * 12 + ["", " ", 7, None]
            ),
            "state": rng.choice(["FINISHED"] * 9 + ["FAILED", "finished", "", 1, None]),
            "create_time": rng.choice(timestamps),
            "context": rng.choice(
                [{"user": rng.choice(LOGINS), "source": 5}] * 5 + ["x"]
            ),
            "stats": rng.choice(
                [{"wall_ms": rng.choice(metric_values), "cpu_ms": 2}] * 5 + [[1]]
            ),
            "tables": rng.choice(
                [[make_table_entry() for _ in range(3)]] * 5 + [[], "none", {}, None]
            ),
            "statement": 'SELECT "}"',
        }
        text = json.dumps(
            {key: value for key, value in event.items() if rng.random() < 0.97}
        )
        single_quoted = text.replace('"', "'")
        malformed = [
            text[:-1],
            text[:70],
            text + text,
            text + "]",
            f"[{text}]",
            single_quoted,
        ]
        return rng.choice(
            [text] * 30 + [f" {text}\n", *malformed, "", "null", "17", None]
        )

    return [
        {
            "delivery_id": delivery_id,
            "received_at": _random_timestamp(rng),
            "payload": make_payload(),
        }
        for delivery_id in rng.sample(range(1000), 400)
    ]


def _access_history(rng: Random) -> Rows:
    object_names = [
        f"LAKEHOUSE.{name}" for name in ("CORE.T0", "CORE.T1", '"a.b".C', 'CORE."T0"')
    ] * 3
    object_names += ["LAKEHOUSE.CORE.TMP_X", "A. B.É\n"]
    object_names += ["CORE.T0", "A.B.C.D", "A..C", 'A."".C', 'A.B"x".C']

    def make_objects() -> list | None:
        entries = [
            {
                "object_domain": rng.choice(
                    ["Table"] * 4 + ["View", "Stage", "table", None]
                ),
                "object_name": rng.choice([*object_names, None]),
                "column_names": rng.choice(
                    [
                        None,
                        rng.choices(
                            ["ID", "id", "Name ", "", None], k=rng.randrange(5)
                        ),
                    ]
                ),
            }
            for _ in range(rng.randrange(4))
        ]
        return rng.choice([entries] * 4 + [[None, *entries], None])

    rows = [
        {
            "query_id": f"h{i}",
            "query_start_time": _random_timestamp(rng),
            "user_name": rng.choice(["ANN.LEE@CORP.EXAMPLE", "SA_LOADER", None]),
            "objects_accessed": make_objects(),
            "objects_modified": make_objects(),
        }
        for i in range(80)
    ]
    return _with_duplicates(rng, rows)


def _job_history(rng: Random) -> Rows:
    def make_table_reference() -> dict | None:
        name_parts = rng.choice(
            TABLES[:4] * 3 + NOISE_TABLES + [("lakehouse", "_results", "anon")]
        )
        reference = dict(zip(["project_id", "dataset_id", "table_id"], name_parts))
        return rng.choice([reference] * 5 + [None])

    errors = [None] * 4 + [
        {"reason": reason} for reason in ("stopped", "invalid", None)
    ]
    rows = [
        {
            "job_id": f"j{i}",
            "creation_time": _random_timestamp(rng),
            "user_email": rng.choice(LOGINS),
            "job_state": rng.choice(["DONE", "DONE", "RUNNING"]),
            "error_result": rng.choice(errors),
            "referenced_tables": rng.choice(
                [None, [make_table_reference() for _ in range(4)]]
            ),
            "destination_table": make_table_reference(),
            "exported_at": RUN_TIME + timedelta(hours=export_index),
        }
        for i in range(60)
        for export_index in range(rng.randint(1, 3))
    ]
    return _with_duplicates(rng, rows)


def _lineage_log(rng: Random) -> Rows:
    def make_endpoint(prefix: str) -> dict:
        name_parts = rng.choice(
            TABLES[:4] * 3 + NOISE_TABLES + [(None, None, None)] * 4
        )
        return dict(
            zip(
                [f"{prefix}_catalog", f"{prefix}_schema", f"{prefix}_table"], name_parts
            )
        )

    rows = [
        {
            "statement_id": rng.choice([f"s{rng.randrange(40)}"] * 9 + [None]),
            "event_time": _random_timestamp(rng),
            "created_by": rng.choice(LOGINS),
            **make_endpoint("source"),
            **make_endpoint("target"),
        }
        for _ in range(120)
    ]
    return _with_duplicates(rng, rows)


def _captured_columns(rng: Random) -> Rows:
    return [
        {
            "entry_id": entry_id,
            "table_catalog": catalog,
            "table_schema": rng.choice([schema, schema.upper()]),
            "table_name": name,
            "captured_on": date(2025, 6, rng.choice([1, 20])),
            "ordinal_position": rng.randint(1, 5),
            "column_name": rng.choice(["id", "ID", "Prix_été.2", "顧客 名", ""]),
            "data_type": rng.choice(["bigint", "varchar", None]),
            "description": rng.choice(
                ["The core ID,\nof an account", "e\u0301 ½", "", None]
            ),
            "sample_values": rng.choice([["1", None, ""], [], None]),
        }
        for entry_id, (catalog, schema, name) in enumerate(
            rng.choices(TABLES[1:], k=200)
        )
    ]


def _statements(rng: Random) -> Rows:
    rows = [
        {
            "statement_id": statement_id,
            "started_at": RUN_TIME - timedelta(hours=6 * rng.randrange(12)),
            "user_name": rng.choice(LOGINS),
            "client_name": rng.choice(["cli", None]),
            "aborted": rng.choice([False, False, True, None]),
        }
        for statement_id in range(-2, 38)
    ]
    return _with_duplicates(rng, rows)


def _step_slices(rng: Random) -> Rows:
    rows = [
        {
            "statement_id": i // 12 - 2,
            "step_no": i % 12 // 3,
            "slice_no": i % 3,
            "step_kind": rng.choice(
                ["scan"] * 4 + ["insert", "delete", "spool", "SCAN", None]
            ),
            "table_id": rng.choice([*range(8), -1, None]),
            "row_count": rng.choice([None, 0, 7]),
            "byte_count": rng.choice([None, None, -5, 1000]),
        }
        for i in range(540)
    ]
    return _with_duplicates(rng, rows)


def _data_dictionary(rng: Random) -> Rows:
    scanned_tables = TABLES[:2] * 3 + NOISE_TABLES[5:]
    other_tables = TABLES + RARE_TABLES

    def make_name_fields(table_id: int) -> dict:
        table = rng.choice(scanned_tables if table_id < 8 else other_tables)
        return dict(zip(["database_name", "schema_name", "table_name"], table))

    rows = [
        {
            "table_id": table_id,
            "valid_from": RUN_TIME - timedelta(hours=6 * intervals_ago),
            **make_name_fields(table_id),
            "stored_bytes": rng.choice([None, -1, 0, 10, 2**40]),
        }
        for table_id in range(60)
        for intervals_ago in rng.sample(range(12), 5)
    ]
    return _with_duplicates(rng, rows)
