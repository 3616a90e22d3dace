"""Tests for ingesting other engines' logs. Payloads are synthetic, some deliberately malformed."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, to_timestamp_ntz, when

from tablepulse import NoiseRules, Settings
from tablepulse.ingest import job_history, jobs
from tablepulse.ingest.normalized import NormalizedLog
from tablepulse.plans.daily import describe_models, run_models
from tablepulse.sources.inputs import Sources
from tablepulse.sources.store import StoredTable
from tablepulse.streaming import jobs as streaming
from tests.support import collect_sorted, write_inputs

EVENT = {
    "query_id": "q",
    "state": "FINISHED",
    "create_time": "2025-03-01T03:00:00.250+05:30",
}


def ingest(spark, tmp_path, folder, payloads):
    rows = [
        {"delivery_id": n, "payload": payload} for n, payload in enumerate(payloads)
    ]
    data_dir = write_inputs(tmp_path, listener_events=rows)
    return jobs.listener_event_ingest(spark, data_dir, Settings(output_dir=folder.path))


def test_invalid_payloads_are_quarantined_with_reason(spark, tmp_path, folder):
    expected_reasons = {
        None: "empty_payload",
        " ": "empty_payload",
        "[]": "not_a_json_object",
        json.dumps(EVENT)[:-1]: "not_a_json_object",
        json.dumps(EVENT) + " trailing": "not_a_json_object",
        json.dumps(EVENT) + ",0] junk": "not_a_json_object",
        json.dumps(EVENT) + ',"x":0} junk': "not_a_json_object",
        json.dumps(EVENT) + ',"x":0': "not_a_json_object",
        json.dumps(EVENT | {"query_id": 7}): "no_query_id",
        json.dumps(EVENT | {"state": ""}): "no_state",
        json.dumps(EVENT | {"create_time": "2025-02-30T10:00:00Z"}): "bad_create_time",
        json.dumps(EVENT | {"create_time": "2025-02-20T10:00:00"}): "bad_create_time",
    }
    assert ingest(spark, tmp_path, folder, expected_reasons).isEmpty()
    quarantine_df = StoredTable(folder / "listener_events" / "quarantine").read()
    assert dict(collect_sorted(quarantine_df, "payload", "reason")) == expected_reasons


def test_type_mismatch_nulls_only_affected_column(spark, tmp_path, folder):
    nested_fields = {
        "context": {"user": 5, "source": " CLI "},
        "stats": {"wall_ms": "n/a", "cpu_ms": 12, "queued_ms": "3"},
        "tables": [None, {"table": "a", "output": "true", "bytes": 1.5, "rows": 4}],
    }
    df = ingest(spark, tmp_path, folder, [json.dumps(EVENT | nested_fields)])
    query_rows = collect_sorted(
        df, "create_time", "usr", "source", "wall_time_ms", "cpu_time_ms"
    )
    assert (
        query_rows
        == [(datetime(2025, 2, 28, 21, 30, 0, 250_000), None, " CLI ", None, 12)] * 2
    )
    access_columns = [
        "access_no",
        "table_name",
        "is_output",
        "physical_bytes",
        "physical_rows",
    ]
    assert collect_sorted(df, *access_columns) == [
        (1, None, None, None, None),
        (2, "a", None, None, 4),
    ]


@pytest.mark.parametrize(
    "job", [jobs.listener_event_ingest, streaming.stream_listener_ingest]
)
def test_duplicate_unknown_json_key_is_ignored(spark, tmp_path, job):
    payload = json.dumps(EVENT)[:-1] + ', "context": {"user": "a", "x": 1, "x": 2}}'
    data_dir = write_inputs(
        tmp_path, listener_events=[{"delivery_id": 1, "payload": payload}]
    )
    assert collect_sorted(job(spark.newSession(), data_dir), "query_state") == [
        ("FINISHED",)
    ]


def test_object_names_are_parsed_or_quarantined(spark, tmp_path, folder):
    domains = {
        'DB."My.Schema".T': "Table",
        "DB.T": "View",
        None: "Table",
        "JUST_A_STAGE": "Stage",
    }
    objects = [
        {"object_name": name, "object_domain": domain}
        for name, domain in domains.items()
    ]
    row = {"query_id": "q", "objects_accessed": objects}
    data_dir = write_inputs(tmp_path, access_history=[row, row])
    df = jobs.normalize_access_history(
        spark, data_dir, Settings(output_dir=folder.path)
    )
    assert collect_sorted(df, "catalog_name", "schema_name", "table_name") == [
        ("db", "My.Schema", "t")
    ]
    quarantine_df = StoredTable(folder / "access_history" / "quarantine").read()
    assert collect_sorted(quarantine_df, "object_no", "reason") == [
        (2, "not_three_segments"),
        (3, "no_name"),
    ]


def test_lineage_rows_without_statement_id_are_quarantined(spark, tmp_path, folder):
    data_dir = write_inputs(
        tmp_path, lineage_log=[{"statement_id": "s"}, {"source_table": "lost"}]
    )
    assert jobs.normalize_lineage_log(
        spark, data_dir, Settings(output_dir=folder.path)
    ).isEmpty()
    quarantine_df = StoredTable(folder / "lineage_log" / "quarantine").read()
    assert collect_sorted(quarantine_df, "source_table", "reason") == [
        ("lost", "no_statement_id")
    ]


def test_scans_resolve_point_in_time_table_name_or_are_quarantined(
    spark, tmp_path, folder
):
    def make_entry(day, name):
        name_fields = {"database_name": "db", "schema_name": "s", "table_name": name}
        return {"table_id": 7, "valid_from": datetime(2025, 6, day), **name_fields}

    statements = [
        {"statement_id": n, "started_at": datetime(2025, 6, n)} for n in range(1, 6)
    ]
    scan = {"step_no": 0, "step_kind": "scan", "table_id": 7, "byte_count": 5}
    data_dir = write_inputs(
        tmp_path,
        table_dictionary=[
            make_entry(2, "old"),
            make_entry(3, "old"),
            make_entry(4, "new"),
            make_entry(5, None),
        ],
        statement_log=statements,
        scan_log=[scan | {"statement_id": n // 2, "slice_no": n % 2} for n in range(12)]
        * 2,
    )
    df = jobs.normalize_scan_log(spark, data_dir, Settings(output_dir=folder.path))
    actual = collect_sorted(
        df, "query_id", "table_name", "physical_bytes", "physical_rows"
    )
    assert actual == [
        ("2", "old", 10, None),
        ("3", "old", 10, None),
        ("4", "new", 10, None),
    ]
    quarantine_df = (
        StoredTable(folder / "scan_log" / "quarantine").read().where("slice_no = 0")
    )
    expected_reasons = {
        0: "unknown_statement",
        1: "unknown_table_id",
        5: "incomplete_name",
    }
    assert collect_sorted(quarantine_df, "statement_id", "reason") == list(
        expected_reasons.items()
    )


def test_models_run_on_normalized_job_history(spark, small_dir, folder):
    sources = Sources(spark, small_dir)
    sources = sources.using(**job_history.normalize(sources["job_history"]).as_inputs())
    for settings in Settings().schedule(every_days=14, runs=2):
        run_models(sources, folder, settings)
    assert all(row.query_total > 0 for row in describe_models(folder).collect())


def test_column_mapping_normalizes_generic_scan_log(spark):
    rows = [(1, "2025-03-01", 0), (2, "2025-03-01", 1)]
    statements_df = spark.createDataFrame(rows, ["id", "at", "aborted"])
    scans_df = spark.createDataFrame(
        [(1, "orders"), (2, "refunds")], ["id", "relation"]
    )
    log = NormalizedLog.from_columns(
        statements_df,
        {
            "query_id": col("id"),
            "create_time": to_timestamp_ntz("at"),
            "query_state": when(col("aborted") == 0, "FINISHED").otherwise("FAILED"),
        },
        scans_df,
        {
            "query_id": col("id"),
            "catalog_name": lit("warehouse"),
            "schema_name": lit("public"),
            "table_name": col("relation"),
        },
    )
    assert collect_sorted(
        log.as_query_log(NoiseRules()).facts(), "query_id", "table_name"
    ) == [(1, "orders")]
