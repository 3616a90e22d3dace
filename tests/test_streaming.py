"""The feeds, with rows that arrive late, repeatedly and out of order, and with crashes."""

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tablepulse import Settings
from tablepulse.definitions import get_definition
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import Sources
from tablepulse.sources.store import StoredTable
from tablepulse.streaming import jobs
from tablepulse.streaming.sessions import session_feed
from tests.messy_inputs import generate_messy_tables
from tests.support import (
    access,
    assert_matches_sql,
    collect_sorted,
    query,
    write_inputs,
)

STREAMED_SOURCES_BY_JOB = {
    jobs.stream_user_access: ["completed_queries"],
    jobs.stream_table_usage: ["completed_queries", "query_tables"],
    jobs.stream_query_performance: ["completed_queries"],
    jobs.stream_queue_alerts: ["completed_queries"],
    jobs.stream_user_sessions: ["completed_queries"],
    jobs.stream_listener_ingest: ["listener_events"],
}


@pytest.fixture
def crash(monkeypatch):
    """Runs a job so that it dies right after its n-th commit, before Spark notes the batch."""
    publish = Location.publish_text

    def run(job, after_commits):
        commits = []

        def publish_and_die(location, name, text):
            publish(location, name, text)
            commits.append(name)
            if len(commits) == after_commits:
                raise OSError("lost the cluster")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Location, "publish_text", publish_and_die)
            job()

    return run


@pytest.mark.parametrize("job", STREAMED_SOURCES_BY_JOB, ids=lambda job: job.__name__)
def test_batches_order_and_a_crash_change_nothing(spark, tmp_path, folder, crash, job):
    tables = generate_messy_tables()
    arriving = {name: tables.pop(name) for name in STREAMED_SOURCES_BY_JOB[job]}
    data = write_inputs(tmp_path, **tables)
    settings = Settings(output_dir=folder.path)
    for rows in arriving.values():
        Random(2).shuffle(rows)

    def deliver(third):
        write_inputs(
            tmp_path, **{name: rows[third::3] for name, rows in arriving.items()}
        )
        return job(spark, data, settings)

    assert_matches_sql(deliver(0), data, get_definition(job.__name__))
    crash(lambda: deliver(1), after_commits=1)
    assert_matches_sql(deliver(2), data, get_definition(job.__name__))


def test_later_rows_withdraw_an_alert(spark, tmp_path, folder):
    def alerts_after(numbers, queued_ms):
        rows = [query(n, queued_time_ms=queued_ms) for n in numbers]
        data = write_inputs(tmp_path, completed_queries=rows)
        return jobs.stream_queue_alerts(
            spark, data, Settings(output_dir=folder.path)
        ).count()

    assert alerts_after(range(3), queued_ms=10_001) == 4
    assert alerts_after(range(3, 15), queued_ms=10_000) == 4
    assert alerts_after([15], queued_ms=None) == 0


def test_a_late_query_unites_two_sessions_in_a_running_feed(spark, tmp_path, folder):
    apart = [
        query(1, "2024-10-31 23:40"),
        query(2, "2024-11-01 00:40"),
        query(3, "2025-06-30"),
    ]
    data = write_inputs(tmp_path, completed_queries=apart)
    queries = Sources(spark, data).stream("completed_queries")
    feed = session_feed(queries, folder)
    running = feed.start(every="100 milliseconds")
    try:
        running.processAllAvailable()
        assert collect_sorted(feed.table.read(), "query_count") == [(1,), (1,), (1,)]
        write_inputs(
            tmp_path, completed_queries=[apart[0], query(4, "2024-11-01 00:10")]
        )
        running.processAllAvailable()
        assert collect_sorted(feed.table.read(), "query_count") == [(1,), (3,)]
    finally:
        running.stop()


@pytest.mark.parametrize("after_commits", [2, 4, 5])
def test_each_listener_query_is_appended_once(
    spark, tmp_path, folder, crash, after_commits
):
    def delivery(number, query_id):
        # A made-up event; without an id it is invalid.
        event = {
            "query_id": query_id,
            "state": "FINISHED",
            "create_time": "2025-03-01T10:00:00Z",
        }
        payload = json.dumps(event | {"tables": [{"table": f"t{number}"}]})
        return {
            "delivery_id": number,
            "received_at": datetime(2025, 3, 1),
            "payload": payload,
        }

    def load(*deliveries):
        data = write_inputs(tmp_path, listener_events=list(deliveries))
        return jobs.stream_listener_ingest(
            spark, data, Settings(output_dir=folder.path)
        )

    def stored(name):
        return StoredTable(folder / "live_listener_events" / name).read()

    load(delivery(2, "a"), delivery(1, "a"))
    crash(
        lambda: load(delivery(3, "a"), delivery(4, "b"), delivery(5, "")), after_commits
    )
    counts = load(delivery(6, "b"))
    assert collect_sorted(counts, "delivery_count", "query_count") == [(1, 0), (5, 2)]
    assert collect_sorted(stored("queries"), "query_id", "delivery_id") == [
        ("a", 1),
        ("b", 4),
    ]
    assert collect_sorted(stored("accesses"), "query_id", "table_name") == [
        ("a", "t1"),
        ("b", "t4"),
    ]
    assert collect_sorted(stored("quarantine"), "delivery_id", "reason") == [
        (5, "no_query_id")
    ]


def test_a_feed_without_files_yet_gives_an_empty_table(spark, tmp_path, folder):
    (tmp_path / "completed_queries.parquet").mkdir()
    settings = Settings(output_dir=folder.path)
    assert jobs.stream_user_sessions(spark, str(tmp_path), settings).isEmpty()
    write_inputs(tmp_path, completed_queries=[query(1)])
    assert jobs.stream_user_sessions(spark, str(tmp_path), settings).count() == 1


def test_tables_age_while_nothing_arrives(spark, tmp_path, folder):
    data = write_inputs(
        tmp_path, completed_queries=[query(1)], query_tables=[access(1, "a")]
    )
    for run_time, status in (
        (datetime(2025, 7, 1), "active"),
        (datetime(2026, 3, 1), "stale"),
    ):
        usage = jobs.stream_table_usage(
            spark, data, Settings(run_time, output_dir=folder.path)
        )
        assert collect_sorted(usage, "total_query_count", "usage_status") == [
            (1, status)
        ]
