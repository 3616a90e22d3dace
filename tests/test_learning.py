"""Tests for the ML jobs: accuracy on a holdout month, data leakage and edge-case inputs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest

from tablepulse.definitions import get_definition
from tablepulse.learning import jobs
from tests.messy_inputs import generate_messy_tables
from tests.support import (
    access,
    query_duckdb,
    assert_same_rows,
    collect_sorted,
    query,
    write_inputs,
)

JUNE = datetime(2025, 6, 1)
FACTS = get_definition("table_access_facts")
QUERIES = get_definition("single_queries")


@pytest.fixture(scope="module")
def other_june(spark, tmp_path_factory):
    """Write the messy dataset with altered states and metrics for queries from June onward."""
    tables = generate_messy_tables()
    overrides = {"wall_time_ms": 5, "cpu_time_ms": 5, "logged_at": datetime(2026, 1, 1)}
    tables["completed_queries"] = [
        (
            row | overrides | {"query_state": "FINISHED"}
            if row["create_time"] >= JUNE
            else row
        )
        for row in tables["completed_queries"]
    ]
    tables["completed_queries"].append(query(9999, resource_group_id="new"))
    tables["query_tables"] = [
        row | {"physical_bytes": 1} for row in tables["query_tables"]
    ]
    return write_inputs(tmp_path_factory.mktemp("other_june"), **tables)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write five months of two synthetic workloads, including duplicate rows and null logins.

    Queries on ``huge`` are slow and have a 50% failure rate. Queries on ``daily`` tables are fast,
    and each also reads a table that is never used again.
    """
    queries, accesses = [], []
    for n in range(1500):
        create_time, is_slow = (
            str(datetime(2025, 2, 1) + timedelta(minutes=144 * n)),
            n % 5 == 0,
        )
        state = "FAILED" if n % 10 == 0 else "FINISHED"
        wall_ms = 60_000 if is_slow else 100
        login = [None, "Ann", "ann"][n % 3]
        queries += [
            query(n, create_time, usr=login, query_state=state, wall_time_ms=wall_ms)
        ] * (1 + n % 2)
        accesses += [
            access(n, t)
            for t in (["huge"] if is_slow else [f"daily{n % 97}", f"once{n}"])
        ]
    data_dir = tmp_path_factory.mktemp("planted")
    return write_inputs(data_dir, completed_queries=queries, query_tables=accesses)


def area_under_curve(labels_and_scores):
    positives, negatives = (
        np.sort([score for label, score in labels_and_scores if label == target_label])
        for target_label in (True, False)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / (2 * len(positives) * len(negatives))


def split_read_history(data_dir):
    """Split the tables each user read into training (before June) and holdout (June onward)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for login, create_time, *table in query_duckdb(
        data_dir,
        f"SELECT login, create_time, node.* FROM ({get_definition('human_reads')})",
    ):
        (train if create_time < JUNE else holdout)[login].add(tuple(table))
    return train, holdout


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = split_read_history(large_dir)
    reader_counts = Counter(table for tables in train.values() for table in tables)
    popular_tables = sorted(
        reader_counts, key=lambda table: (-reader_counts[table], table)
    )
    baseline_hits = sum(
        len(
            holdout[login].intersection(
                [table for table in popular_tables if table not in seen][:10]
            )
        )
        for login, seen in train.items()
    )
    rows = jobs.table_recommendations(spark, large_dir).collect()
    assert Counter(row.user_email for row in rows) == dict.fromkeys(train, 10)
    assert (
        sum(row[2:5] in holdout[row.user_email] for row in rows) > 1.2 * baseline_hits
    )


@pytest.mark.parametrize("inputs", ["medium_dir", "messy_dir"])
def test_recommendations_match_brute_force_scoring(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    train, _ = split_read_history(data_dir)
    reader_counts = Counter(table for tables in train.values() for table in tables)
    schema_counts = Counter(table[:2] for table in reader_counts.elements())
    expected = []
    for login, seen in train.items():
        user_schema_counts = Counter(table[:2] for table in seen)
        scores = {
            table: count
            * (
                user_schema_counts[table[:2]] / (schema_counts[table[:2]] + 20)
                + 5 / reader_counts.total()
            )
            for table, count in reader_counts.items()
            if table not in seen
        }
        top_tables = sorted(scores, key=lambda table: (-scores[table], table))[:10]
        expected += [
            (login, rank, *table, scores[table])
            for rank, table in enumerate(top_tables, 1)
        ]
    assert_same_rows(jobs.table_recommendations(spark, data_dir).collect(), expected)


def test_dormancy_model_auc_and_calibration(spark, large_dir):
    rows = collect_sorted(
        jobs.table_dormancy_model(spark, large_dir), "used_again", "use_probability"
    )
    assert area_under_curve(rows) > 0.75
    assert fmean(p for _, p in rows) == pytest.approx(
        fmean(label for label, _ in rows), abs=0.1
    )


def test_dormancy_model_reports_usage_history_per_table(spark, messy_dir):
    expected_sql = f"""
        SELECT COLUMNS('_name$'), count(DISTINCT query_id) FILTER (query_date < '2025-06-01') AS n,
               DATE '2025-06-01' - max(query_date) FILTER (query_date < '2025-06-01'),
               bool_or(query_date BETWEEN '2025-06-01' AND '2025-06-30')
        FROM ({FACTS}) GROUP BY ALL HAVING n > 0
    """
    rows = jobs.table_dormancy_model(spark, messy_dir).collect()
    assert_same_rows([row[:-1] for row in rows], query_duckdb(messy_dir, expected_sql))
    assert all(0 <= row.use_probability <= 1 for row in rows)


def test_runtime_model_outperforms_median_baseline(spark, large_dir):
    finished_sql = (
        f"FROM ({QUERIES}) WHERE query_state = 'FINISHED' AND wall_time_ms >= 0"
    )
    observed = query_duckdb(
        large_dir, f"SELECT query_id, wall_time_ms, create_time {finished_sql}"
    )
    log_median = math.log1p(
        median(actual for _, actual, create_time in observed if create_time < JUNE)
    )
    rows = jobs.query_runtime_model(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in observed if row[2] >= JUNE]
    )
    log_mae = fmean(
        abs(math.log1p(actual) - math.log1p(predicted)) for _, actual, predicted in rows
    )
    assert log_mae < 0.75 * fmean(
        abs(math.log1p(actual) - log_median) for _, actual, _ in rows
    )


def test_failure_model_auc_and_calibration(spark, large_dir):
    holdout_sql = f"SELECT query_id, query_state = 'FAILED' FROM ({QUERIES})"
    holdout_sql += f" WHERE create_time >= '{JUNE}'"
    rows = jobs.query_failure_model(spark, large_dir).collect()
    assert_same_rows([row[:2] for row in rows], query_duckdb(large_dir, holdout_sql))
    assert area_under_curve([row[1:] for row in rows]) > 0.66
    assert fmean(row[2] for row in rows) == pytest.approx(
        fmean(row[1] for row in rows), rel=0.3
    )


def test_runtime_model_recovers_synthetic_runtimes(spark, planted):
    rows = jobs.query_runtime_model(spark, planted).collect()
    assert [row[2] for row in rows] == pytest.approx([row[1] for row in rows], rel=0.1)


def test_failure_model_recovers_synthetic_failure_rates(spark, planted):
    rows = jobs.query_failure_model(spark, planted).collect()
    assert fmean(p for query_id, _, p in rows if query_id % 5 == 0) == pytest.approx(
        0.5, abs=0.1
    )
    assert max(p for query_id, _, p in rows if query_id % 5) < 0.05


def test_dormancy_model_separates_recurring_from_single_use_tables(spark, planted):
    probabilities = dict(
        collect_sorted(
            jobs.table_dormancy_model(spark, planted), "table_name", "use_probability"
        )
    )
    assert all(
        (p > 0.5) != name.startswith("once") for name, p in probabilities.items()
    )


@pytest.mark.parametrize("kinds", [2, 5])
def test_assigns_one_segment_per_synthetic_workload(spark, tmp_path, kinds):
    runs = [
        (kind, user)
        for kind in range(kinds)
        for user in range(4)
        for _ in range(3**kind)
    ]
    data_dir = write_inputs(
        tmp_path,
        completed_queries=[
            query(n, usr=f"{kind}.{user}") for n, (kind, user) in enumerate(runs)
        ],
        query_tables=[access(n, "a", physical_bytes=-1) for n in range(len(runs))],
    )
    segments = collect_sorted(
        jobs.user_workload_segments(spark, data_dir), "user_email", "segment"
    )
    assert segments == [
        (f"{kind}.{user}", kind + 1) for kind, user in sorted(set(runs))
    ]


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    rows = jobs.user_workload_segments(spark, large_dir).collect()
    features = np.array([[*np.log1p(row[1:4]), row.write_share] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in rows]) - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.4 * (features**2).sum()
    )


def test_segments_report_features_per_login(spark, messy_dir):
    expected_sql = f"""
        SELECT lower(usr), count(DISTINCT query_id) AS n,
               count(DISTINCT (catalog_name, schema_name, table_name)),
               sum(greatest(physical_bytes, 0)) / n, count(DISTINCT query_id) FILTER (is_output) / n
        FROM ({FACTS}) WHERE usr IS NOT NULL GROUP BY 1
    """
    rows = jobs.user_workload_segments(spark, messy_dir).collect()
    assert_same_rows([row[:-1] for row in rows], query_duckdb(messy_dir, expected_sql))
    assert {row.segment for row in rows} == {1, 2, 3, 4, 5}


def test_forecast_outperforms_historical_mean_baseline(spark, large_dir):
    submissions_sql = f"SELECT resource_group_id, create_time::DATE FROM ({QUERIES})"
    daily_counts = Counter(query_duckdb(large_dir, submissions_sql))
    train_days = (JUNE.date() - min(day for _, day in daily_counts)).days
    train_counts = Counter(
        group for group, day in daily_counts.elements() if day < JUNE.date()
    )
    rows = jobs.capacity_forecast(spark, large_dir).collect()
    holdout_keys = [
        (group, date(2025, 6, day)) for group in train_counts for day in range(1, 31)
    ]
    assert_same_rows(
        [row[:3] for row in rows], [(*key, daily_counts[key]) for key in holdout_keys]
    )
    baseline_error = sum(
        abs(actual - train_counts[group] / train_days) for group, _, actual, _ in rows
    )
    assert (
        sum(abs(actual - forecast) for _, _, actual, forecast in rows)
        < 0.6 * baseline_error
    )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    mondays = [date(2025, 5, 26) - timedelta(weeks=week) for week in range(30)]
    rows = [query(n, str(day)) for n, day in enumerate(mondays * 20)]
    forecast_df = jobs.capacity_forecast(
        spark, write_inputs(tmp_path, completed_queries=rows)
    )
    for day, predicted in collect_sorted(forecast_df, "date", "forecast_queries"):
        assert predicted == pytest.approx(20 if day.weekday() == 0 else 0, rel=0.2)


def test_forecast_separates_trend_from_seasonality_with_short_history(spark, tmp_path):
    days = [date(2025, 5, 31) - timedelta(offset) for offset in reversed(range(42))]
    runs = [
        (day, "growing")
        for day_index, day in enumerate(days)
        for _ in range(10 + day_index)
    ]
    runs += [(day, "weekly") for day in days for _ in range(1 + day.weekday())]
    rows = [
        query(n, str(day), resource_group_id=group)
        for n, (day, group) in enumerate(runs)
    ]
    forecast_df = jobs.capacity_forecast(
        spark, write_inputs(tmp_path, completed_queries=rows)
    )
    for group, day, predicted in collect_sorted(
        forecast_df, "resource_group_id", "date", "forecast_queries"
    ):
        if group == "weekly":
            assert predicted == pytest.approx(1 + day.weekday())
        else:
            assert predicted == pytest.approx(51 + day.day, rel=0.25)


@pytest.mark.parametrize(
    "job, key",
    [
        (jobs.query_runtime_model, 1),
        (jobs.query_failure_model, 1),
        (jobs.table_dormancy_model, 3),
        (jobs.capacity_forecast, 2),
        (jobs.table_recommendations, 5),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, messy_dir, other_june, job, key
):
    original, perturbed = (
        {row[:key]: row[-1] for row in job(spark, data_dir).collect()}
        for data_dir in (messy_dir, other_june)
    )
    assert original and all(
        math.isfinite(value) and value >= 0 for value in original.values()
    )
    assert original == {row_key: perturbed[row_key] for row_key in original}


@pytest.mark.parametrize(
    "job",
    [
        jobs.query_runtime_model,
        jobs.query_failure_model,
        jobs.table_dormancy_model,
        jobs.capacity_forecast,
        jobs.user_workload_segments,
    ],
)
@pytest.mark.parametrize("states", [["FINISHED"], ["FINISHED", "FAILED", "FINISHED"]])
def test_predictions_are_valid_with_minimal_training_data(spark, tmp_path, job, states):
    rows = [
        query(10 * month + n, day, usr=f"user{n}", query_state=state, wall_time_ms=n)
        for month, day in enumerate(["2025-05-31", "2025-06-02"])
        for n, state in enumerate(states)
    ]
    accesses = [access(row["query_id"], "a") for row in rows]
    result_df = job(
        spark, write_inputs(tmp_path, completed_queries=rows, query_tables=accesses)
    )
    predictions = [row[-1] for row in result_df.collect()]
    assert predictions and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )
