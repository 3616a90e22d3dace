"""Grouping the log by query and table takes more tasks, not larger ones, as the log grows."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tablepulse.definitions import get_definition, has_definition
from tablepulse.learning import jobs as learning
from tablepulse.lineage import jobs as lineage
from tablepulse.models.log import QueryLog, backfill_window, with_query_totals
from tablepulse.operators import graph, spreading
from tablepulse.plans.workspace import Workspace
from tablepulse.reports import jobs as reports
from tablepulse.sources.scratch import materialize
from tablepulse.streaming import jobs as streaming
from tests.support import (
    access,
    query_duckdb,
    assert_same_rows,
    configured,
    listed,
    query,
    write_inputs,
)

QUERY_COUNT = 60
QUERY_TABLE_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\(query_id\S+ catalog_name\S+ schema_name\S+ table_name\S+ (\d+)\), REPART"
)
REPARTITION_KEYS_PATTERN = re.compile(
    r"hashpartitioning\((.+), \d+\), REPARTITION_BY_NUM"
)
TABLE_KEY_SQL = "catalog_name, schema_name, table_name"


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Every query reads one table twice; every other one writes the next, the rest read it."""
    queries, accesses = [], []
    for number in range(QUERY_COUNT):
        at = f"2025-{number % 4 + 3:02}-{number % 28 + 1:02} 12:00"
        queries.append(query(number, at, wall_time_ms=number % 7, cpu_time_ms=number))
        accesses += [access(number, f"t{number % 3}")] * 2
        accesses.append(access(number, f"t{number % 3 + 1}", number % 2 == 0))
    accesses[-1] = access(QUERY_COUNT - 1, "T2", True)
    return write_inputs(
        tmp_path_factory.mktemp("log"),
        completed_queries=queries + queries[:5],
        query_tables=accesses,
        existing_tables=[listed(f"t{number}") for number in range(4)],
        dbt_models=[],
        listener_events=[],
        access_history=[],
        job_history=[],
        lineage_log=[],
    )


@pytest.fixture
def in_small_tasks(spark, log_dir, monkeypatch, capsys):
    """Gives the rows of a job, which must group its accesses in a task per 15 of them."""
    write = DataFrameWriter.parquet

    def noting_the_plan(writer, path):
        writer._df.explain()
        write(writer, path)

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(spreading, "ROWS_PER_TASK", 15)
            patch.setattr(DataFrameWriter, "parquet", noting_the_plan)
            result = job(spark, log_dir)
        result.explain()
        tasks = {
            int(count)
            for count in QUERY_TABLE_SHUFFLE_PATTERN.findall(capsys.readouterr().out)
        }
        assert tasks == {
            max(3 * QUERY_COUNT // 15, spark.sparkContext.defaultParallelism)
        }
        return result.collect()

    return run


@pytest.fixture
def plans_of(spark, log_dir, monkeypatch, capsys):
    """Gives the plans of all steps of a job, which must return its defined rows."""
    write = DataFrameWriter.parquet

    def noting_the_plan(writer, path):
        writer._df.explain()
        write(writer, path)

    def run(job):
        monkeypatch.setattr(DataFrameWriter, "parquet", noting_the_plan)
        result = job(spark, log_dir)
        result.explain()
        assert_same_rows(
            result.collect(), query_duckdb(log_dir, get_definition(job.__name__))
        )
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return run


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_tasks_stay_small_with_a_hot_query_and_a_hot_table(spark, monkeypatch, size):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    number = col("id")
    accesses = spark.range(size).select(
        when(number % 3 == 0, 0).otherwise(number).alias("query_id"),
        lit("lakehouse").alias("catalog_name"),
        lit("core").alias("schema_name"),
        when(number % 3 == 1, "hot")
        .otherwise(number.cast("string"))
        .alias("table_name"),
        lit(False).alias("is_output"),
        number.alias("physical_bytes"),
        number.alias("physical_rows"),
    )
    queries = spark.range(size).select(
        number.alias("query_id"),
        timestamp_seconds(lit(0)).cast("timestamp_ntz").alias("create_time"),
        lit("FINISHED").alias("query_state"),
    )
    log = QueryLog(materialize(queries), materialize(accesses))
    per_task = log.touches().groupBy(spark_partition_id()).count()
    rows, largest = per_task.agg(F.sum("count"), F.max("count")).first()
    assert rows == size and largest < 1200


@pytest.mark.parametrize(
    "job",
    [
        reports.read_freshness,
        streaming.stream_table_usage,
        reports.table_usage_trend,
        lineage.lineage_downstream_impact,
        lineage.lineage_edges,
        lineage.lineage_importance,
        lineage.lineage_safe_cleanup,
        lineage.migration_groups,
        lineage.migration_order,
        streaming.stream_user_access,
        reports.unread_writes,
        reports.cross_platform_usage,
        reports.tier_changes,
        reports.table_performance_profile,
    ],
)
def test_small_tasks_give_the_defined_rows(log_dir, in_small_tasks, job):
    expected = query_duckdb(log_dir, get_definition(job.__name__))
    assert expected
    assert_same_rows(in_small_tasks(job), expected)


def test_small_tasks_give_the_same_chances_of_use(spark, log_dir, in_small_tasks):
    expected = learning.table_dormancy_model(spark, log_dir).collect()
    assert expected
    assert_same_rows(in_small_tasks(learning.table_dormancy_model), expected)


def max_rows_per_task(rows):
    """The most rows that one task makes."""
    tasks = rows.select(spark_partition_id(), "*").collect()
    return max(Counter(row[0] for row in tasks).values())


@pytest.mark.parametrize(
    "size, hot_rows", [(10_000, 0), (10_000, 3000), (40_000, 12_000)]
)
def test_a_join_takes_more_tasks_and_not_larger_ones(
    spark, monkeypatch, size, hot_rows
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    key = when(col("id") < hot_rows, 0).otherwise(col("id"))
    rows = spark.range(size).withColumn("key", key)
    other = spark.range(size).toDF("key")
    joined = spreading.salted_join(rows, other, ["key"], size, spread_by=["id"])
    assert joined.count() == size and max_rows_per_task(joined) < 2000


@pytest.mark.parametrize("rows_per_task", [10, 199, 200])
def test_a_spread_join_treats_repeated_null_and_unmatched_keys_as_any_join(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", rows_per_task)
    rows = spark.createDataFrame(
        [(n % 20 or None, n % 3) for n in range(200)], "key int, a int"
    )
    other = spark.createDataFrame(
        [(None, 0), (1, 1), (1, 1), (2, None), (99, 3)], "key int, b int"
    )
    joined = spreading.salted_join(rows, other, ["key"], 200, spread_by=["a"])
    assert joined.columns == ["key", "a", "b"]
    assert Counter(joined.collect()) == Counter(rows.join(other, "key").collect())


def test_a_hot_key_meets_its_match_in_a_wider_type(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    rows = spark.range(500).withColumn("key", (col("id") % 2).cast("int"))
    joined = spreading.salted_join(
        rows, spark.range(5).toDF("key"), ["key"], 500, spread_by=["id"]
    )
    assert sorted(row.id for row in joined.collect()) == list(range(500))


@pytest.mark.parametrize(
    "job, sides",
    [
        (learning.table_dormancy_model, {"query_id": 2}),
        (learning.table_dormancy_model, {f"{TABLE_KEY_SQL}, day": 1}),
        (
            reports.table_usage_trend,
            {"query_id": 2, f"{TABLE_KEY_SQL}, month_start, user_email": 1},
        ),
        (streaming.stream_user_access, {"query_id": 2}),
        (reports.unread_writes, {"query_id": 2}),
    ],
)
def test_both_sides_of_each_join_of_the_log_are_dealt_to_small_tasks(
    spark, log_dir, monkeypatch, capsys, job, sides
):
    write = DataFrameWriter.parquet

    def noting_the_plan(writer, path):
        writer._df.explain()
        write(writer, path)

    if has_definition(job.__name__):
        expected = query_duckdb(log_dir, get_definition(job.__name__))
    else:
        expected = job(spark, log_dir).collect()
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(DataFrameWriter, "parquet", noting_the_plan)
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = job(spark, log_dir)
        result.explain()
    plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert Counter(REPARTITION_KEYS_PATTERN.findall(plans)) >= Counter(sides)
    assert expected
    assert_same_rows(result.collect(), expected)


def test_the_months_of_the_tables_are_filled_in_small_tasks(plans_of, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5)
    assert TABLE_KEY_SQL in REPARTITION_KEYS_PATTERN.findall(
        plans_of(reports.table_usage_trend)
    )


@pytest.mark.parametrize(
    "job",
    [
        lineage.lineage_downstream_impact,
        lineage.lineage_importance,
        lineage.lineage_safe_cleanup,
        lineage.migration_groups,
        lineage.migration_order,
    ],
)
def test_the_names_of_all_tables_are_not_broadcast_to_number_the_edges(plans_of, job):
    joins = re.findall(r"(\w+Join) \[(?:source|target)\]", plans_of(job))
    assert joins == ["SortMergeJoin"] * 2


@pytest.mark.parametrize("hot_rows", [0, 3000])
def test_totals_per_query_are_summed_after_the_rows_are_dealt_out(
    spark, monkeypatch, capsys, hot_rows
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    rows = [
        (0 if number < hot_rows else number // 2, number) for number in range(10_000)
    ]
    accesses = spark.createDataFrame(rows, "query_id long, number long")
    sized = with_query_totals(accesses, width=F.count("*"))
    sized.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out.split("partial_count")[1]
    widths = Counter(query_id for query_id, _ in rows)
    assert sorted(sized.collect()) == [(*row, widths[row[0]]) for row in rows]
    assert max_rows_per_task(sized) < 2000


def test_importance_is_named_without_a_broadcast_of_all_tables(spark, log_dir, capsys):
    lineage.lineage_importance(spark, log_dir).explain()
    assert re.search(r"\w+Join", capsys.readouterr().out)[0] == "SortMergeJoin"


def test_a_spread_join_broadcasts_no_side_however_well_it_compresses(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    rows = materialize(spark.range(5000).withColumn("key", col("id")))
    labels = materialize(rows.select("key", lit("x" * 200).alias("label")))
    spreading.salted_join(rows, labels, ["key"], 5000, spread_by=["id"]).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]


def test_a_batch_of_queries_is_dealt_out_before_it_is_grouped(plans_of, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 40)
    plans = plans_of(streaming.stream_user_access)
    grouping = (
        "keys=[query_id, create_time, usr, source], functions=[partial_count(1)])\n"
    )
    assert REPARTITION_KEYS_PATTERN.findall(
        plans.split(grouping)[1].splitlines()[0]
    ) == ["query_id"]


def test_the_activity_of_each_span_is_dealt_out_by_table_and_login(
    spark, log_dir, monkeypatch, capsys
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5)
    workspace = Workspace(spark, log_dir)
    now = workspace.settings
    spans = {"then": backfill_window(now.earlier(14)), "now": backfill_window(now)}
    for activity in workspace.log.activity_per_window(spans).values():
        activity.explain()
        assert REPARTITION_KEYS_PATTERN.findall(
            re.sub(r"#\d+", "", capsys.readouterr().out)
        ) == [f"{TABLE_KEY_SQL}, usr"]


def test_the_copies_of_queries_are_counted_after_they_are_dealt_out(
    plans_of, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 40)
    counting = r"\[query_id, create_time, \w+\], functions=\[partial_count\(1\)\]\)(.*?)FileScan"
    steps_before = re.search(
        counting, plans_of(lineage.lineage_safe_cleanup), re.DOTALL
    )[1]
    assert REPARTITION_KEYS_PATTERN.findall(steps_before) == ["query_id"]


@pytest.mark.parametrize("null_keys", [1, 6000])
def test_a_spread_aggregate_gives_each_key_once_however_hot(
    spark, monkeypatch, null_keys
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    rows = spark.range(10_000).withColumn(
        "key", expr(f"if(id < {null_keys}, NULL, id DIV 2)")
    )
    summed = F.sum("id").alias("id")
    totals = spreading.salted_aggregate(rows, ["key"], 10_000, summed, spread_by=["id"])
    assert Counter(totals.collect()) == Counter(
        rows.groupBy("key").agg(summed).collect()
    )
    assert max_rows_per_task(totals) < 1000


def max_rows_per_file(written):
    """The most rows that one task wrote."""
    return max(Counter(written.select(input_file_name()).collect()).values())


@pytest.fixture
def funnel(spark):
    """Node 0 feeds a thousand chains of five nodes, which all end in node 5001."""
    edges = [(max(node - 1000, 0), min(node, 5001)) for node in range(1, 6001)]
    return materialize(spark.createDataFrame(edges, "src bigint, dst bigint"))


def test_no_task_holds_all_the_nodes_that_a_search_has_reached(
    spark, monkeypatch, funnel
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
    found = graph.distances_from(spark.range(1).toDF("node"), funnel)
    assert sorted(found.collect()) == [
        (node, (node + 999) // 1000) for node in range(5002)
    ]
    assert max_rows_per_file(found) < 2000


def test_no_task_holds_the_longest_paths_of_all_nodes(monkeypatch, funnel):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
    paths = graph.longest_paths(funnel)
    assert sorted(paths.collect()) == [
        (node, (node + 999) // 1000) for node in range(1, 5002)
    ]
    assert max_rows_per_file(paths) < 2000


def test_units_are_found_and_staged_without_a_broadcast_of_all_nodes(plans_of):
    plans = plans_of(lineage.migration_order)
    trimming = re.findall(r"(\w+Join) \[coalesce\((?:src|dst).*LeftSemi", plans)
    assert set(trimming) == {"SortMergeJoin"}
    assert re.findall(r"(\w+Join) \[coalesce\(label", plans) == ["SortMergeJoin"] * 2


def test_writes_meet_the_last_read_of_their_table_in_small_tasks(plans_of, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 15)
    plans = plans_of(reports.unread_writes)
    steps_before = re.findall(r"partial_max\(read_at\).*\n(.*)", plans)
    assert REPARTITION_KEYS_PATTERN.findall("\n".join(steps_before)) == [
        TABLE_KEY_SQL,
        f"{TABLE_KEY_SQL}, _tile",
    ]
    assert re.findall(r"(\w+Join) \[\S*catalog_name", plans) == ["SortMergeJoin"]
