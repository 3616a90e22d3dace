"""Tests for stored tables and scratch tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tablepulse.sources import scratch
from tablepulse.sources.files import Location
from tablepulse.sources.layers import LayeredTable, SummedTable
from tablepulse.sources.store import StoredTable
from tests.support import assert_same_rows, collect_sorted


def days(spark, label, *days_of_month):
    rows = [(date(2025, 6, day), label) for day in days_of_month]
    return spark.createDataFrame(rows, "day date, label string")


def contents(df):
    return [(day.day, label) for day, label in collect_sorted(df, "day", "label")]


def test_overwrite_from_same_table_keeps_previous_version_readable(spark, folder):
    table = StoredTable(folder).overwrite(spark.range(3), step=1)
    previous_df = table.read()
    table.overwrite(previous_df.select((col("id") + 10).alias("id")), step=2)
    assert collect_sorted(previous_df, "id") == [(0,), (1,), (2,)]
    assert collect_sorted(table.read(), "id") == [(10,), (11,), (12,)]
    assert table.notes() == {"step": 2}
    (superseded,) = table.superseded_folders()
    assert superseded in previous_df.inputFiles()[0]


def test_failed_write_preserves_previous_version(spark, folder):
    table = StoredTable(folder).overwrite(spark.range(2), step=1)
    failing_df = spark.range(8).where(assert_true(col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        table.overwrite(failing_df, step=2)
    assert (table.read().count(), table.notes()) == (2, {"step": 1})


def test_table_does_not_exist_before_first_write(folder):
    table = StoredTable(folder)
    assert (table.exists(), table.read_if_present(), table.notes()) == (False, None, {})
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_preserves_existing_rows(spark, folder):
    table = StoredTable(folder).append(spark.range(1)).append(spark.range(2))
    assert collect_sorted(table.read(), "id") == [(0,), (0,), (1,)]


def test_compaction_preserves_rows_and_metadata(spark, folder):
    table = (
        StoredTable(folder)
        .append(spark.range(1))
        .append(spark.range(2), batch=1)
        .compact()
    )
    assert (table.read().count(), table.notes()) == (3, {"batch": 1})
    assert len(table.superseded_folders()) == 2


def test_replace_partitions_preserves_other_partitions(spark, folder):
    table = StoredTable(folder, "day").overwrite(days(spark, "old", 1, 2, 3, 4))
    table.replace_partitions(days(spark, "new", 2))
    assert contents(table.read()) == [(1, "old"), (2, "new"), (3, "old"), (4, "old")]
    table.replace_partitions(days(spark, "new", 5), since=date(2025, 6, 4))
    assert contents(table.read(since=date(2025, 6, 3))) == [(3, "old"), (5, "new")]


def test_empty_partitioned_table_preserves_columns(spark, folder):
    stored_df = StoredTable(folder, "day").overwrite(days(spark, "none")).read()
    assert (stored_df.columns, stored_df.count()) == (["day", "label"], 0)


def test_published_version_cannot_be_overwritten(folder):
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert (folder / "1.json").read_text() == "first"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df, even_count = scratch.materialize_with_count(spark.range(5), col("id") % 2 == 0)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (df.count(), even_count) == (5, 3)
    assert all(checkpoint_dir.removeprefix("file:") in path for path in df.inputFiles())


def test_materialized_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(5), spark) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_release_deletes_scratch_table_and_rejects_untracked_dataframes(spark):
    df = scratch.materialize(spark.range(5))
    file = Location(spark, df.inputFiles()[0])
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(file.path))
    scratch.release(df)
    assert not file.exists()


def test_folder_count_stays_bounded_across_appends(spark, folder):
    table = LayeredTable(folder, key=["id"])
    for batch in range(20):
        table.append(
            spark.range(batch * 1000, batch * 1000 + 1000, numPartitions=1), batch=batch
        )
        assert len(table.folders()) <= 5
    assert collect_sorted(table.read(), "id") == [(n,) for n in range(20_000)]
    assert table.notes() == {"batch": 19}


def test_summed_table_aggregates_by_key_and_keeps_last_appended_label(spark, folder):
    table = SummedTable(
        folder, key=["name"], combine={"n": "sum", "at": "max"}, clock="at"
    )
    schema = "name string, n bigint, at timestamp_ntz, label string"
    expected = {}
    for day in (1, 2, 9, 4, 5, 6):
        names = [None, f"only {day}", *(map(str, range(3000)) if day == 1 else ["7"])]
        event_time, label = datetime(2025, 6, day), None if day == 6 else f"day {day}"
        table.append(
            spark.createDataFrame(
                [(x, 1, event_time, label) for x in names], schema
            ).coalesce(1)
        )
        for name in names:
            count, latest, _ = expected.get(name, (0, event_time, None))
            expected[name] = (count + 1, max(latest, event_time), label)
        assert_same_rows(
            table.read().collect(), [(x, *values) for x, values in expected.items()]
        )
    assert table.high_mark() == datetime(2025, 6, 9)
    assert 1 < len(table.folders()) < 5
