"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

The files survive executor loss, so a job can re-read them instead of recomputing. Unlike a cached
or checkpointed plan, they also provide measured size statistics, which Spark uses to decide whether
to broadcast them in a join.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tablepulse.sources.files import Location

_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_intermediate_folders: ContextVar[list[Location]] = ContextVar("on_the_way")


def new_scratch_folder(spark: SparkSession) -> Location:
    """An unused location under ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tablepulse-"))
        root = context.getCheckpointDir()
    return Location(spark, root) / f"tablepulse-{context.applicationId}" / uuid4().hex


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and truncate their lineage. Files persist until released or Spark stops."""
    folder = new_scratch_folder(rows.sparkSession)
    materialized_df = _write_and_read(rows, folder)
    fs, path = folder.hadoop()
    fs.deleteOnExit(path)
    _folders[materialized_df] = folder
    _intermediate_folders.get([]).append(folder)
    return materialized_df


def materialize_and_clean_up(
    build: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize ``build(*args)``, then delete the intermediates that ``build`` materialized.

    Tables created before the call or concurrently by other threads are unaffected.
    """
    intermediates: list[Location] = []
    token = _intermediate_folders.set(intermediates)
    try:
        df = build(*args)
    finally:
        _intermediate_folders.reset(token)
    materialized_df = materialize(df)
    for folder in intermediates:
        _delete_folder(folder)
    return materialized_df


def release(written: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must not be read again."""
    _delete_folder(_folders.pop(written))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed), observation.get


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``where``, in the same pass."""
    count = F.count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_with_metrics(rows, count=count)
    return materialized_df, metrics["count"]


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` bound to ``spark``, deleting its files on exit."""
    folder = new_scratch_folder(spark)
    try:
        yield _write_and_read(rows, folder)
    finally:
        _delete_folder(folder)


def _delete_folder(scratch_folder: Location) -> None:
    fs, path = scratch_folder.hadoop()
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)
