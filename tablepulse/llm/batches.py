"""Helpers for running NumPy and Arrow code on executors in batches of a few megabytes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Iterator
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablepulse.sources.scratch import new_scratch_folder

SLICE_BYTES = 4 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    *input_columns: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``batch_fn`` takes one Arrow array per input column and returns one sequence of the same length
    per output column. Each call receives at least one row and at most ``SLICE_BYTES``, unless a
    single row exceeds that limit.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = list(batch_fn(*batch_slice.flatten()))
                yield pa.record_batch(columns, schema=arrow_schema).to_struct_array()
                pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(_to_column(col).alias(f"_{i}") for i, col in enumerate(input_columns))
    )
    passthrough = [
        _quote_identifier(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator so it runs once, even if several filters or columns use its result.
    return df.select(*passthrough, inline(array(process_batches(input_struct))))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so executors don't need it installed."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    fs, path = (
        new_scratch_folder(spark) / f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    ).hadoop()
    stream = fs.create(path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    fs.deleteOnExit(path.getParent())
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
    _shipped_contexts.add(spark.sparkContext)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a flat Arrow array to NumPy. Strings and bytes become Python objects."""
    return values.to_numpy(zero_copy_only=False)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return to_numpy(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def iter_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
