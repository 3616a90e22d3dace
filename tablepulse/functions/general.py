"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def compute_once(**columns: Column) -> Column:
    """Wrap expensive named expressions for a ``select`` so each is evaluated once per row.

    Spark inlines a plain expression into every downstream filter that references it. Wrapping it
    in a generator prevents this.
    """
    return inline(array(struct(*named(columns))))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, preserving its name."""
    return [F.sum(name).alias(name) for name in names]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def collect_ordered(value_col: str, order_col: str) -> Column:
    """Collect a small group's values in ``order_col`` order. The struct wrapper preserves nulls."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def set_fingerprint(column: str) -> dict[str, Column]:
    """Aggregate already-distinct values into a 128-bit fingerprint without collecting them."""
    return {f"hash_{seed}": bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2)}


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(default).cast("string"))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (col(column).isNull() for column in columns))
