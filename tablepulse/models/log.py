"""Query log model: which user ran each query and which tables it accessed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from tablepulse.functions.general import named, sum_columns, total
from tablepulse.functions.labels import normalized_login
from tablepulse.functions.measures import has_state
from tablepulse.functions.tables import TABLE_KEY_COLUMNS, is_tracked
from tablepulse.functions.times import day_of, timestamp_ntz_literal
from tablepulse.operators.joins import lookup_join
from tablepulse.operators.spreading import (
    KeyCounts,
    SaltedRows,
    spread,
    salted_join,
    task_count,
)
from tablepulse.settings import NoiseRules, Settings
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import Sources
from tablepulse.sources.layers import SummedTable
from tablepulse.sources.scratch import materialize, materialize_with_count

ACCESS_COLUMNS = [*TABLE_KEY_COLUMNS, "is_output", "physical_bytes", "physical_rows"]
ACTIVITY_SUMS = [
    "query_count",
    "write_count",
    "read_count",
    "bytes_scanned",
    "rows_scanned",
]

NEEDS = {
    "completed_queries": [
        "query_id",
        "create_time",
        "logged_at",
        "query_state",
        "usr",
        "source",
    ],
    "query_tables": ["query_id", *ACCESS_COLUMNS],
}


@dataclass(frozen=True)
class QueryWindow:
    """Time window covering queries submitted at or after ``start`` and logged before ``end``."""

    start: datetime
    end: datetime

    @classmethod
    def after(cls, watermark: datetime, end: datetime) -> QueryWindow:
        """Create a window for queries submitted strictly after ``watermark``."""
        return cls(watermark + timedelta(microseconds=1), end)

    def holds(self) -> Column:
        """Return a predicate matching the queries in this window."""
        return created_since(self.start) & logged_before(self.end)


@dataclass(frozen=True)
class QueryLog:
    """The raw query and table access logs, with the base views shared by all jobs.

    Methods that accept ``columns`` project only those query columns or expressions, so unused
    columns are neither read nor shuffled.

    Attributes:
        query_count: Row count of ``queries``, if known from an earlier pass.
    """

    queries: DataFrame
    query_tables: DataFrame
    noise: NoiseRules = NoiseRules()
    query_count: int | None = None

    @classmethod
    def of(cls, sources: Sources, noise: NoiseRules, *columns: str) -> QueryLog:
        """Load the logs from ``sources``, requiring the additional query ``columns``."""
        queries = sources.table(
            "completed_queries", [*NEEDS["completed_queries"], *columns]
        )
        return cls(queries, sources["query_tables"], noise)

    def where(self, condition: Column) -> QueryLog:
        """Filter the log to the queries matching ``condition``."""
        return replace(self, queries=self.queries.where(condition), query_count=None)

    def during(self, time_filter: Column) -> QueryLog:
        """Filter queries by time and push their ID range down to the table access scan.

        Accesses have no timestamp, so with :meth:`where` alone a run over a few days would scan
        all of them. The queries are counted in the same pass that computes the ID range.
        """
        queries = self.queries.where(time_filter)
        observation = Observation()
        query_ids = queries.select("query_id").observe(
            observation, count("*").alias("count")
        )
        accesses = self.query_tables.where(in_query_id_range(query_ids))
        return QueryLog(queries, accesses, self.noise, observation.get["count"])

    def only_reads(self) -> QueryLog:
        """Filter the log to reads, dropping writes and accesses with a null ``is_output``."""
        return replace(self, query_tables=self.query_tables.where(~col("is_output")))

    def finished_queries(self, *columns: Column | str) -> DataFrame:
        """Deduplicate finished queries, keeping ``create_time`` and a row count in ``copies``."""
        finished = self.queries.where(has_state("FINISHED"))
        return finished.groupBy("query_id", "create_time", *columns).agg(
            count("*").alias("copies")
        )

    def tracked_tables(self) -> DataFrame:
        """Return the rows of ``query_tables`` that refer to a tracked table."""
        return self.query_tables.where(is_tracked(self.noise))

    def facts(self) -> DataFrame:
        """Join finished queries to their table accesses without deduplicating."""
        joined = self.tracked_tables().join(
            self.queries.where(has_state("FINISHED")), "query_id"
        )
        time_columns = [day_of().alias("query_date"), "create_time", "logged_at"]
        return joined.select(
            "query_id", *time_columns, "usr", "source", *ACCESS_COLUMNS
        )

    def accesses(self, *columns: Column | str) -> DataFrame:
        """Return finished queries' accesses to tracked tables, each representing ``copies`` facts.

        Queries are deduplicated before the join, so duplicates cause no fan-out. Each side is
        shuffled specifically for the join, which lets Spark split a skewed ``query_id``.
        """
        return self.tracked_tables().join(self.finished_queries(*columns), "query_id")

    @cached_property
    def access_count(self) -> int:
        """Row count of ``query_tables``, used to size the tasks that process it."""
        return (
            self._counted_ids.count if self._counted_ids else self.query_tables.count()
        )

    def spread_by_touch(self, accesses: DataFrame) -> DataFrame:
        """Repartition this log's accesses into small partitions for grouping by query and table."""
        return spread(accesses, ["query_id", *TABLE_KEY_COLUMNS], self.access_count)

    def touches(self, *columns: Column | str) -> DataFrame:
        """Return one row per finished query and table, with the metrics of :func:`sum_activity`.

        Task size stays bounded as the log grows. At this grain, downstream distinct query counts
        become plain sums that support partial aggregation, regardless of table or login skew.
        """
        row_count = self._rows_to_join()
        repartitioned_log = replace(
            self, queries=spread(self.queries, ["query_id"], row_count)
        )
        queries = repartitioned_log.finished_queries(*columns)
        accesses = salted_join(
            self.tracked_tables(),
            queries,
            ["query_id"],
            row_count,
            spread_by=TABLE_KEY_COLUMNS,
            counted=self._counted_ids,
        )
        return (
            self.spread_by_touch(accesses)
            .groupBy(*queries.columns, *TABLE_KEY_COLUMNS)
            .agg(*access_aggregates(col("copies")))
            .drop("copies")
        )

    def login_footprints(self) -> DataFrame:
        """Compute the distinct tables and query totals of each non-null login in a single pass.

        Each ``user_email`` has one row per table, plus a summary row with a null table key that
        holds ``queries``, ``writing_queries`` and ``bytes`` scanned (ignoring negative values).
        """
        by_table = ["user_email", *TABLE_KEY_COLUMNS]
        by_query = ["user_email", "query_id"]
        is_query_row = col("query_id").isNotNull()
        return (
            self.where(col("usr").isNotNull())
            .accesses(normalized_login())
            .groupingSets([by_table, by_query], *by_table, "query_id")
            .agg(
                bool_or("is_output").alias("wrote"),
                F.sum(greatest("physical_bytes", lit(0.0)) * col("copies")).alias(
                    "bytes"
                ),
            )
            .groupBy(*by_table)
            .agg(
                count_if(is_query_row).alias("queries"),
                count_if(is_query_row & col("wrote")).alias("writing_queries"),
                F.sum(when(is_query_row, col("bytes"))).alias("bytes"),
            )
        )

    def activity(self) -> DataFrame:
        """Return the activity rows that the table usage and user access models aggregate."""
        return self.touches("usr", "source")

    def activity_per_window(
        self, windows: Mapping[str, QueryWindow]
    ) -> dict[str, DataFrame]:
        """Compute :meth:`activity` for several time windows in a single pass."""
        log = self.during(reduce(or_, (window.holds() for window in windows.values())))
        return split_by_window(windows, partial(log.touches, "usr", "source"))

    @cached_property
    def _counted_ids(self) -> KeyCounts | None:
        """Access counts per query, if the log is known to be large enough for a salted join."""
        if self.query_count is None or task_count(self.query_count) <= 1:
            return None
        return KeyCounts.of(self.query_tables, ["query_id"], self.query_count)

    def _rows_to_join(self) -> int:
        """Return the row count for sizing the join, or 0 for a small log Spark may broadcast."""
        if task_count(self.access_count) <= 1:
            return 0
        query_count = (
            self.queries.count() if self.query_count is None else self.query_count
        )
        return max(self.access_count, query_count) if task_count(query_count) > 1 else 0


def split_by_window(
    windows: Mapping[str, QueryWindow], build_activity: Callable[..., DataFrame]
) -> dict[str, DataFrame]:
    """Split activity into one DataFrame per time window.

    ``build_activity`` must return the activity of all windows, including any query expressions
    passed to it as extra columns.
    """
    if len(windows) == 1:
        return dict.fromkeys(windows, build_activity())
    flagged = build_activity(
        *(window.holds().alias(name) for name, window in windows.items())
    )
    aggregated, row_count = materialize_with_count(
        sum_activity(flagged, *TABLE_KEY_COLUMNS, "usr", "source", *windows)
    )
    return {
        name: spread(
            aggregated.where(col(name)), [*TABLE_KEY_COLUMNS, "usr"], row_count
        )
        for name in windows
    }


def deduplicate_queries(queries: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``query_id`` and the given columns or expressions, dropping duplicate rows."""
    return queries.select("query_id", *columns).distinct()


def with_query_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-query aggregates to each row. ``rows`` must have a ``query_id`` column.

    Unlike a window function, aggregating and joining back lets a skewed query span several tasks.
    """
    rows, row_count = materialize_with_count(rows)
    join_key = ["query_id"]
    agg_exprs = named(aggregates)
    if task_count(row_count) <= 1:
        return lookup_join(rows, rows.groupBy(*join_key).agg(*agg_exprs), join_key)
    salted = SaltedRows.of(rows, join_key, row_count, spread_by=rows.columns)
    return salted.join(salted.rows.groupBy(*join_key).agg(*agg_exprs))


def access_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return the aggregates per query and table, counting each access ``weight`` times."""
    is_write = col("is_output")
    return [
        day_of().alias("first_accessed"),
        col("create_time").alias("last_accessed_ts"),
        lit(1).cast("bigint").alias("query_count"),
        (count_if(is_write) * weight).alias("write_count"),
        (count_if(~is_write) * weight).alias("read_count"),
        (total("physical_bytes") * weight).alias("bytes_scanned"),
        (total("physical_rows") * weight).alias("rows_scanned"),
    ]


def activity_aggregates() -> list[Column]:
    """Return aggregates that roll up activity rows of disjoint queries into one activity row."""
    latest = F.max("last_accessed_ts")
    return [
        F.min("first_accessed").alias("first_accessed"),
        latest.cast("date").alias("last_accessed"),
        latest.alias("last_accessed_ts"),
        *sum_columns(*ACTIVITY_SUMS),
    ]


def sum_activity(activity: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll activity up to a coarser grain. This can also merge stored rows with new ones."""
    return activity.groupBy(*keys).agg(*activity_aggregates())


def activity_table(
    location: Location, key: Sequence[str], *extra_sum_columns: str
) -> SummedTable:
    """Open a stored table of activity per ``key`` that supports incremental appends."""
    agg_funcs = {
        "first_accessed": "min",
        "last_accessed": "max",
        "last_accessed_ts": "max",
    }
    agg_funcs |= dict.fromkeys([*ACTIVITY_SUMS, *extra_sum_columns], "sum")
    return SummedTable(location, key=key, combine=agg_funcs, clock="last_accessed_ts")


def in_query_id_range(queries: DataFrame) -> Column:
    """Return a predicate matching each ``query_id`` between the min and max ID of ``queries``.

    This is correct for any ID scheme, and enables Parquet data skipping if IDs increase over time.
    """
    min_id, max_id = queries.agg(F.min("query_id"), F.max("query_id")).first()
    return col("query_id").between(lit(min_id), lit(max_id))


def logged_before(run_time: datetime) -> Column:
    """Return a predicate matching queries logged before ``run_time``, i.e. visible to that run."""
    return col("logged_at") < timestamp_ntz_literal(run_time)


def created_since(start: datetime) -> Column:
    """Return a predicate matching queries submitted at or after ``start``."""
    return col("create_time") >= timestamp_ntz_literal(start)


def recent_window(settings: Settings, days: int) -> QueryWindow:
    """Return the window covering the last ``days`` days, up to the run time."""
    return QueryWindow(settings.days_ago(days), settings.run_time)


def backfill_window(settings: Settings) -> QueryWindow:
    """Return the full lookback window, which every model reads on its first run."""
    return recent_window(settings, settings.lookback_days)
