"""The scheduled run that backfills or incrementally updates the three models."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower

from tablepulse.functions.general import total
from tablepulse.models import (
    identity,
    inventory,
    log,
    query_performance,
    table_usage,
    user_access,
)
from tablepulse.models.facts import StoredFacts
from tablepulse.models.identity import Identities, People, get_distinct_logins
from tablepulse.models.log import QueryLog, QueryWindow
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import Sources
from tablepulse.sources.scratch import materialized
from tablepulse.sources.store import StoredTable
from tablepulse.sources.views import publish_view

logger = logging.getLogger(__name__)

MODELS = ("table_usage", "user_access", "query_performance")

_REQUIRED_COLUMNS = {
    "table_usage": (log.NEEDS, inventory.NEEDS),
    "user_access": (log.NEEDS, identity.REQUIRED_COLUMNS),
    "query_performance": (query_performance.NEEDS, identity.REQUIRED_COLUMNS),
}
_WINDOWS = {
    "table_usage": table_usage.window,
    "user_access": user_access.window,
    "query_performance": query_performance.window,
}

_RUN_COLUMNS = ["model_name", "run_date", "run_mode"]
# Each model's columns for query count, bytes scanned and latest date.
_SUMMARY_COLUMNS = {
    "table_usage": ("total_query_count", "total_bytes_scanned", "last_accessed"),
    "user_access": ("query_count", "bytes_scanned", "last_accessed"),
    "query_performance": ("query_count", "sum_bytes_scanned", "date"),
}


def run_models(
    sources: Sources,
    model_dir: Location,
    settings: Settings,
    models: Sequence[str] = MODELS,
    rebuild: bool = False,
) -> None:
    """Update the models in ``model_dir`` and backfill missing ones, or all if ``rebuild`` is set.

    Sources are validated before anything is written. Each model is committed atomically with its
    run time, so an interrupted run can be restarted and processes only the remaining models.
    If ``settings.publish_schema`` is set, each model is then published there as a same-named view.
    """
    tables = {model: model_table(model_dir, model) for model in models}
    sources.require(get_required_columns(models))
    if settings.publish_schema:
        model_dir.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {settings.publish_schema}")
    steps = {
        model: _ModelStep.of(
            model, table, sources, settings, table.exists() and not rebuild
        )
        for model, table in tables.items()
        if rebuild or _is_due(table, settings)
    }
    if steps:
        with _read_queries(steps, sources, settings) as queries:
            _execute_steps(steps, queries, sources, settings)
    if settings.publish_schema:
        for model, table in tables.items():
            publish_view(table, settings.publish_schema, model)


def model_table(model_dir: Location, model: str) -> StoredTable:
    """Return a model's table. The performance model is date-partitioned for per-day overwrites."""
    if model not in MODELS:
        raise ValueError(f"unknown model {model!r}; choose from {', '.join(MODELS)}")
    if model == "user_access":
        return user_access.open_table(model_dir / model)
    return StoredTable(
        model_dir / model, "date" if model == "query_performance" else None
    )


def find_unlisted_catalogs(sources: Sources, settings: Settings) -> list[str]:
    """Return verified catalogs missing from the run's listing. Their tables count as dropped."""
    listing = sources["existing_tables"].where(col("listed_on") == settings.run_date)
    catalogs = listing.select(lower("table_catalog").alias("name"))
    verified = [name.lower() for name in settings.verified_catalogs]
    listed = {
        name
        for (name,) in catalogs.where(col("name").isin(verified)).distinct().collect()
    }
    return [name for name in verified if name not in listed]


def get_required_columns(models: Sequence[str] = MODELS) -> dict[str, list[str]]:
    """Return the columns that the given models read from each input table."""
    columns_by_table: dict[str, set[str]] = {}
    for model in models:
        for requirements in _REQUIRED_COLUMNS[model]:
            for table, columns in requirements.items():
                columns_by_table.setdefault(table, set()).update(columns)
    return {table: sorted(columns) for table, columns in columns_by_table.items()}


def get_last_run_time(table: StoredTable) -> datetime:
    """Return the time of a model's latest run, or ``datetime.min`` if none is recorded."""
    return datetime.fromisoformat(
        table.notes().get("run_time", datetime.min.isoformat())
    )


def in_covered_window(table: StoredTable) -> Column:
    """Return a predicate for queries between a stored model's backfill start and its latest run."""
    return QueryWindow(
        datetime.fromisoformat(table.notes()["start"]), get_last_run_time(table)
    ).holds()


def register_views(model_dir: Location) -> None:
    """Register each stored model as a temporary view of the same name for ``spark.sql``."""
    for model in MODELS:
        if (table := model_table(model_dir, model)).exists():
            table.read().createOrReplaceTempView(model)


def describe_models(model_dir: Location, models: Sequence[str] = MODELS) -> DataFrame:
    """Return one row per stored model with its latest run, current row count and totals."""

    def read_summary_input(model: str) -> DataFrame:
        table = model_table(model_dir, model)
        selected = table.read().select(*_SUMMARY_COLUMNS[model], lit(1))
        df = selected.toDF("queries", "bytes", "day", "stored")
        # Add an all-null row so that an empty model still appears in the result.
        padded = df.unionByName(
            model_dir.spark.range(1, numPartitions=1), allowMissingColumns=True
        )
        run_metadata = [
            model,
            get_last_run_time(table).date(),
            table.notes()["run_mode"],
        ]
        return padded.withColumns(dict(zip(_RUN_COLUMNS, map(lit, run_metadata))))

    return (
        reduce(DataFrame.unionByName, map(read_summary_input, models))
        .groupBy(*_RUN_COLUMNS)
        .agg(
            count("stored").alias("row_count"),
            total("queries").alias("query_total"),
            total("bytes").alias("bytes_total"),
            F.max("day").alias("latest_date"),
        )
    )


@dataclass(frozen=True)
class _ModelStep:
    """The backfill or incremental update of a single model within a run."""

    table: StoredTable
    sources: Sources
    settings: Settings
    is_update: bool
    span: QueryWindow

    @classmethod
    def of(
        cls,
        model: str,
        table: StoredTable,
        sources: Sources,
        settings: Settings,
        is_update: bool,
    ) -> _ModelStep:
        window = _WINDOWS[model](table if is_update else None, settings)
        return cls(table, sources, settings, is_update, window)

    def store_table_usage(self, activity: DataFrame) -> None:
        existing = self.table.read() if self.is_update else None
        df = table_usage.build(activity, self.sources, self.settings, existing)
        self.table.overwrite(df, **self._notes())

    def store_user_access(self, activity: DataFrame, identities: Identities) -> None:
        df = user_access.build(activity, identities)
        if self.is_update:
            user_access.update(self.table, df, **self._notes())
        else:
            self.table.overwrite(df, **self._notes())

    def store_query_performance(
        self, queries: DataFrame, identities: Identities
    ) -> None:
        queries = queries.where(self.span.holds())
        df = query_performance.build(queries, identities)
        start_date = self.span.start.date()
        if not self.is_update:
            self.table.overwrite(df, **self._notes())
            return
        if not self.settings.replace_whole_days:
            df = query_performance.merge_recomputed(
                self.table.read(since=start_date), df
            )
        self.table.replace_partitions(df, since=start_date, **self._notes())

    def _notes(self) -> dict[str, str]:
        start = self.settings.lookback_start.isoformat()
        return {
            "run_time": self.settings.run_time.isoformat(),
            "run_mode": "incremental" if self.is_update else "backfill",
            "start": (
                self.table.notes().get("start", start) if self.is_update else start
            ),
        }


def _is_due(table: StoredTable, settings: Settings) -> bool:
    last_run_time = get_last_run_time(table)
    if last_run_time > settings.run_time:
        raise ValueError(
            f"{table.location.path} already holds the later run of {last_run_time}"
        )
    if last_run_time == settings.run_time:
        logger.info("%s is up to date", table.location.path)
    return last_run_time < settings.run_time


def _read_queries(
    steps: dict[str, _ModelStep], sources: Sources, settings: Settings
) -> AbstractContextManager[DataFrame]:
    """Read the queries covering every step's window, materializing them once for incremental runs.

    Spark cannot push down Parquet filters on timestamps without a time zone, so each read of a few
    days would scan the whole log. A backfill reads too much of the log to benefit from a copy, and
    stored facts catch up from their own watermark.
    """
    columns = get_required_columns(list(steps))["completed_queries"]
    queries = sources.table("completed_queries", columns)
    if settings.facts_dir or not all(step.is_update for step in steps.values()):
        return nullcontext(queries)
    window = QueryWindow(
        min(step.span.start for step in steps.values()), settings.run_time
    )
    return materialized(queries.where(window.holds()).select(*columns), sources.spark)


def _execute_steps(
    steps: dict[str, _ModelStep],
    queries: DataFrame,
    sources: Sources,
    settings: Settings,
) -> None:
    """Join the logs and resolve logins once, writing each model as soon as its inputs are ready."""
    with ThreadPoolExecutor(2 + len(steps)) as pool:

        def submit(func: Callable, *args: object) -> Future:
            return pool.submit(inheritable_thread_target(sources.spark)(func), *args)

        get_activity = submit(_read_activity, steps, queries, sources, settings).result
        get_identities = submit(
            _resolve_identities, steps, queries, sources, settings
        ).result

        def store_model(model: str) -> None:
            if model == "table_usage":
                steps[model].store_table_usage(get_activity()[model])
            elif model == "user_access":
                steps[model].store_user_access(
                    get_activity()[model], get_identities()[model]
                )
            else:
                steps[model].store_query_performance(queries, get_identities()[model])

        for future in [submit(store_model, model) for model in steps]:
            future.result()


def _read_activity(
    steps: dict[str, _ModelStep],
    queries: DataFrame,
    sources: Sources,
    settings: Settings,
) -> dict[str, DataFrame]:
    windows = {
        model: step.span
        for model, step in steps.items()
        if model != "query_performance"
    }
    if not windows:
        return {}
    query_log = replace(QueryLog.of(sources, settings.noise), queries=queries)
    if not settings.facts_dir:
        return query_log.activity_per_window(windows)
    facts = StoredFacts.at(Location(sources.spark, settings.facts_dir))
    facts.extend(query_log, settings.run_time)
    return facts.activity_per_window(windows)


def _resolve_identities(
    steps: dict[str, _ModelStep],
    queries: DataFrame,
    sources: Sources,
    settings: Settings,
) -> dict[str, Identities]:
    bridge_flags = {
        "user_access": True,
        "query_performance": settings.bridge_performance_logins,
    }
    bridge_flags = {
        model: enabled for model, enabled in bridge_flags.items() if model in steps
    }
    if not bridge_flags:
        return {}
    window = QueryWindow(
        min(steps[model].span.start for model in bridge_flags), settings.run_time
    )
    people = People.of(sources, settings.logins)
    return people.identify_for(
        bridge_flags, get_distinct_logins(queries.where(window.holds()))
    )
