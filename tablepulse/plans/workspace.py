"""Job context: the inputs, the models and the output location."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablepulse.functions.tables import TABLE_KEY_COLUMNS
from tablepulse.models import query_performance, table_usage, user_access
from tablepulse.models.facts import StoredFacts
from tablepulse.models.identity import People, get_distinct_logins
from tablepulse.models.log import QueryLog, QueryWindow, backfill_window, sum_activity
from tablepulse.plans.daily import get_last_run_time, model_table, run_models
from tablepulse.session import force_skew_join_optimization
from tablepulse.settings import DEFAULTS, Settings
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import Sources
from tablepulse.sources.scratch import materialize, new_scratch_folder
from tablepulse.sources.store import StoredTable


class Workspace:
    """Provides access to the inputs in ``data_dir`` and the models derived from them.

    If ``settings.model_dir`` is set, models are read from the daily run's output. Otherwise they
    are lazy query plans over the logs, or over the facts in ``settings.facts_dir``, so Spark prunes
    whatever a report does not select.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = force_skew_join_optimization(spark)
        self.sources = Sources.of(spark, data_dir, settings)
        self.settings = settings

    @cached_property
    def queries(self) -> DataFrame:
        return self.sources["completed_queries"]

    @cached_property
    def log(self) -> QueryLog:
        return QueryLog.of(self.sources, self.settings.noise)

    def log_with(self, *extra_columns: str) -> QueryLog:
        """Return the query log with ``extra_columns`` in addition to the default query columns."""
        return QueryLog.of(self.sources, self.settings.noise, *extra_columns)

    @cached_property
    def people(self) -> People:
        return People.of(self.sources, self.settings.logins)

    @cached_property
    def output(self) -> Location:
        """The job's output directory."""
        output_dir = self.settings.output_dir
        return (
            Location(self.spark, output_dir)
            if output_dir
            else new_scratch_folder(self.spark)
        )

    def output_table(self, name: str, partition_by: str | None = None) -> StoredTable:
        return StoredTable(self.output / name, partition_by)

    def identities(self) -> DataFrame:
        """Resolve the identity of every login in the query log."""
        return self.people.resolve(
            get_distinct_logins(self.sources.table("completed_queries", ["usr"]))
        )

    def table_usage(self) -> DataFrame:
        """Return the table usage model: one row per table."""
        if self.settings.model_dir:
            return self._stored("table_usage").read()
        return table_usage.build(self._lookback(), self.sources, self.settings)

    def user_access(self) -> DataFrame:
        """Return the user access model: one row per table, login and client."""
        if self.settings.model_dir:
            return self._stored("user_access").read()
        return self._access_from(self._lookback())

    def query_performance(self) -> DataFrame:
        """Return the performance model: one row per day, login, client and resource group."""
        if self.settings.model_dir:
            return self._stored("query_performance").read()
        queries = self.queries.where(backfill_window(self.settings).holds())
        bridge_logins = self.settings.bridge_performance_logins
        return query_performance.build(
            queries, self.people.identify(get_distinct_logins(queries), bridge_logins)
        )

    def usage_and_access(self) -> tuple[DataFrame, DataFrame]:
        """Return the table usage and user access models from a single scan of the logs."""
        if self.settings.model_dir:
            return self.table_usage(), self.user_access()
        activity = materialize(
            sum_activity(self._lookback(), *TABLE_KEY_COLUMNS, "usr", "source")
        )
        return table_usage.build(
            activity, self.sources, self.settings
        ), self._access_from(activity)

    def usage_then_and_now(self, days: int) -> tuple[DataFrame, DataFrame]:
        """Return table usage as backfilled ``days`` days ago and now, from a single scan."""
        previous_settings = self.settings.earlier(days)
        current_settings = self.settings
        windows = {
            "then": backfill_window(previous_settings),
            "now": backfill_window(current_settings),
        }
        activity = self._activity(windows)
        return (
            table_usage.build(activity["then"], self.sources, previous_settings),
            table_usage.build(activity["now"], self.sources, current_settings),
        )

    def maintained(self, model: str) -> StoredTable:
        """Return a model with run history: the stored one, or else one built by three weekly runs.

        An initial run cannot detect stale tables, previously dropped tables or missed queries.
        """
        if self.settings.model_dir:
            return self._stored(model)
        return self._catch_up(
            new_scratch_folder(self.spark), model, self.settings.schedule(every_days=7)
        )

    def run(self, model: str, runs: Iterable[Settings]) -> DataFrame:
        """Apply any pending ``runs`` to the model in the output directory and return its rows."""
        return self._catch_up(self.output, model, runs).read()

    def _catch_up(
        self, model_dir: Location, model: str, runs: Iterable[Settings]
    ) -> StoredTable:
        table = model_table(model_dir, model)
        for settings in runs:
            if get_last_run_time(table) < settings.run_time:
                run_models(self.sources, model_dir, settings, [model])
        return table

    def _activity(self, windows: Mapping[str, QueryWindow]) -> dict[str, DataFrame]:
        if facts_dir := self.settings.facts_dir:
            return StoredFacts.at(Location(self.spark, facts_dir)).activity_per_window(
                windows
            )
        return self.log.activity_per_window(windows)

    def _lookback(self) -> DataFrame:
        return self._activity({"lookback": backfill_window(self.settings)})["lookback"]

    def _access_from(self, activity: DataFrame) -> DataFrame:
        queries = self.log.queries.where(backfill_window(self.settings).holds())
        return user_access.build(
            activity, self.people.identify(get_distinct_logins(queries))
        )

    def _stored(self, model: str) -> StoredTable:
        return model_table(Location(self.spark, self.settings.model_dir), model)
