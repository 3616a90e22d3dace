"""Deployment configuration: run time, processing windows and naming rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Any


@dataclass(frozen=True)
class NoiseRules:
    """Rules for filtering out table accesses that do not reflect real usage."""

    # Engine internals, benchmark data and the catalog that holds the query log itself.
    catalogs: tuple[str, ...] = ("system", "jmx", "tpch", "tpcds", "metadb")
    schemas: tuple[str, ...] = ("information_schema",)
    # Names such as ``tmpl_mail`` are treated as temporary tables unless this is set.
    keep_temp_lookalikes: bool = False


@dataclass(frozen=True)
class LoginRules:
    """Rules for classifying logins and mapping them to HR email addresses."""

    service_prefix: str = "sa_"
    system_login: str = "<sep-system-user>"
    # (legacy login domain, primary HR domain); the first matching pair applies.
    domain_pairs: tuple[tuple[str, str], ...] = (("legacy.example", "corp.example"),)


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run. All timestamps are timezone-naive UTC.

    Attributes:
        run_time: Logical run timestamp. Jobs never read the system clock, so runs are
            reproducible; a scheduler passes its own timestamp.
        lookback_days: Days of history read by a model's initial load.
        usage_window_days: Days of activity read by an incremental run of the table usage model.
        performance_window_days: Days recomputed by an incremental run of the performance model.
        replace_whole_days: Start the performance window at midnight so its first day is never
            rebuilt from partial data.
        bridge_performance_logins: Apply aliases and domain pairs in the performance model too.
        fold_login_case: Treat logins as case-insensitive in the table usage model.
        verified_catalogs: Catalogs with a complete listing, where missing tables count as dropped.
        tier_limits: Inclusive rank cutoff for each context tier except the last.
        source_tables: Input name to table name, for inputs read from the session catalog.
        listing_tables: Name of each verified catalog's listing table, such as its
            ``information_schema.tables``. These are read on each run instead of ``existing_tables``.
        publish_schema: The schema in which the daily run publishes each model as a view.
        facts_dir: Directory where the daily run stores the joined log, partitioned by date. If
            set, models are built from the partitions they need instead of the raw logs.
        model_dir: Directory where the daily run stores models for reports to read. If unset,
            reports compute the models from the logs.
        output_dir: Directory for job output. Defaults to a new scratch directory.
    """

    run_time: datetime = datetime(2025, 7, 1, 6)
    lookback_days: int = 180
    usage_window_days: int = 7
    performance_window_days: int = 3
    replace_whole_days: bool = False
    bridge_performance_logins: bool = False
    fold_login_case: bool = False
    verified_catalogs: tuple[str, ...] = ("lakehouse", "warehouse")
    tier_limits: tuple[int, int] = (50, 200)
    noise: NoiseRules = NoiseRules()
    logins: LoginRules = LoginRules()
    source_tables: Mapping[str, str] = field(default_factory=dict, hash=False)
    listing_tables: tuple[str, ...] = ()
    publish_schema: str | None = None
    facts_dir: str | None = None
    model_dir: str | None = None
    output_dir: str | None = None

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError("run_time must be a UTC time without a zone")
        if not 0 < self.tier_limits[0] <= self.tier_limits[1]:
            raise ValueError("tier_limits must be positive and ascending")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from a parsed config file with nested ``noise`` and ``logins`` sections."""
        rules = {
            "noise": NoiseRules(**_freeze(config.get("noise", {}))),
            "logins": LoginRules(**_freeze(config.get("logins", {}))),
        }
        return cls(**(_freeze(config) | rules))

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def lookback_start(self) -> datetime:
        return self.days_ago(self.lookback_days)

    def days_ago(self, days: int) -> datetime:
        """Return the timestamp ``days`` days before ``run_time``."""
        return self.run_time - timedelta(days=days)

    def earlier(self, days: int) -> Settings:
        """Return a copy with ``run_time`` shifted back by ``days`` days."""
        return replace(self, run_time=self.days_ago(days))

    def schedule(self, every_days: int, runs: int = 3) -> list[Settings]:
        """Return settings for evenly spaced runs ending with this one, oldest first."""
        return [self.earlier(every_days * offset) for offset in reversed(range(runs))]


def _freeze(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _freeze(entry) for key, entry in value.items()}
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULTS = Settings()
