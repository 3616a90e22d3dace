"""Jobs that run all models together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablepulse.plans.daily import describe_models, run_models
from tablepulse.plans.workspace import Workspace
from tablepulse.settings import DEFAULTS, Settings


def daily_models_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate two daily runs starting from empty storage, and summarize the models after each.

    The first run is a backfill. The second skips its last model to simulate an interruption, and
    is then restarted with all models.
    """
    workspace = Workspace(spark, data_dir, settings)
    sources = workspace.sources
    model_dir = workspace.output
    run_models(sources, model_dir, settings.earlier(days=1))
    backfill_summary = describe_models(model_dir)
    run_models(sources, model_dir, settings, ["table_usage", "user_access"])
    run_models(sources, model_dir, settings)
    return backfill_summary.unionByName(describe_models(model_dir))
