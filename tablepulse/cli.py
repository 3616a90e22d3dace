"""Keep the table-usage models up to date, and run reports and other jobs on them."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablepulse.audits import jobs as audits
from tablepulse.ingest import jobs as ingest
from tablepulse.learning import jobs as learning
from tablepulse.lineage import jobs as lineage
from tablepulse.mining import jobs as mining
from tablepulse.models import jobs as models
from tablepulse.models.identity import People
from tablepulse.models.user_access import refresh_hr_columns
from tablepulse.plans import daily
from tablepulse.plans import jobs as plans
from tablepulse.reports import jobs as reports
from tablepulse.session import build_session
from tablepulse.settings import Settings
from tablepulse.sources.files import Location
from tablepulse.sources.inputs import SourceError, Sources
from tablepulse.sources.store import StoredTable
from tablepulse.streaming import jobs as streaming

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (
        models,
        plans,
        reports,
        audits,
        ingest,
        streaming,
        lineage,
        mining,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablepulse").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SourceError, FileNotFoundError) as error:
        raise SystemExit(f"tablepulse: {error}") from None


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_models(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    spark = build_session()
    model_dir = Location(spark, arguments.model_dir)
    sources = Sources.of(spark, arguments.sources, settings)
    sources.require(daily.get_required_columns(arguments.select))
    if "table_usage" in arguments.select and not arguments.allow_missing_listing:
        if unlisted := daily.find_unlisted_catalogs(sources, settings):
            raise SourceError(
                f"no listing of {', '.join(unlisted)} for {settings.run_date}: all tables there"
                " would count as dropped; pass --allow-missing-listing to run anyway"
            )
    daily.run_models(sources, model_dir, settings, arguments.select, arguments.rebuild)
    daily.describe_models(model_dir, arguments.select).show(truncate=False)


def _refresh_people(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    spark = build_session()
    people = People.of(Sources.of(spark, arguments.sources, settings), settings.logins)
    model = daily.model_table(Location(spark, arguments.model_dir), "user_access")
    _output_result(refresh_hr_columns(model, people), arguments)


def _run_job(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    _output_result(
        JOBS[arguments.name](build_session(), arguments.sources, settings), arguments
    )


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    daily.register_views(Location(spark, arguments.model_dir))
    _output_result(spark.sql(arguments.statement), arguments)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for folder in StoredTable(
        Location(build_session(), arguments.table)
    ).superseded_folders():
        print(folder)


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result.write.format(arguments.format).option("header", True).save(
            arguments.save
        )
    else:
        result.show(arguments.rows, truncate=False)


def _load_settings(arguments: argparse.Namespace) -> Settings:
    config = tomllib.loads(arguments.settings.read_text()) if arguments.settings else {}
    directories = {
        name: vars(arguments).get(name) for name in ("model_dir", "output_dir")
    }
    overrides = {name: path for name, path in directories.items() if path}
    return replace(
        Settings.from_mapping(config), run_time=arguments.run_time, **overrides
    )


def _utc_time(text: str) -> datetime:
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--sources", help="folder of the inputs that the settings do not name"
    )
    shared.add_argument(
        "--run-time", type=_utc_time, default="now", help="ISO time, UTC if bare"
    )
    shared.add_argument(
        "--settings", type=Path, help="TOML file with fields of Settings"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--save", help="new folder for the result, which is otherwise shown"
    )
    output.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="tablepulse", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name all jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[shared], help="backfill or update the models"
    )
    run.add_argument("--model-dir", required=True, help="folder of the stored models")
    run.add_argument("--select", nargs="+", choices=daily.MODELS, default=daily.MODELS)
    run.add_argument(
        "--rebuild", action="store_true", help="backfill, whatever is stored"
    )
    run.add_argument(
        "--allow-missing-listing",
        action="store_true",
        help="run although a verified catalog has no listing for the day",
    )
    run.set_defaults(command=_run_models)

    refresh = commands.add_parser(
        "refresh",
        parents=[shared, output],
        help="renew the HR columns of all of user_access",
    )
    refresh.add_argument(
        "--model-dir", required=True, help="folder of the stored models"
    )
    refresh.set_defaults(command=_refresh_people)

    job = commands.add_parser("job", parents=[shared, output], help="run one job")
    job.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'list'"
    )
    job.add_argument(
        "--model-dir", help="read the stored models instead of computing them"
    )
    job.add_argument(
        "--output-dir", help="folder for the tables that the job maintains"
    )
    job.set_defaults(command=_run_job)

    sql = commands.add_parser(
        "sql", parents=[output], help="query the stored models by name"
    )
    sql.add_argument("statement")
    sql.add_argument("--model-dir", required=True, help="folder of the stored models")
    sql.set_defaults(command=_run_sql)

    superseded = commands.add_parser(
        "superseded", help="name the folders that may be expired"
    )
    superseded.add_argument(
        "table", help="folder of a stored table that no job is writing"
    )
    superseded.set_defaults(command=_list_superseded)
    return parser
