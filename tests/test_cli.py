"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tablepulse import LoginRules, Settings, cli
from tests.support import access, employee, listed, collect_sorted, query, write_inputs


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.JOBS.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.JOBS if f"| `{name}` |" not in readme] == []


def test_run_builds_model_for_job_and_sql_commands(spark, small_dir, tmp_path, capsys):
    settings_path = tmp_path / "settings.toml"
    report_path = str(tmp_path / "report")
    settings_path.write_text("tier_limits = [2, 5]")
    common_args = ["--sources", small_dir, "--model-dir", str(tmp_path / "models")]
    cli.main(
        [
            "run",
            *common_args,
            "--run-time",
            "2025-06-30T23:00-07:00",
            "--select",
            "table_usage",
        ]
    )
    assert f"|{date(2025, 7, 1)}|backfill|" in capsys.readouterr().out

    cli.main(
        [
            "job",
            "context_tiers",
            *common_args,
            "--settings",
            str(settings_path),
            "--save",
            report_path,
        ]
    )
    tier_counts = dict(
        collect_sorted(
            spark.read.parquet(report_path).groupBy("tier").count(), "tier", "count"
        )
    )
    assert (tier_counts["Tier 1"], tier_counts["Tier 2"]) == (2, 3)

    cli.main(
        ["sql", "SELECT 'tables: ' || count(*) FROM table_usage", *common_args[2:]]
    )
    assert f"|tables: {sum(tier_counts.values())} " in capsys.readouterr().out


def test_refresh_prints_changed_rows(spark, tmp_path, capsys):
    data_dir = write_inputs(
        tmp_path, completed_queries=[query(1)], query_tables=[access(1, "a")]
    )
    common_args = ["--sources", data_dir, "--model-dir", str(tmp_path / "models")]
    cli.main(
        ["run", *common_args, "--run-time", "2025-07-01", "--select", "user_access"]
    )
    write_inputs(tmp_path, employee_list=[employee(1, "Ann", "Lee")])
    cli.main(["refresh", *common_args])
    assert "|Ann Lee" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="completed_queries is missing"):
        cli.main(
            ["run", "--sources", str(tmp_path), "--model-dir", str(tmp_path / "models")]
        )


def test_run_rejects_missing_daily_listing_unless_allowed(spark, tmp_path, capsys):
    logs = {"completed_queries": [query(1)], "query_tables": [access(1, "a")]}
    data_dir = write_inputs(tmp_path, existing_tables=[listed("a")], **logs)
    model_dir = tmp_path / "out"
    run_args = [
        "run",
        "--sources",
        data_dir,
        "--model-dir",
        str(model_dir),
        "--select",
        "table_usage",
    ]
    with pytest.raises(SystemExit, match="no listing of warehouse for 2025-07-01"):
        cli.main([*run_args, "--run-time", "2025-07-01"])
    assert not model_dir.exists()

    for run_date in ("2025-07-01", "2025-07-02"):
        cli.main([*run_args, "--run-time", run_date, "--allow-missing-listing"])
    capsys.readouterr()
    cli.main(["superseded", str(model_dir / "table_usage")])
    (superseded_dir,) = capsys.readouterr().out.split()
    assert Path(superseded_dir).is_dir()


def test_parses_settings_from_nested_mapping():
    values = {
        "lookback_days": 30,
        "logins": {"domain_pairs": [["a.example", "b.example"]]},
    }
    login_rules = LoginRules(domain_pairs=(("a.example", "b.example"),))
    assert Settings.from_mapping(values) == Settings(
        lookback_days=30, logins=login_rules
    )


@pytest.mark.parametrize("values", [{"look_back": 30}, {"tier_limits": [200, 50]}])
def test_rejects_invalid_settings(values):
    with pytest.raises((TypeError, ValueError)):
        Settings.from_mapping(values)
