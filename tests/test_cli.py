"""Tests for the command-line interface."""

import inspect
from datetime import date

from mandicast import cli
from tests.support import parse_utc


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    args = parse(
        "plan_weather_backfill in --today 2025-01-02 --archive-years 2023 --no-forecast".split()
    )
    assert (args.data_dir, args.today, args.archive_years, args.forecast) == (
        "in",
        date(2025, 1, 2),
        [2023],
        False,
    )
    assert parse(
        "prices_as_known in --moment 2025-03-01T12:00".split()
    ).moment == parse_utc("2025-03-01 12:00")
    assert parse(
        ["load_futures_files", "in", "--headers", '{"crop_name": "X"}']
    ).headers == {"crop_name": "X"}


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(
        name in help_text and inspect.getdoc(job)
        for name, job in cli.get_all_jobs().items()
    )


def test_runs_job_and_writes_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["audit_state_coverage", small_dir, "--result", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "state_key",
        "trade_rows",
        "price_rows",
        "diff",
    ]
