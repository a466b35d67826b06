from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

from kioskflow import cli
from kioskflow.periods import Period
from kioskflow.plans.dispatch_sql import build_dispatch_query
from kioskflow.plans.registry import JOBS
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("command", "setting", "value"),
    [
        ("retail_forecast data --region-id 410", "region_id", 410),
        ("retail_forecast data --run-date 2024-05-20", "run_date", date(2024, 5, 20)),
        ("retail_forecast data --legacy-year", "legacy_year", True),
        ("retail_forecast data", "shift", 0),
        ("forecast_shift_sweep data --shifts 0 3", "shifts", [0, 3]),
        ("short_supply_allocation data --coverage 2/3", "coverage", Fraction(2, 3)),
        (
            "line_picks data --period 2024-01-01/2024-02-01",
            "period",
            Period.of_months(date(2024, 1, 1)),
        ),
    ],
)
def test_parses_job_settings_from_cli_options(command, setting, value):
    assert getattr(cli.build_parser().parse_args(command.split()), setting) == value


def test_help_lists_every_job():
    help_tokens = cli.build_parser().format_help().split()
    assert set(JOBS) <= set(help_tokens)


def test_every_job_is_documented():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert [name for name in JOBS if f"| `{name}`" not in job_docs] == []


def test_job_writes_csv_output(spark, messy_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    output_path = str(tmp_path / "pages")
    options = [
        "--period",
        "2024-03-01/2024-06-01",
        "--output",
        output_path,
        "--format",
        "csv",
    ]

    cli.main(["manifest_paperwork", messy_dir, *options])

    expected = run_sql(
        messy_dir, build_dispatch_query("FROM paperwork", "2024-03-01", "2024-06-01")
    )
    assert_same_rows(
        spark.read.csv(output_path, header=True, inferSchema=True), expected
    )
