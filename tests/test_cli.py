"""Tests for the command-line interface."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from spanledger import cli
from spanledger.jobs import JOBS
from spanledger.settings import RunSettings
from spanledger.sources.catalog import Sources
from tests.rows import utc_time, make_delivery, values


def parse(command):
    return cli.build_parser().parse_args(command.split())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse(f"{name} --help")
    assert "--sources" in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text()


def test_options_are_parsed_into_typed_kwargs():
    options = parse(
        "bridge_date_backfill --sources in --output out --first-day 2024-01-02 --last-day 2024-01-03 --lookback 90m"
        " --heal --reload-feeds stargate_feed --run-time 2024-01-05T01:00+01:00 --run-id nightly"
    )
    overrides = {
        "lookback": timedelta(minutes=90),
        "heal": True,
        "reload_feeds": ("stargate_feed",),
    }
    settings = RunSettings(utc_time("05"), "nightly", **overrides)
    date_range = {"first_day": date(2024, 1, 2), "last_day": date(2024, 1, 3)}
    assert cli.build_job_kwargs(options) == date_range | {"settings": settings}


def test_backfill_requires_date_range():
    with pytest.raises(SystemExit, match="2"):
        parse("bridge_date_backfill --sources in --output out")


def test_run_time_defaults_to_now():
    settings = cli.build_job_kwargs(parse("source_freshness --sources in"))["settings"]
    assert datetime.now(UTC) - settings.run_time < timedelta(minutes=1)


@pytest.mark.parametrize(
    "options",
    ["", "--output x --lookback 4", "--output x --mode some", "--output x --conf y"],
)
def test_invalid_options_are_rejected_before_spark_starts(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(f"bridge_full_build --sources in {options}".split())


def test_jobs_read_upstream_output_and_clean_up_staging_dirs(
    spark_at_scale, sources_with, capsys
):
    warehouse = sources_with(stargate_feed=[make_delivery("a"), make_delivery("b")])
    checkpoint_dir = Path(spark_at_scale.conf.get("spark.checkpoint.dir"))
    staging_dirs_before = set(checkpoint_dir.glob("spanledger-*"))
    for name in ("bridge_full_build", "daily_route_volume"):
        options = parse(f"{name} --sources {warehouse} --output {warehouse}")
        cli.run(spark_at_scale, options, cli.build_job_kwargs(options))
    report_df = Sources(spark_at_scale, warehouse).read("daily_route_volume")
    assert values(report_df, "chain", "transfers") == [("corvane", 2)]
    assert "corvane" in capsys.readouterr().out
    assert set(checkpoint_dir.glob("spanledger-*")) == staging_dirs_before
