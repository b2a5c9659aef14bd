"""Tests for the corpus jobs' command-line interface."""

from pathlib import Path

import pytest

from spanledger import cli
from spanledger.llm.__main__ import JOBS
from spanledger.sources.catalog import Sources
from tests.llm.test_warc import ARC_V1_SAMPLE


def run(spark, *args: str) -> None:
    cli.run(spark, cli.build_parser(JOBS).parse_args(args), {})


@pytest.mark.parametrize("name", JOBS)
def test_job_is_documented_in_readme(name):
    assert f"`{name}`" in (Path(__file__).parents[2] / "README.md").read_text()


def test_writes_result_to_output_table(spark, sample_dir, output_dir):
    run(spark, "exact_duplicates", "--sources", sample_dir, "--output", output_dir)
    assert (
        Sources(spark, output_dir).read("exact_duplicates").filter("NOT kept").count()
        > 0
    )


def test_converts_arc_directory_to_warc(spark, tmp_path, output_dir):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.arc").write_bytes(ARC_V1_SAMPLE)
    run(
        spark,
        "converted_archives",
        "--sources",
        f"{tmp_path}/crawl",
        "--output",
        output_dir,
    )
    assert list(Path(output_dir).glob("*.warc.gz"))
