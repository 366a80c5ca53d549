"""Tests for the corpus jobs CLI."""

from pathlib import Path

from tallyhouse.cli import discover_module_jobs, main
from tallyhouse.llm import jobs
from tallyhouse.sources.store import open_store

JOBS = discover_module_jobs(jobs)


def test_publishes_result_under_job_name(spark, data_folder, target):
    main(
        [
            "quality_verdicts",
            "--source",
            str(data_folder / "sf0.001"),
            "--target",
            target,
        ],
        JOBS,
    )
    assert open_store(spark, target)["quality_verdicts"].filter("kept").count() > 0


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert len([name for name in JOBS if f"`{name}`" in readme]) == len(JOBS) == 10
