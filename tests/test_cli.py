"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tallyhouse.cli import discover_all_jobs, build_parser, main
from tallyhouse.sources.store import open_store
from tests.support.tables import rows


def test_job_publishes_its_own_outputs(spark, shop, target):
    main(
        [
            "search_products",
            "--source",
            shop(),
            "--target",
            target,
            "--searches",
            "mug",
            "",
            "--searches",
            "",
            "hot",
        ]
    )
    search_results = rows(
        open_store(spark, target)["found_products"], "search_no", "name", "categories"
    )
    assert search_results == [
        (1, "Mug", ["Drinks Gear"]),
        (2, "Green tea", ["Drinks", "Hot Drinks"]),
    ]


def test_analysis_is_published_under_job_name(spark, shop, target):
    main(
        [
            "idle_products",
            "--source",
            shop(),
            "--target",
            target,
            "--min-idle-days",
            "2",
        ]
    )
    assert rows(open_store(spark, target)["idle_products"], "name") == [
        ("Mug",),
        ("Spoon",),
    ]


def test_prints_result_when_target_is_omitted(shop, capsys):
    main(
        [
            "store_sql",
            "--source",
            shop(),
            "--statement",
            "SELECT max(name) FROM product",
        ]
    )
    assert "Spoon" in capsys.readouterr().out


@pytest.mark.parametrize("name", discover_all_jobs())
def test_every_job_has_help_and_readme_entry(name, capsys):
    with pytest.raises(SystemExit):
        build_parser({name: discover_all_jobs()[name]}).parse_args([name, "--help"])
    assert "--target" in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )
