"""Check that publishing a release is atomic and repeatable, and leaves the source unmodified."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import releases
from tallyhouse.sources.datasets import SourceChangedError
from tallyhouse.sources.releases import Release, read_json_lines, write_json_lines
from tallyhouse.sources.store import open_published, open_store
from tests.support.shop import SHOP_TABLES
from tests.support.tables import to_arrow_table, rows, write_table


@pytest.fixture
def pairs(spark):
    return lambda *records: spark.createDataFrame(
        to_arrow_table("id int, value string", records)
    )


def test_failed_run_keeps_previous_release_active(spark, pairs, target):
    Release(spark, target).replace_all(
        {"a": pairs((1, "old")), "b": pairs((1, "old"))}
    ).publish()
    failing_df = pairs((1, "new")).withColumn(
        "value", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(PySparkException):
        Release(spark, target).replace_all(
            {"a": pairs((1, "new")), "b": failing_df}
        ).publish()
    assert rows(open_published(spark, target)["a"]) == [(1, "old")]

    Release(spark, target).replace("a", pairs((1, "new"))).publish()
    published = open_published(spark, target)
    assert (rows(published["a"]), rows(published["b"])) == ([(1, "new")], [(1, "old")])


def test_only_first_concurrent_publish_succeeds(spark, pairs, target):
    stale_release = Release(spark, target).replace("a", pairs((1, "slow")))
    Release(spark, target).replace("a", pairs((1, "fast"))).publish()
    with pytest.raises(FileExistsError):
        stale_release.publish()


def test_compaction_preserves_upserts_and_appends(spark, pairs, target, monkeypatch):
    monkeypatch.setattr(releases, "MERGE_FOLDERS", 2)
    expected = {}
    for step in range(7):
        upserts = [(step, "added"), (0, f"version {step}")]
        release = Release(spark, target).append("log", pairs((step, "entry")))
        release.upsert(
            "state", pairs(*upserts), ["id"], removed=pairs((step - 2, None))
        ).publish()
        expected.pop(step - 2, None)
        expected |= dict(upserts)
    published = open_published(spark, target)
    assert rows(published["state"]) == sorted(expected.items())
    assert rows(published["log"], "id") == [(step,) for step in range(7)]
    # Only folders of the same generation are compacted, so the four compacted steps are not rewritten for the fifth.
    log = published.tables["log"]
    state = published.tables["state"]
    assert [Path(path).name for path in log.paths] == [
        "log",
        "log.merged2",
        "log",
        "log",
    ]
    assert [Path(path).name for path in state.changes] == [
        "state.changes.merged2",
        "state",
        "state",
    ]


def test_json_reports_round_trip(spark, pairs, target):
    records = [(1, ""), (2, None), (3, ' "two"\r\nlines  🎁 ')]
    write_json_lines(pairs((9, "superseded")), "report", target)
    assert rows(write_json_lines(pairs(*records), "report", target)) == records
    assert rows(read_json_lines(spark, "report", target)) == records


def test_only_unreferenced_folders_are_listed_as_superseded(spark, pairs, target):
    Release(spark, target).replace("kept", pairs((1, "a"))).publish()
    for version in ("old", "new"):
        write_json_lines(pairs((1, version)), "report", target)
    assert [
        Path(folder).name[:8]
        for folder in releases.list_superseded_folders(spark, target)
    ] == ["00000002"]


def test_appending_to_a_copy_leaves_the_source_intact(spark, shop, target):
    export = shop()
    original_files = {path: path.read_bytes() for path in Path(export).iterdir()}
    new_category_df = spark.createDataFrame(
        to_arrow_table("id bigint, name string", [(6, "New")])
    )
    Release(spark, target).copy_state(open_store(spark, export)).append(
        "category", new_category_df
    ).publish()
    assert rows(open_store(spark, target)["category"]) == [
        *SHOP_TABLES["category"],
        (6, "New"),
    ]
    assert {
        path: path.read_bytes() for path in Path(export).iterdir()
    } == original_files


def test_modified_source_raises_unless_copied_into_release(spark, shop, tmp_path):
    export, copy_session = shop(), spark.newSession()
    copy_session.conf.set(releases.COPY_SOURCES_SETTING, "true")
    Release(spark, tmp_path / "listed").copy_state(open_store(spark, export)).publish()
    Release(copy_session, tmp_path / "copied").copy_state(
        open_store(copy_session, export)
    ).publish()
    write_table(Path(export, "category.parquet"), "category", [(6, "Refreshed")])
    with pytest.raises(SourceChangedError):
        open_store(spark, tmp_path / "listed")["category"]
    assert (
        rows(open_store(spark, tmp_path / "copied")["category"])
        == SHOP_TABLES["category"]
    )


def test_first_folder_containing_a_table_takes_precedence(spark, shop, target):
    store = open_store(spark, shop())
    Release(spark, target).replace(
        "product", store["product"].filter("id = 1")
    ).publish()
    combined_store = open_store(spark, [target, *store.folders])
    assert (combined_store["product"].count(), combined_store["category"].count()) == (
        1,
        5,
    )
    with pytest.raises(ValueError, match="must differ"):
        Release(spark, target).copy_state(combined_store)


def test_open_store_rejects_folder_without_tables(spark, target):
    with pytest.raises(FileNotFoundError):
        open_store(spark, target)
