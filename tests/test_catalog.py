"""Tests for catalog loading and category deduplication. The malformed files are synthetic."""

import os

import pytest

from tallyhouse.jobs import catalog
from tallyhouse.jobs.catalog import catalog_load, merge_duplicate_categories
from tallyhouse.sources.store import open_store
from tests.support.shop import SHOP_TABLES, upload
from tests.support.tables import rows

UPLOAD_CASES = [
    ("Drinks,Juice,4\n", "Incorrect number of values on line 1."),
    ("Drinks,Juice,0\nbad", "Incorrect price on line 0."),
    ("Drinks,Juice,1d", "Incorrect price on line 0."),
    ("Drinks,múg,4", "Product múg already exists."),
    ("A,Juice,4\nB,JUICE,5", "Product JUICE already exists."),
    (f"A,{'x' * 257},4", "Value too long on line 0."),
    (None, "Field file is missing."),
    ("drinks|Cold,Juice,4\r\nCOLD|Cold,Ice,1_0", None),
    ("A,Straw,1\nA,ice,1\nbad", "Product ice already exists."),
    ("A,Ice,1\nA,Straw,1", "Product Ice already exists."),
    (",Straw,.5", None),
]


def test_catalog_load_is_atomic_per_file_and_idempotent(spark, shop, target):
    export_dir = shop(
        catalog_upload=[
            upload(upload_id, content)
            for upload_id, (content, _) in enumerate(UPLOAD_CASES)
        ]
    )
    catalog_load(spark, export_dir, target)
    result_df = catalog_load(spark, export_dir, target)
    expected_messages = [
        (upload_id, message) for upload_id, (_, message) in enumerate(UPLOAD_CASES)
    ]
    assert rows(result_df, "upload_id", "message") == expected_messages

    target_store = open_store(spark, target)
    assert rows(target_store["product"]) == [
        *SHOP_TABLES["product"],
        (6, "Juice", 4.0),
        (7, "Ice", 10.0),
        (8, "Straw", 0.5),
    ]
    assert rows(target_store["category"]) == [
        *SHOP_TABLES["category"],
        (6, "Cold"),
        (7, ""),
    ]
    assert rows(target_store["productcategory"])[7:] == [
        (8, 6, 1),
        (9, 6, 6),
        (10, 7, 6),
        (11, 7, 6),
        (12, 8, 7),
    ]
    assert rows(target_store["rejected_uploads"], "upload_id", "message") == [
        row for row in expected_messages if row[1]
    ]


def test_catalog_load_reads_files_from_directory(spark, shop, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    files_oldest_first = {
        "c.csv": "A,Thé,2\n",
        "b.csv": "A,Thé,2\r\nA,🎁,3",
        "a.csv": "A,the,2",
    }
    for mtime_offset, (name, content) in enumerate(files_oldest_first.items()):
        (input_dir / name).write_bytes(content.encode())
        os.utime(input_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    assert rows(catalog_load(spark, shop(), files=str(input_dir))) == [
        (1, "Incorrect number of values on line 1.", 0, 0),
        (2, None, 2, 2),
        (3, "Product the already exists.", 0, 0),
    ]


def test_catalog_load_reports_every_file_and_records_rejected_paths(
    spark, shop, tmp_path, target
):
    input_dir = tmp_path / "my files"
    (input_dir / "_more").mkdir(parents=True)
    files = {
        "empty.csv": b"",
        "_b.csv": b"A,Juice,2",
        "bad +é%20.csv": b"A,Ice,1\nA,Th\xe9,2",
        "_more/c": b"A,juice,1",
    }
    for mtime_offset, (name, content) in enumerate(files.items()):
        (input_dir / name).write_bytes(content)
        os.utime(input_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    assert rows(
        catalog_load(spark, shop(), target, str(input_dir)), "products_added"
    ) == [(0,), (0,), (0,), (1,)]
    assert rows(open_store(spark, target)["rejected_uploads"]) == [
        (1, f"file:{input_dir}/empty.csv", "Incorrect number of values on line 0."),
        (3, f"file:{input_dir}/bad +é%20.csv", "Invalid UTF-8 on line 1."),
        (4, f"file:{input_dir}/_more/c", "Product juice already exists."),
    ]


@pytest.mark.parametrize(
    ("job", "table", "added"),
    [
        (catalog.load_products, "product", [(6, "Juice", 4.0), (7, "Ice", 1.0)]),
        (catalog.load_categories, "category", [(6, "Cold")]),
        (
            catalog.link_categories,
            "productcategory",
            [(8, 6, 1), (9, 6, 6), (10, 7, 6)],
        ),
    ],
)
def test_each_loader_publishes_existing_and_new_rows(
    spark, shop, target, job, table, added
):
    job(
        spark,
        shop(catalog_upload=[upload(1, "drinks|Cold,Juice,4\nCOLD,Ice,1")]),
        target,
    )
    assert rows(open_store(spark, target)[table]) == SHOP_TABLES[table] + added


def test_merge_duplicate_categories_is_idempotent(spark, shop, tmp_path):
    export_dir = shop(
        category=[(1, "Décor"), (2, "decor"), (3, "decor ")],
        productcategory=[(1, 1, 2), (2, 1, 1), (3, 1, 3), (4, 1, 9)],
    )
    first_target = tmp_path / "once"
    second_target = tmp_path / "twice"
    assert rows(merge_duplicate_categories(spark, export_dir, first_target)) == [
        (1, 1, "Décor", 1, 2),
        (1, 3, "decor ", 3, 1),
    ]
    assert rows(open_store(spark, first_target)["category_merges"]) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
    merge_duplicate_categories(spark, first_target, second_target)
    for table in ("category", "productcategory"):
        assert rows(open_store(spark, second_target)[table]) == rows(
            open_store(spark, first_target)[table]
        )
