"""Streaming tests for late data, duplicates and failure recovery. All users and passwords are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.cli import discover_all_jobs
from tallyhouse.expected import load_expected_sql
from tallyhouse.jobs.orders import order_intake
from tallyhouse.jobs.reports import product_statistics
from tallyhouse.jobs.users import user_profiles
from tallyhouse.plans import scratch
from tallyhouse.sources.filesystem import TemporaryFolder
from tallyhouse.sources.releases import Release
from tallyhouse.sources.store import open_store
from tallyhouse.streaming.alerts import stream_pickup_alerts
from tallyhouse.streaming.catalog import stream_catalog_load
from tallyhouse.streaming.chain import stream_account_balances
from tallyhouse.streaming.orders import stream_order_intake, stream_order_state
from tallyhouse.streaming.reports import ProductReportStream, stream_category_statistics
from tallyhouse.streaming.traffic import stream_customer_sessions, stream_request_rates
from tallyhouse.streaming.users import stream_user_directory
from tests.support.shop import (
    BO,
    COURIER,
    SHOP_TABLES,
    STRANGER,
    event,
    order,
    request,
    sign_up,
    upload,
)
from tests.support.tables import assert_same_rows, at, rows, run_sql, write_table


@pytest.fixture
def arrive(spark, shop, target, tmp_path):
    """Return a helper that writes log records as one input file, restarts the job and collects its result."""
    export = shop()
    input_dir = tmp_path / "arrivals"
    file_ids = count()

    def run_batch(job, table_name, *records):
        write_table(input_dir / f"{next(file_ids)}.parquet", table_name, records)
        return rows(job(spark, export, target, input_dir))

    return run_batch


def test_all_streams_recover_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch
):
    streams = {
        name: job
        for name, job in discover_all_jobs().items()
        if name.startswith("stream_")
    }
    original_publish = Release.publish
    pending_failures = {name: i % 2 == 0 for i, name in enumerate(streams)}

    def fail_once_in_second_batch(release, **notes):
        name = release.previous.folders[0].rpartition("/")[2]
        if notes.get("batch") != 1 or name not in pending_failures:
            return original_publish(release, **notes)
        fail_after_publish = pending_failures.pop(name)
        if fail_after_publish:
            original_publish(release, **notes)
        raise RuntimeError("stopped")

    def fail_and_resume(name):
        session = spark.newSession()
        with pytest.raises(StreamingQueryException, match="stopped"):
            streams[name](session, awkward, tmp_path / name)
        return rows(streams[name](session, awkward, tmp_path / name))

    monkeypatch.setattr(Release, "publish", fail_once_in_second_batch)
    first_name, *remaining_names = streams
    results = [
        fail_and_resume(first_name)
    ]  # The first stream in a process starts Spark's Python callback server.
    with ThreadPoolExecutor(5) as pool:
        results += pool.map(fail_and_resume, remaining_names)
    for name, result in zip(streams, results, strict=True):
        assert_same_rows(result, rows(run_sql(awkward, load_expected_sql()[name])))


def test_backfill_processes_new_log_records(spark, shop, target):
    stream = discover_all_jobs()["stream_product_statistics"]
    assert rows(
        stream(spark, shop(productinorder=SHOP_TABLES["productinorder"][3:4]), target)
    ) == [("Green tea", 0, 1)]
    assert rows(stream(spark, shop(), target, batches=1)) == rows(
        product_statistics(spark, shop())
    )


def test_streaming_order_intake_matches_batch(spark, shop, tmp_path):
    export = shop(api_request=[order(1, (1, 2), (5, 1)), order(2, (3, 4))])
    stream_order_intake(spark, export, tmp_path / "streamed", batches=2)
    order_intake(spark, export, tmp_path / "batched")
    stream_store, batch_store = (
        open_store(spark, tmp_path / name) for name in ("streamed", "batched")
    )
    assert rows(product_statistics(spark, stream_store)) == rows(
        product_statistics(spark, batch_store)
    )
    assert rows(stream_store["escrow"]) == rows(batch_store["escrow"])


def test_streamed_users_have_ids_and_roles(spark, arrive, target):
    arrive(
        stream_user_directory,
        "api_request",
        sign_up(2, "cy@example.com"),
        request(3, "delete", "bo@example.com"),
    )
    arrive(
        stream_user_directory,
        "api_request",
        sign_up(4, "CY@example.com"),
        sign_up(5, "bo@example.com"),
    )
    assert rows(user_profiles(spark, target), "user_id", "forename", "roles") == [
        (1, "Ana", "customer"),
        (8, "Name2", "customer"),
        (9, "Name5", "customer"),
    ]
    assert rows(open_store(spark, target)["userrole"]) == [
        (1, 1, 1),
        (4, 8, 1),
        (5, 9, 1),
    ]


def test_upload_is_validated_against_previous_batches(spark, arrive, target):
    arrive(
        stream_catalog_load,
        "catalog_upload",
        upload(1, "Cold,Juice,4"),
        upload(2, "Cold,MUG,1"),
    )
    assert arrive(
        stream_catalog_load,
        "catalog_upload",
        upload(3, "A,juïce,1"),
        upload(4, "cold|Drinks,Ice,1"),
    ) == [
        (1, None, 1, 6),
        (2, "Product MUG already exists.", 0, 6),
        (3, "Product juïce already exists.", 0, 6),
        (4, None, 1, 7),
    ]
    assert rows(open_store(spark, target)["productcategory"])[7:] == [
        (8, 6, 6),
        (9, 7, 6),
        (10, 7, 1),
    ]


def test_category_ranking_ignores_duplicate_delivery_confirmations(arrive):
    customer = SHOP_TABLES["escrow"][1][3]
    arrive(stream_category_statistics, "order_event", event(5, "deliver", 2, customer))
    assert arrive(
        stream_category_statistics,
        "order_event",
        event(1, "deliver", 2, customer, logged=99),
    ) == [
        ("Drinks", 1, 6, 1),
        ("Drinks Gear", 3, 2, 0),
        ("Hot Drinks", 2, 6, 1),
        ("Kitchen", 4, 1, 1),
        ("accessories", 5, 0, 0),
    ]


def test_rows_from_delayed_file_are_quarantined(spark, arrive, target):
    arrive(stream_request_rates, "api_request", request(600, "search", None))
    delayed_requests = [
        request(1, "search", None),
        request(2, "order", None, logged=99),
    ]
    assert arrive(stream_request_rates, "api_request", *delayed_requests) == [
        (at(600), "search", 1, 0, 1)
    ]
    assert rows(open_store(spark, target)["delayed_rows"], "request_id") == [(1,), (2,)]


def test_running_stream_publishes_after_each_batch(spark, shop, target, tmp_path):
    input_dir = tmp_path / "arrivals"
    write_table(
        input_dir / "first.parquet", "productinorder", SHOP_TABLES["productinorder"][:1]
    )
    write_table(
        tmp_path / "second.parquet",
        "productinorder",
        SHOP_TABLES["productinorder"][2:4],
    )
    job = ProductReportStream(open_store(spark, shop()), target)
    query = job.start(job.read(input_dir))
    try:
        query.processAllAvailable()
        assert rows(job.result(job.published)) == [("Green tea", 2, 0)]
        (tmp_path / "second.parquet").rename(input_dir / "second.parquet")
        query.processAllAvailable()
        assert rows(job.result(job.published)) == [("Green tea", 5, 1)]
    finally:
        query.stop()


def test_order_intake_ignores_late_duplicate_request(spark, arrive, target):
    arrive(
        stream_order_intake, "api_request", order(1, (1, 2), (2, 1)), order(2, (99, 1))
    )
    results = arrive(
        stream_order_intake,
        "api_request",
        order(1, (1, 2), (2, 1)),
        order(3, (3, 1), minute=90_000),
    )
    assert [result[:3] for result in results if not result[1]] == [
        (1, None, 2),
        (3, None, 1),
    ]
    published = open_store(spark, target)
    assert rows(published["store_order"], "id", "amount")[3:] == [(4, 8.0), (5, 7.25)]
    assert rows(published["productinorder"], "id", "order_id")[6:] == [
        (7, 4),
        (8, 4),
        (9, 5),
    ]
    assert rows(published["rejected_orders"], "request_id") == [(2,)]


def test_late_payment_changes_accepted_pickup(arrive):
    first_batch = [
        event(2, "pickup", 3, STRANGER),
        event(3, "pay", 3, BO, 50),
        event(4, "pickup", 3, COURIER),
    ]
    assert arrive(stream_order_state, "order_event", *first_batch) == [
        (3, "PENDING", 3, 4, None)
    ]
    late_payment = event(1, "pay", 3, BO, 50, logged=9000)
    assert arrive(stream_order_state, "order_event", late_payment) == [
        (3, "PENDING", 1, 2, None)
    ]


def test_late_deletion_unblocks_sign_up_and_duplicate_does_not_restore_user(arrive):
    def ingest_and_get_names(*records):
        return [
            user[1] for user in arrive(stream_user_directory, "api_request", *records)
        ]

    assert ingest_and_get_names(sign_up(2, "bo@example.com")) == ["Ana", "Bo"]
    assert ingest_and_get_names(
        request(1, "delete", "BO@example.com", logged=9000)
    ) == ["Ana", "Name2"]
    assert ingest_and_get_names(
        request(3, "delete", "bo@example.com"), sign_up(2, "bo@example.com")
    ) == ["Ana"]


def test_plaintext_passwords_are_not_persisted(spark, shop, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    monkeypatch.setattr(TemporaryFolder, "remove", lambda _: None)
    log = [
        sign_up(1, "cy@example.com", "made-up-secret"),
        request(2, "login", None, {"password": "made-up-secret"}),
    ]
    stream_user_directory(spark, shop(api_request=log), batches=1)
    parquet_paths = (tmp_path / "shared").rglob("*.parquet")
    contents = " ".join(
        str(pq.ParquetFile(path).read().to_pylist()) for path in parquet_paths
    )
    assert "cy@example.com" in contents and "made-up-secret" not in contents


def test_out_of_order_request_merges_two_sessions(arrive):
    first = request(1, "search", "Bo@example.com", minute=0)
    last = request(3, "order", "bo@example.com", minute=60)
    assert len(arrive(stream_customer_sessions, "api_request", first, last)) == 2
    late_request = request(2, "delete", "bo@example.com", minute=30, logged=90)
    assert arrive(stream_customer_sessions, "api_request", late_request) == [
        ("bo@example.com", at(0), at(60), 3, 1, 1)
    ]


def test_account_balances_ignore_late_duplicate_blocks(arrive):
    first_block, second_block = (
        (number, at(number), BO, [(BO, COURIER, Decimal(5), "transfer", None)])
        for number in (1, 90_000)
    )
    arrive(stream_account_balances, "chain_block", first_block, second_block)
    balances = arrive(stream_account_balances, "chain_block", first_block, first_block)
    assert balances == [(BO, 10, 0, -10, 2, 90_000), (COURIER, 0, 10, 10, 2, 90_000)]


def test_request_rates_deduplicate_and_quarantine_late_requests(spark, arrive, target):
    for _ in range(2):
        arrive(
            stream_request_rates, "api_request", request(1, "search", "bo@example.com")
        )
    on_time_request = request(2, "search", "BO@example.com", logged=62)
    late_request = request(3, "search", None, logged=63.1)
    assert arrive(
        stream_request_rates, "api_request", on_time_request, late_request, late_request
    ) == [(at(0), "search", 2, 1, 0)]
    assert rows(open_store(spark, target)["late_requests"], "request_id") == [(3,)]


def test_alerts_are_raised_once_and_retracted_for_on_time_pickup(spark, arrive, target):
    def ingest_and_get_alerts(*records):
        arrive(stream_pickup_alerts, "order_event", *records)
        return rows(open_store(spark, target)["alerts"], "event_id")

    deadline = 48 * 60
    payments = [event(i, "pay", i, BO, minute=0) for i in (1, 2)]
    assert ingest_and_get_alerts(
        *payments, event(3, "deliver", 9, BO, minute=deadline + 1)
    ) == [(1,), (2,)]
    assert ingest_and_get_alerts(
        event(4, "pickup", 2, COURIER, minute=deadline, logged=deadline + 60)
    ) == [(1,)]
    assert ingest_and_get_alerts(
        event(5, "pickup", 1, COURIER, minute=2 * deadline)
    ) == [(1,)]
