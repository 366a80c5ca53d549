"""Check that physical plans minimize scans, prune columns, and avoid single-partition steps and Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.cli import discover_all_jobs
from tallyhouse.operators import ledger, reports
from tallyhouse.sources.store import open_store
from tests.support.shop import BO, event, order

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|Window .*\n.*Sort .*\n.*SinglePartition"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df) -> list[str]:
    return sorted(re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df)))


def test_product_report_scans_each_table_once(spark, shop):
    assert get_scanned_columns(
        reports.product_statistics(open_store(spark, shop()))
    ) == [
        "id:bigint,name:string",
        "id:bigint,status:string",
        "quantity:int,product_id:bigint,order_id:bigint",
    ]


def test_category_report_pushes_down_filter_and_scans_order_lines_once(spark, shop):
    totals_df = reports.compute_category_totals(open_store(spark, shop()))
    assert "EqualTo(status,COMPLETE)" in get_executed_plan(totals_df)
    assert sum("quantity" in columns for columns in get_scanned_columns(totals_df)) == 1


def test_transaction_scan_prunes_nested_fields(spark, shop):
    (columns,) = get_scanned_columns(
        ledger.transactions(open_store(spark, shop())["chain_block"], "kind", "party")
    )
    assert "kind" in columns and "sender" not in columns


@pytest.mark.parametrize(
    "name",
    ["catalog_search", "order_intake", "product_revenue_classes", "daily_order_totals"],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_windows(
    scattered, awkward, monkeypatch, name
):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    plans.append(get_executed_plan(discover_all_jobs()[name](scattered, awkward)))
    assert len(plans) > 1 and not re.search(UNSCALABLE_PLAN_PATTERN, "\n".join(plans))


def test_replay_joins_order_lines_and_full_escrow_rows_once(spark, shop, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    join_scans = []
    original_init = DataFrameWriter.__init__

    def capture_join_scans(writer, df):
        if "Join" in get_executed_plan(df):
            join_scans.append(get_scanned_columns(df))
        original_init(writer, df)

    def count_joins_reading(*schemas: str) -> int:
        return sum(
            all(any(schema in columns for columns in scans) for schema in schemas)
            for scans in join_scans
        )

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_join_scans)
    export = shop(
        api_request=[order(1, (1, 2))], order_event=[event(2, "pay", 4, BO, 99)]
    )
    discover_all_jobs()["store_log_replay"](session, export)
    assert count_joins_reading("quantity:int,product_id:bigint,order_id:bigint") == 1
    assert count_joins_reading("owner_wallet:string", "pickup:struct") == 1
