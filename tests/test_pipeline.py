"""Properties of the persisted pipeline on the smallest sample tables."""

import os

import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans.jobs import open_loads
from ledgerflow.plans.layers import Layers
from ledgerflow.plans.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, small):
    loads = open_loads(spark, small, "pipeline-test")
    loads.full_load()
    return loads


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_full_load_equals_the_lazy_plan(spark, small, loaded):
    layers = Layers(spark, small)
    cols = ["order_key", "order_status", "restaurant_id", "user_id", "order_ts", "courier_id"]
    assert _rows(loaded.read("dm_orders"), cols) == _rows(layers.dm_orders, cols)
    fcols = ["event_id", "item_pos", "order_key", "product_id", "count", "total_sum"]
    assert _rows(loaded.read("fct_product_sales"), fcols) == _rows(layers.fct_product_sales, fcols)
    dcols = ["delivery_id", "order_key", "courier_id", "rate", "sum", "tip_sum"]
    assert _rows(loaded.read("fct_deliveries"), dcols) == _rows(layers.fct_deliveries, dcols)
    assert _rows(loaded.read("dm_settlement_report"), SETTLEMENT_COLUMNS) == \
        _rows(layers.settlement_report, SETTLEMENT_COLUMNS)
    assert _rows(loaded.read("dm_courier_ledger"), LEDGER_COLUMNS) == \
        _rows(layers.courier_ledger, LEDGER_COLUMNS)


def test_a_second_run_changes_nothing(spark, loaded):
    tables = ["dm_users", "dm_orders", "dm_products", "fct_product_sales", "fct_deliveries",
              "stg_orders"]
    before = {t: _rows(loaded.read(t).drop("load_batch"), [c for c in loaded.read(t).columns
                                                           if c != "load_batch"])
              for t in tables}
    loaded.full_load()
    for t in tables:
        cols = [c for c in loaded.read(t).columns if c != "load_batch"]
        assert _rows(loaded.read(t), cols) == before[t], t


def test_surrogate_ids_are_distinct(loaded):
    for t in ("dm_users", "dm_orders", "dm_products", "dm_timestamps", "fct_deliveries"):
        df = loaded.read(t)
        assert df.select("id").distinct().count() == df.count(), t


def test_sales_before_their_orders_load_exactly_once(spark, small):
    retried = jobs.reject_retry(spark, small)
    full = jobs.dds_product_sales_load(spark, small)
    cols = full.columns
    assert _rows(retried, cols) == _rows(full, cols)


def test_restaurants_and_couriers_that_arrive_last_change_nothing(spark, small, loaded):
    late = jobs.late_parents_load(spark, small)
    orders = loaded.read("dm_orders").select("order_key", "order_status", "courier_id")
    products = loaded.read("dm_products").drop("id")
    full = (loaded.read("fct_product_sales").join(orders, "order_key")
            .join(products, "product_id"))
    text = lambda df: sorted(map(str, df.select(*late.columns).collect()))
    assert text(late) == text(full)
    assert late.where("courier_id is not null").count() > 0


def test_only_a_later_sighting_or_delivery_replaces_values(spark, root):
    """Orders and deliveries of one product and order, loaded one at a time, oldest key last."""
    import json
    from datetime import datetime

    from ledgerflow.plans.pipeline import WarehouseLoads
    from ledgerflow.schemas import SOURCES
    from ledgerflow.storage import Warehouse

    def orders(*rows):
        return spark.createDataFrame([(key, datetime(2023, 1, day), json.dumps(
            {"_id": key, "date": "2023-01-01 10:00:00", "update_ts": "2023-01-01 10:00:00",
             "final_status": "CLOSED", "restaurant": {"id": "r"}, "user": {"id": "u"},
             "order_items": [{"id": "p", "name": name, "price": day, "quantity": 1}]}))
            for key, day, name in rows], SOURCES["order_docs"])

    loads = WarehouseLoads(spark, Warehouse(spark, root), "unused")
    loads.stage_documents("orders", source=orders(("a", 3, "new"), ("b", 2, "old")))
    for _ in range(2):
        loads.dm_products(limit=1)
    assert loads.read("dm_products").count() == 0
    loads.stage_documents("restaurants", source=spark.createDataFrame(
        [("r", datetime(2023, 1, 5), '{"_id": "r", "name": "R", "menu": []}')],
        SOURCES["restaurant_docs"]))
    loads.dm_restaurants()
    loads.dm_products(limit=1)
    assert [r["product_name"] for r in loads.read("dm_products").collect()] == ["new"]
    loads.stage_documents("orders", source=orders(("c", 4, "newest"), ("d", 4, "last")))
    for _ in range(2):
        loads.dm_products(limit=1)
    assert [r["product_name"] for r in loads.read("dm_products").collect()] == ["last"]
    assert not loads.dm_products(limit=1).changed


def test_bounded_catch_up_reaches_the_full_load(spark, small, loaded):
    counts = {r["table_name"]: r["row_count"]
              for r in jobs.dds_catch_up_iterative(spark, small).collect()}
    for table, n in counts.items():
        assert loaded.read(table).count() == n, table


def test_later_staging_changes_reach_the_order_dimension(spark, small):
    incremental = jobs.dds_incremental_load(spark, small)
    full = jobs.dds_orders_load(spark, small)
    cols = [c for c in full.columns if c != "id"]
    inc = {r["order_key"]: tuple(r) for r in incremental.select(*cols).collect()}
    for r in full.select(*cols).collect():
        assert inc[r["order_key"]] == tuple(r)


def test_failing_refresh_keeps_the_stored_report(spark, root):
    from decimal import Decimal as D
    import datetime as dt
    from ledgerflow.plans.refresh import RefreshFailed, refresh, settlement_rules
    from ledgerflow.storage import Warehouse

    wh = Warehouse(spark, root)
    schema = ("restaurant_id string, restaurant_name string, settlement_date date, "
              "orders_count bigint, orders_total_sum decimal(14,2), "
              "orders_bonus_payment_sum decimal(14,2), orders_bonus_granted_sum decimal(14,2), "
              "order_processing_fee decimal(14,2), restaurant_reward_sum decimal(14,2)")
    day = dt.date(2023, 1, 1)
    good = spark.createDataFrame([("r", "R", day, 1, D("100"), D("0"), D("1"), D("25"), D("75"))], schema)
    # Sales of 100 with 80 paid in bonuses: the reward is -5.00 and breaks a check.
    bad = spark.createDataFrame([("r", "R", day, 1, D("100"), D("80"), D("1"), D("25"), D("-5"))], schema)
    refresh(wh, "dm_settlement_report", good, settlement_rules)
    with pytest.raises(RefreshFailed):
        refresh(wh, "dm_settlement_report", bad, settlement_rules)
    assert [r["restaurant_reward_sum"] for r in wh.read("dm_settlement_report").collect()] == [D("75.00")]
    kept = refresh(wh, "dm_settlement_report", bad, settlement_rules, mode="quarantine")
    assert kept.count() == 0
    assert wh.read("dm_settlement_report_quarantine").first()["rule"] == "range"


def test_monthly_increments_equal_one_full_staging(spark, small):
    from ledgerflow.streaming import jobs as stream_jobs

    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(stream_jobs.incremental_load(spark, small), cols) == \
        _rows(jobs.stg_orders_load(spark, small), cols)


def test_handler_applies_to_every_batch(spark, small):
    from ledgerflow.streaming import jobs as stream_jobs

    out = stream_jobs.custom_transform(spark, small)
    assert out.columns == ["object_id", "update_ts", "final_status", "n_items"]
    assert out.count() == jobs.stg_orders_load(spark, small).count()


def test_day_by_day_merges_equal_one_catch_up_merge(spark, small, root):
    from pyspark.sql import functions as F

    from ledgerflow.plans.pipeline import WarehouseLoads
    from ledgerflow.sources.tables import SourceFolder
    from ledgerflow.storage import Warehouse

    pages = SourceFolder(spark, small).delivery_pages
    dates = sorted(r[0] for r in pages.select("run_date").distinct().collect())
    cut = dates[len(dates) // 2]
    stepwise = WarehouseLoads(spark, Warehouse(spark, root + "-steps"), small)
    stepwise.stage_api("stg_deliveries", pages.where(F.col("run_date") < F.lit(cut)))
    stepwise.stage_api("stg_deliveries", pages.where(F.col("run_date") >= F.lit(cut)))
    once = WarehouseLoads(spark, Warehouse(spark, root + "-once"), small)
    once.stage_api("stg_deliveries", pages)
    cols = ["object_id", "object_value", "update_ts", "first_run_date"]
    assert _rows(stepwise.read("stg_deliveries"), cols) == _rows(once.read("stg_deliveries"), cols)


def test_a_failing_gate_writes_nothing_and_keeps_the_cursor(spark, small, root):
    from ledgerflow.operators.quality import BatchRejected
    from ledgerflow.plans.pipeline import WarehouseLoads
    from ledgerflow.storage import Warehouse

    loads = WarehouseLoads(spark, Warehouse(spark, root), small)
    for kind in ("restaurants", "users", "orders"):
        loads.stage_documents(kind)
    for task in ("dm_users", "dm_restaurants", "dm_timestamps"):
        getattr(loads, task)()
    with pytest.raises(BatchRejected):
        loads.dm_orders(gate=lambda: {"reference": 1})
    assert loads.read("dm_orders").count() == 0
    assert loads.wh.cursor("dds:dm_orders") is None
