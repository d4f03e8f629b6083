"""Each kind of bad row in a small built warehouse is reported under its own rule.

All rows below are made up for this test.
"""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest

from ledgerflow.plans import views
from ledgerflow.schemas import SOURCES

T0 = dt.datetime(2023, 3, 1, 12, 0, 0)


def _order(oid, user, date, update=None, status="CLOSED", items=("p1",)):
    return {"_id": oid, "date": date, "update_ts": update or date, "final_status": status,
            "restaurant": {"id": "r1"}, "user": {"id": user}, "cost": 100, "bonus_payment": 0,
            "order_items": [{"id": p, "name": p.upper(), "price": 10.005, "quantity": 2}
                            for p in items]}


def _sale(order_id, products):
    return {"user_id": 1, "order_id": order_id, "product_payments": [
        {"product_id": p, "quantity": "2", "price": 10.005, "product_cost": 20.01,
         "bonus_payment": 0, "bonus_grant": 0.125} for p in products]}


def _pages(fetch, run_date, records):
    t = dt.datetime.combine(run_date, dt.time(0, 5))
    return [(fetch, run_date, t, 0, json.dumps(records)),
            (fetch, run_date, t + dt.timedelta(seconds=1), 50, "[]")]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="built-sources-")
    tables = {
        "loyalty_ranks": [(0, "Base", D("0"), D("0")), (1, "Minus", D("-1"), D("0")),
                          (2, "Blank", D("0.5"), None)],
        "loyalty_users": [(1, "u1")],
        "outbox_events": [
            (1, T0, "bonus_transaction", json.dumps(_sale("o1", ["p1", "p9"]))),
            (2, T0, "bonus_transaction", '{"order_id": "o1", "product_pay'),
            (3, T0, "bonus_transaction", json.dumps(_sale("o_missing", ["p1"]))),
            (4, T0, "bonus_transaction", json.dumps({"order_id": "o1"})),
            (5, T0, "user_rank", json.dumps({"user_id": 1, "rank_id": 2}))],
        "restaurant_docs": [("r1", T0, json.dumps({"_id": "r1", "name": "R1", "update_ts": "2023-03-01 12:00:00",
                                                   "menu": [{"_id": "p1", "name": "P1", "price": 10}]}))],
        "user_docs": [("u1", T0, json.dumps({"_id": "u1", "name": "Ann", "login": "ann"})),
                      ("u2", T0, json.dumps({"_id": "u2", "name": "Bob", "login": None}))],
        "order_docs": [
            ("o1", T0, json.dumps(_order("o1", "u1", "2023-03-01 12:00:00"))),
            ("o2", dt.datetime(2022, 1, 1, 0, 10, 0, 500000),
             json.dumps(_order("o2", "u1", "2021-12-31T23:59:00.000", "2021-12-31 23:59:00"))),
            ("o3", T0, json.dumps(_order("o3", "u2", "2023-03-01 12:00:00")))],
        "courier_pages": _pages("cf", dt.date(2023, 3, 1), [{"_id": "c1", "name": "Cora"}]),
        "delivery_pages": _pages("df", dt.date(2023, 3, 2), [
            {"delivery_id": "d1", "order_id": "o1", "courier_id": "c1", "rate": 6,
             "delivery_ts": "2023-03-01 13:00:00.000000", "sum": "100.005", "tip_sum": 1},
            {"_id": "", "delivery_id": "d2", "order_id": "o1", "courier_id": "c_missing",
             "rate": 5, "delivery_ts": "2023-03-01 13:00:00.000000", "sum": 100, "tip_sum": 0}]),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def test_measures_and_settlement_of_the_built_rows(spark, folder):
    m = {(r["event_id"], r["item_pos"]): r for r in views.cast_measures(spark, folder).collect()}
    assert m[(1, 0)]["quantity"] == 2 and m[(1, 0)]["price"] == D("10.01")
    assert m[(1, 0)]["bonus_grant"] == D("0.13")
    report = views.settlement_report(spark, folder).collect()
    assert [(r["restaurant_id"], r["orders_count"], r["orders_total_sum"]) for r in report] == \
        [("r1", 1, D("20.01"))]
