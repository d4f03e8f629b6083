"""Reports over several sources, on a few built rows (all made up for this test)."""

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

import pytest

from ledgerflow.plans import accounts
from ledgerflow.schemas import SOURCES

T0 = dt.datetime(2023, 3, 1, 12)


def _sale(order, user, *costs):
    return json.dumps({"order_id": order, "user_id": user, "product_payments": [
        {"product_id": "p", "product_cost": c, "bonus_payment": 1, "bonus_grant": "0.125"}
        for c in costs]})


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="built-accounts-")
    orders = [("fine", "CLOSED", 30), ("twice", "CLOSED", 10), ("less", "CLOSED", "10.005"),
              ("unsold", "CLOSED", 5), ("unsent", "CLOSED", 7), ("open", "OPEN", 7),
              ("dropped", "CANCELLED", 7)]
    events = [_sale("fine", 1, 10, "20"), _sale("twice", 1, 10), _sale("twice", 1, 10),
              _sale("less", 2, 10), _sale("unsent", 2, 7), _sale("dropped", "3", 7),
              _sale("unknown", 4), json.dumps({"order_id": "fine2", "user_id": 4})]
    typed = [(i, T0, "bonus_transaction", e) for i, e in enumerate(events)]
    typed += [(20, T0, "user_rank", '{"user_id": 1, "rank_id": 0}'),
              (21, T0, "user_rank", '{"user_id": 1, "rank_id": 1}'),
              (22, T0 - dt.timedelta(1), "user_rank", '{"user_id": 1, "rank_id": 0}'),
              (23, T0, "user_balance", '{"user_id": 9, "balance": "12.345"}')]
    sent = [{"delivery_id": o, "order_id": o, "sum": 3} for o in ("fine", "twice", "less", "unsold")]
    tables = {
        "order_docs": [(o, T0, json.dumps({"_id": o, "final_status": s, "cost": c}))
                       for o, s, c in orders],
        "outbox_events": typed,
        "delivery_pages": [("f", T0.date(), T0, 0, json.dumps(sent)), ("f", T0.date(), T0, 50, "[]")],
        "loyalty_users": [(1, "u1"), (5, "nobody")],
        "loyalty_ranks": [(0, "Base", D(0), D(0)), (1, "Gold ", D(1), None)],
        "user_docs": [("u1", T0, json.dumps({"_id": "u1", "name": " Ann"}))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_each_mismatch_between_sources_is_named(spark, folder):
    got = {r["order_key"]: r for r in accounts.order_reconciliation(spark, folder).collect()}
    assert {k: r["issue"] for k, r in got.items()} == {
        "fine": "ok", "twice": "repeated_sales", "less": "amount", "unsold": "no_sales",
        "unsent": "no_delivery", "open": "ok", "dropped": "not_closed", "unknown": "no_document",
        "fine2": "no_document"}
    assert got["fine"]["sales_sum"] == 30 and got["less"]["order_cost"] == D("10.01")
    assert got["twice"]["sales_events"] == 2 and got["unknown"]["sales_sum"] == 0
    assert got["unknown"]["order_cost"] is None and got["fine"]["delivered_sum"] == 3


def test_accounts_take_the_latest_rank_and_sum_their_bonuses(spark, folder):
    got = {r["account_id"]: tuple(r)[1:] for r in accounts.loyalty_accounts(spark, folder).collect()}
    assert got == {
        1: ("u1", " Ann", 1, "Gold ", None, D("4.00"), D("0.52")),
        2: (None, None, None, None, None, D("2.00"), D("0.26")),
        4: (None, None, None, None, None, D("0.00"), D("0.00")),
        5: ("nobody", None, None, None, None, D("0.00"), D("0.00")),
        9: (None, None, None, None, D("12.35"), D("0.00"), D("0.00"))}
