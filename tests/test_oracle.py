"""Compare queries with independent SQL run by DuckDB over the same source tables."""

import os
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerflow.plans import views

duckdb = pytest.importorskip("duckdb")

SOURCES = ["loyalty_ranks", "loyalty_users", "outbox_events", "restaurant_docs", "user_docs",
           "order_docs", "courier_pages", "delivery_pages"]
SQL_DIR = Path(views.__file__).parent


def _duck(folder, sql):
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return Decimal(str(v))
    return v


def _report_key(row):
    return row[0], row[2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_settlement_report_matches_reference_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    cols, expected = _duck(folder, (SQL_DIR / "settlement_report.sql").read_text())
    got = views.settlement_report(spark, folder).select(*cols).collect()
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_report_key)
    act = sorted((tuple(r) for r in got), key=_report_key)
    assert len(act) == len(exp)
    assert act == exp


def _ledger_key(row):
    return row[0], row[2], row[3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_courier_ledger_matches_reference_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    cols, expected = _duck(folder, (SQL_DIR / "courier_ledger.sql").read_text())
    got = views.courier_ledger(spark, folder).select(*cols).collect()
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_ledger_key)
    act = sorted((tuple(r) for r in got), key=_ledger_key)
    assert len(act) == len(exp)
    mismatches = [(a, e) for a, e in zip(act, exp) if a != e]
    assert not mismatches, mismatches[:3]
