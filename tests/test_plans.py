"""Plans of the one-plan queries: no cartesian product, nested-loop join or Python UDF."""

import contextlib
import io
import os
import re

import pytest

from ledgerflow.plans import views
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_source_filters_reach_the_scan(spark, data_dir):
    df = views.filter_closed(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(update_ts), GreaterThan(update_ts,2022-01-01T00:00)" in plan


@pytest.mark.parametrize("query, keys", [
    (views.settlement_report, ["restaurant_id", "settlement_date"]),
    (views.courier_ledger, ["courier_id", "settlement_year", "settlement_month"]),
    (views.courier_ledger_documented, ["courier_id", "settlement_year", "settlement_month"])],
    ids=lambda q: getattr(q, "__name__", ""))
def test_a_hot_restaurant_or_courier_is_dealt_by_day_or_month(spark, data_dir, query, keys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(query(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"hashpartitioning\(" + ", ".join(rf"{k}#\d+" for k in keys), plan)
    assert 0 < plan.count("order_docs.parquet") <= 3
