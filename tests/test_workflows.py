"""Workflows that overlap, days that are caught up, and answers of a live API."""

import json
from datetime import date, datetime
from urllib.parse import parse_qs, urlparse

from pyspark.sql import functions as F

from ledgerflow.plans import courier_days, jobs, live_api, source_views, workflows
from ledgerflow.plans import staging as stg
from ledgerflow.plans.pipeline import WarehouseLoads
from ledgerflow.schemas import SOURCES
from ledgerflow.storage import Warehouse


def content(loads, table):
    """A table's rows without numbers that depend on the order of loads."""
    df = loads.read(table)
    own = [c for c in df.columns if c not in ("id", "load_batch")]
    return sorted(map(str, df.select(*own).collect()))


def test_overlapping_workflows_leave_what_one_load_leaves(spark, data_dir, root):
    folder = f"{data_dir}/sf0.001"
    workflows.run_side_by_side(spark, f"{root}/many", folder)
    many = WarehouseLoads(spark, Warehouse(spark, f"{root}/many"), folder)
    one = WarehouseLoads(spark, Warehouse(spark, f"{root}/one"), folder)
    one.full_load()
    for table in workflows.STAGING_TABLES + workflows.DDS_TABLES + workflows.MART_TABLES:
        assert content(many, table) == content(one, table), table
    for target in ("dm_orders", "fct_product_sales", "fct_deliveries"):
        assert sorted(many.rejects(target).collect()) == sorted(one.rejects(target).collect())
    assert workflows.run_side_by_side(spark, f"{root}/many", folder) == 1     # nothing left to do


def delivery(key, rate):
    return {"delivery_id": key, "rate": rate}        # made up for the test


def pages(spark, *series):
    rows = [(fetch, date(2022, 1, day), datetime(2022, 1, day, hour), k * 50, json.dumps(page))
            for fetch, day, hour, answers in series for k, page in enumerate([*answers, []])]
    return spark.createDataFrame(rows, SOURCES["delivery_pages"])


def test_each_day_of_the_history_equals_merging_up_to_it(spark):
    table = pages(spark, ("s1", 2, 6, [[delivery("a", 5), delivery("b", 4)], [delivery("a", 3)]]),
                  ("s2", 3, 6, []), ("s4", 4, 6, [[delivery("b", 1)]]),
                  ("s3", 4, 6, [[delivery("b", 2), delivery("c", 2), {"_id": ""}]]),
                  ("s5", 5, 5, [[delivery("a", 3), delivery("c", 5)]]))
    records = stg.api_records(table)
    history = courier_days.staging_history(records)
    for day in range(2, 6):
        merged, _ = stg.stage_api_records(table.where(F.dayofmonth("run_date") <= day), "t")
        state = courier_days.as_of(history, date(2022, 1, day))
        assert sorted(state.collect()) == sorted(merged.select(*state.columns).collect())
    caught_up, _ = stg.stage_api_records(table, "t")
    report = courier_days.day_report("t", table, records, history, caught_up).orderBy("run_date")
    assert [tuple(r)[2:] for r in report.collect()] == [
        (3, 2, 0, 2, 1), (0, 0, 0, 2, 1), (4, 1, 1, 3, 2), (2, 0, 1, 3, 3)]


def test_a_failed_fetch_stages_nothing_and_no_run_is_fetched_twice(spark, root):
    answers = {"ok": ['[{"_id": "a", "name": "A"}]', '[{"_id": "b", "name": "B"}]', "[]"],
               "bad": ['[{"_id": "c", "name": "C"}]', '{"error": "busy"}'],
               "cut": ['[{"_id": "d", "name": "D"}]', '[{"_id": '],
               "late": ['[{"_id": "b", "name": "newer"}]', "[]"]}

    def ask(run, offset, limit):
        return answers[run["fetch_id"]][offset // limit]     # past the end: an error, too

    def runs(*ids):
        return spark.createDataFrame([(i, date(2022, 2, 1), datetime(2022, 2, 1, 9)) for i in ids],
                                     "fetch_id string, run_date date, started timestamp_ntz")

    loads = WarehouseLoads(spark, Warehouse(spark, root), "unused")
    live_api.stage_live(loads, "stg_couriers", runs("ok", "bad", "cut"), ask)
    assert sorted(r["object_id"] for r in loads.read("stg_couriers").collect()) == ["a", "b"]
    log = loads.wh.read("fetched_stg_couriers")
    assert {r["fetch_id"]: r["n"] for r in log.groupBy("fetch_id").agg(F.count("*").alias("n"))
            .collect()} == {"ok": 3, "bad": 2, "cut": 2}
    assert log.where("error is not null").count() == 2
    # Both runs start at the same moment; the one with the greater id is the later one.
    live_api.stage_live(loads, "stg_couriers", runs("late", "ok"), ask)
    staged = {r["object_id"]: json.loads(r["object_value"])["name"]
              for r in loads.read("stg_couriers").collect()}
    assert staged == {"a": "A", "b": "B"}
    assert loads.wh.read("fetched_stg_couriers").count() == 9


def test_requests_carry_the_parameters_of_their_endpoint(spark, monkeypatch):
    asked = []

    class Answer:
        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b"[]"

    monkeypatch.setattr(live_api, "urlopen", lambda request, timeout: asked.append(request) or Answer())
    runs = spark.createDataFrame([("f", date(2022, 1, 9), datetime(2022, 1, 9))],
                                 "fetch_id string, run_date date, started timestamp_ntz")
    ask = live_api.http_api("https://api.example.org/deliveries", {"X-Nickname": "test"})
    run = live_api.with_parameters(runs, "stg_deliveries").first().asDict()
    assert len(list(live_api.fetch_pages(run, ask))) == 1
    query = parse_qs(urlparse(asked[0].full_url).query)
    assert query == {"from": ["2022-01-02 00:00:00"], "offset": ["0"], "limit": ["50"]}
    assert asked[0].get_header("X-nickname") == "test"


def test_batches_hold_all_rows_of_a_store_time(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = source_views.scan_ts_cursor_ties(spark, folder).orderBy("batch_no").collect()
    times = sorted(r["update_ts"] for r in spark.read.parquet(f"{folder}/order_import_docs.parquet")
                   .collect() if r["update_ts"] > datetime(2022, 1, 1))
    cursor, want = datetime(2022, 1, 1), []
    while left := [t for t in times if t > cursor]:
        edge = left[min(len(left), 10_000) - 1]
        n = sum(t <= edge for t in left)
        want.append((cursor, edge, n, max(0, n - 10_000)))
        cursor = edge
    assert [(r["cursor_from"], r["cursor_to"], r["rows_read"], r["rows_past_limit"])
            for r in got] == want


def test_only_rows_whose_parent_arrived_are_read_again(spark, data_dir, root):
    loads = WarehouseLoads(spark, Warehouse(spark, root), f"{data_dir}/sf0.001")
    for kind in ("users", "orders"):
        loads.stage_documents(kind)
    restaurants = loads.src.restaurant_docs
    order = json.loads(loads.read("stg_orders").orderBy("object_id").first()["object_value"])
    needed = F.col("object_id") == order["restaurant"]["id"]
    # Restaurants that some order waits for arrive after one that no order names.
    other = spark.createDataFrame([("r0", datetime(2022, 1, 2), '{"_id": "r0", "name": "Made up"}')],
                                  restaurants.schema)
    loads.stage_documents("restaurants", source=other)
    loads.run_dds()
    waiting = loads.rejects("dm_orders")
    assert waiting.where("missing is null and reason = 'restaurant'").count() < waiting.count()

    loads.stage_documents("restaurants", source=other.withColumn(
        "update_ts", F.lit(datetime(2022, 1, 3)).cast("timestamp_ntz")).withColumn(
        "object_id", F.lit("r1")).withColumn("doc", F.lit('{"_id": "r1", "name": "Made up"}')))
    loads.dm_restaurants()
    read, tables = loads.wh.read_parts, []
    loads.wh.read_parts = lambda name, *rest: tables.append(name) or read(name, *rest)
    assert not loads.dm_orders().changed and not tables
    loads.stage_documents("restaurants", source=restaurants.where(needed))
    loads.dm_restaurants()
    assert loads.dm_orders().changed and "stg_orders" in tables
    loaded = {r["order_key"] for r in loads.read("dm_orders").collect()}
    assert order["_id"] in loaded
    assert {r["restaurant_id"] for r in loads.read("dm_orders").collect()} == {order["restaurant"]["id"]}
