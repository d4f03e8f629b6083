"""Data that arrives late, in folders or from several processes is neither lost nor cut."""

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import parse_strict
from ledgerflow.plans.pipeline import WarehouseLoads
from ledgerflow.schemas import SOURCES
from ledgerflow.storage import ConcurrentCommit, Warehouse
from ledgerflow.streaming.streams import source_stream


def test_text_after_a_json_value_is_rejected(spark):
    texts = {'{"a":1} {"b":2}': None, "[1][2]": None, "1,2": None, '{"a":1}] [': None, "": None,
             "[1,2]": "[1,2]", ' {"a":[]} ': '{"a":[]}', '"x"': '"x"', "3": "3"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", F.to_json(parse_strict("text")).alias("json")).collect()
    assert {r["text"]: r["json"] for r in got} == texts


def test_a_table_stored_as_a_folder_streams_every_row(spark, data_dir, root):
    events = spark.read.parquet(f"{data_dir}/sf0.001/outbox_events.parquet")
    events.repartition(3).write.parquet(f"{root}/in/outbox_events.parquet")
    query = (source_stream(spark, f"{root}/in", "outbox_events").writeStream.format("parquet")
             .option("checkpointLocation", f"{root}/stream").trigger(availableNow=True)
             .start(f"{root}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == events.count()


def test_late_and_tied_series_are_staged(spark, root):
    def pages(fetch_id, courier, hour):
        return spark.createDataFrame(
            [(fetch_id, date(2022, 2, 1), datetime(2022, 2, 1, hour), 0,
              f'[{{"_id": "{courier}", "name": "N"}}]')], SOURCES["courier_pages"])

    loads = WarehouseLoads(spark, Warehouse(spark, root), "unused")
    for fetch_id, courier, hour in (("s1", "a", 9), ("s2", "b", 9), ("s0", "c", 3), ("s0", "c", 3)):
        loads.stage_api("stg_couriers", pages(fetch_id, courier, hour))
    staged = loads.read("stg_couriers").collect()
    assert sorted(r["object_id"] for r in staged) == ["a", "b", "c"]


def test_a_series_read_in_two_parts_is_staged_whole(spark, root):
    def page(offset, *couriers):
        # Made up for the test; the last record has no key and is set aside.
        body = json.dumps([{"_id": c, "name": "N"} for c in couriers])
        return ("s", date(2022, 2, 1), datetime(2022, 2, 1, 9, offset), offset, body)

    pages = [page(0, "a", ""), page(50, "b"), page(51), page(52, "never read")]
    loads = WarehouseLoads(spark, Warehouse(spark, root), "unused")
    for known in (1, 2, 3, 3):
        table = spark.createDataFrame(pages[:known], SOURCES["courier_pages"])
        assert loads.stage_api("stg_couriers", table).changed or known == 3
    assert sorted(r["object_id"] for r in loads.read("stg_couriers").collect()) == ["a", "b"]
    assert loads.rejects("stg_couriers").count() == 1
    assert not loads.stage_api("stg_couriers", table).changed


def test_a_load_writes_one_file_for_a_small_month(spark, root):
    """However many tasks merge a batch, its small months are not cut into a file for each task."""
    docs = [(f"o{n}", datetime(2022, 5, 1),
             json.dumps({"_id": f"o{n}", "date": f"2022-0{n % 3 + 1}-05 10:00:00"}))
            for n in range(60)]
    source = spark.createDataFrame(docs, SOURCES["order_docs"]).repartition(4)
    loads = WarehouseLoads(spark, Warehouse(spark, root), "unused")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")         # as with more rows, several tasks hold the batch
    try:
        loads.stage_documents("orders", source=source)
    finally:
        spark.conf.unset(setting)
    staged = loads.read("stg_orders")
    assert staged.count() == 60 and len(staged.inputFiles()) == 3


def test_one_of_many_claims_at_the_same_moment_wins(spark, root):
    """Writers that all want the next version: each version goes to one, and no commit is lost."""
    writers = [Warehouse(spark, root) for _ in range(8)]
    start = threading.Barrier(len(writers))

    def commit(i):
        start.wait()
        for turn in range(12):
            writers[i].commit(appended={"shared": [f"{i}-{turn}"]}, cursors={f"w{i}": turn})

    with ThreadPoolExecutor(len(writers)) as pool:
        list(pool.map(commit, range(len(writers))))
    seen = Warehouse(spark, root)
    assert seen.version == 96
    assert sorted(seen.folders("shared")) == sorted(f"{i}-{t}" for i in range(8) for t in range(12))
    assert seen.cursors() == {f"w{i}": 11 for i in range(8)}


def test_a_task_run_twice_at_once_is_committed_once(spark, root):
    one, two = Warehouse(spark, root), Warehouse(spark, root)
    one.append("facts", spark.range(3), {"task": 3})
    with pytest.raises(ConcurrentCommit):
        two.append("facts", spark.range(3), {"task": 3})
    assert Warehouse(spark, root).read("facts").count() == 3


def test_two_processes_keep_each_others_commits(spark, root):
    one, two = Warehouse(spark, root), Warehouse(spark, root)
    one.replace("first", spark.range(3), {"a": 1})
    two.replace("second", spark.range(4), {"b": 2})
    seen = Warehouse(spark, root)
    assert seen.read("first").count() == 3 and seen.read("second").count() == 4
    assert seen.cursors() == {"a": 1, "b": 2}
    with pytest.raises(ConcurrentCommit):
        one.replace("second", spark.range(1))
