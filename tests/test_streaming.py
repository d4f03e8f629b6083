import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans.pipeline import STORED, WarehouseLoads
from ledgerflow.plans.rejects import empty_rejects
from ledgerflow.plans.staging import stage_documents, stage_events
from ledgerflow.schemas import SOURCES
from ledgerflow.storage import Warehouse
from ledgerflow.streaming import jobs, streams
from ledgerflow.streaming.incremental import IncrementalLoader


def _split(src_file, folder, table, parts):
    """Write one source table as several files, so a stream sees several micro-batches."""
    data = pq.read_table(src_file).sort_by("update_ts" if table != "outbox_events" else "id")
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"{table}_{i}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def outbox_folder(data_dir):
    folder = tempfile.mkdtemp(prefix="outbox-stream-")
    _split(os.path.join(data_dir, "sf0.001", "outbox_events.parquet"), folder, "outbox_events", 3)
    return folder


def test_outbox_stream_restarted_after_one_batch_equals_batch_staging(spark, root, outbox_folder):
    streams.stage_outbox_stream(spark, outbox_folder, root, files_per_batch=1, stop_after=1)
    partial = streams.Warehouse(spark, root).read("stg_events", STORED["stg_events"]).count()
    wh = streams.stage_outbox_stream(spark, outbox_folder, root, files_per_batch=1)
    got = wh.read("stg_events", STORED["stg_events"])
    source = spark.read.parquet(outbox_folder)
    expected, _ = stage_events(source)
    cols = ["id", "event_ts", "event_type", "event_value"]
    assert 0 < partial < got.count()
    assert _rows(got, cols) == _rows(expected, cols)


def test_order_versions_in_any_order_keep_the_newest(spark, root, data_dir):
    folder = tempfile.mkdtemp(prefix="orders-stream-")
    src = os.path.join(data_dir, "sf0.001", "order_docs.parquet")
    data = pq.read_table(src).sort_by([("update_ts", "descending")])  # newest first
    step = -(-data.num_rows // 3)
    for i in range(3):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"order_docs_{i}.parquet"))
    wh = streams.stage_order_docs_stream(spark, folder, root, files_per_batch=1)
    got = wh.read("stg_orders", STORED["stg_orders"])
    expected, _ = stage_documents(spark.read.parquet(src), "orders", "stg_orders")
    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(got, cols) == _rows(expected, cols)


def _versions(spark, n=90):
    # Order documents made up for the test: three versions of each, three sharing a store time.
    start = dt.datetime(2023, 1, 1)
    return spark.createDataFrame(
        [(f"o{i % (n // 3)}", start + dt.timedelta(hours=i // 3), json.dumps({"version": i}))
         for i in range(n)], SOURCES["order_docs"])


def test_many_batches_write_the_target_once(spark, root):
    docs, wh, seen = _versions(spark), Warehouse(spark, root), []

    def handler(batch):
        seen.append(batch.count())
        return batch

    loader = IncrementalLoader(wh, "orders", "latest", "object_id", "update_ts",
                               "2022-01-01 00:00:00", 10, handler)
    assert loader.run(docs) == 8 and sorted(seen) == [6] + [12] * 7
    loader.merge()
    version = wh.version
    assert version == 8 + 1 and loader.run(docs) == 0
    loader.merge()
    assert wh.version == version
    got = {r["object_id"]: json.loads(r["doc"])["version"] for r in wh.read("latest").collect()}
    assert got == {f"o{i}": 60 + i for i in range(30)}


def test_staged_document_batches_equal_one_load(spark, root, tmp_path):
    _versions(spark).write.parquet(f"{tmp_path}/order_docs.parquet")
    loads, whole = (WarehouseLoads(spark, Warehouse(spark, f"{root}/{n}"), str(tmp_path))
                    for n in ("batches", "whole"))
    assert loads.stage_document_batches("orders", 10) == 8
    version = loads.wh.version
    assert version == 8 + 1 and loads.stage_document_batches("orders", 10) == 0
    assert loads.wh.version == version
    whole.stage_documents("orders")
    cols = ["object_id", "object_value", "update_ts"]
    assert _rows(loads.read("stg_orders"), cols) == _rows(whole.read("stg_orders"), cols)
    assert loads.wh.cursor("orders_to_stg") == whole.wh.cursor("orders_to_stg")


def test_a_callers_handler_shapes_the_newest_version_of_every_order(spark, tmp_path):
    # Order documents made up for the test.
    rows = [("a", dt.datetime(2023, 1, day), json.dumps(
        {"final_status": status, "order_items": [{}] * day})) for day, status in
        ((1, "OPEN"), (2, "CLOSED"))]
    spark.createDataFrame(rows, SOURCES["order_docs"]).write.parquet(f"{tmp_path}/order_docs.parquet")
    got = jobs.custom_transform(spark, str(tmp_path)).collect()
    assert [(r["object_id"], r["final_status"], r["n_items"]) for r in got] == [("a", "CLOSED", 2)]


def test_sales_events_in_many_files_come_in_few_batches_in_id_order(spark, root, monkeypatch):
    # Events made up for the test, in twenty blocks of ids.
    rows = [(i * 500_000, dt.datetime(2023, 1, 1), "bonus_transaction", "{}") for i in range(40)]
    loads, seen = WarehouseLoads(spark, Warehouse(spark, root), ""), []
    loads.merge_staged_rows("stg_events", spark.createDataFrame(rows, SOURCES["outbox_events"]),
                            empty_rejects(spark), {})
    for task in ("dm_products", "dm_orders"):
        monkeypatch.setattr(loads, task, lambda rows: None)
    monkeypatch.setattr(loads, "fct_product_sales",
                        lambda rows: seen.append(sorted(r["id"] for r in rows.collect())))
    streams.sales_facts_stream(loads, f"{root}/_checkpoints/sales")
    batches = [ids for ids in seen if ids]
    assert 1 < len(batches) <= 8
    assert [i for ids in batches for i in ids] == [r[0] for r in rows]
