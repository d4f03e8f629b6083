"""Runnable streaming and incremental jobs: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import array_field, text_field
from ledgerflow.plans import staging as stg
from ledgerflow.plans.jobs import _columns, open_loads
from ledgerflow.plans.pipeline import STORED
from ledgerflow.session import new_run_root
from ledgerflow.sources.tables import SourceFolder
from ledgerflow.storage import Warehouse
from ledgerflow.streaming import streams
from ledgerflow.streaming.incremental import IncrementalLoader


def outbox_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loyalty outbox staged as a stream with a checkpoint."""
    root = new_run_root(spark, "outbox_stream")
    wh = streams.stage_outbox_stream(spark, source_dir, root)
    return _columns(wh.read("stg_events", STORED["stg_events"]), "stg_events")


def order_docs_stream_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents staged as a stream of versions, the newest per order winning."""
    root = new_run_root(spark, "order_docs_stream")
    wh = streams.stage_order_docs_stream(spark, source_dir, root)
    return _columns(wh.read("stg_orders", STORED["stg_orders"]), "stg_orders")


def sales_facts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts from a stream of staged events, retrying items that came too early."""
    loads = open_loads(spark, source_dir, "sales_stream")
    for kind in ("restaurants", "users", "orders"):
        loads.stage_documents(kind)
    loads.stage_by_id("stg_events")
    for task in ("dm_users", "dm_restaurants", "dm_timestamps"):
        getattr(loads, task)()
    facts = streams.sales_facts_stream(loads, f"{loads.wh.root}/_checkpoints/sales")
    return _columns(facts, "fct_product_sales")


def monthly_slices(source: DataFrame, time_col: str) -> list[str]:
    """First instants of every month that holds rows, in order (one row per month)."""
    months = (source.select(F.date_trunc("month", F.col(time_col)).alias("m")).distinct()
              .orderBy("m").collect())
    return [str(r["m"])[:19] for r in months if r["m"] is not None]


def _next_month(start: str) -> str:
    d = dt.datetime.fromisoformat(start)
    return (d.replace(year=d.year + 1, month=1) if d.month == 12
            else d.replace(month=d.month + 1)).isoformat(sep=" ")


def _order_loader(wh: Warehouse, handler=None, target="stg_orders") -> IncrementalLoader:
    return IncrementalLoader(wh, "orders_to_stg", target, "object_id", "update_ts",
                             stg.DOCUMENT_START, 10_000, handler)


def _stage_orders(df: DataFrame) -> DataFrame:
    staged, _ = stg.stage_documents(df, "orders", "stg_orders",
                                    after=F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    return staged


def incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents arriving month by month, loaded past a time cursor in bounded batches."""
    docs = SourceFolder(spark, source_dir).order_docs
    wh = Warehouse(spark, new_run_root(spark, "incremental_load"))
    loader = _order_loader(wh, _stage_orders)
    arrived = docs
    for start in monthly_slices(docs, "update_ts"):
        arrived = docs.where(F.col("update_ts") < F.lit(_next_month(start)).cast("timestamp_ntz"))
        loader.run(arrived)
    loader.run(arrived)  # a run with no new rows changes nothing
    loader.merge()
    return wh.read("stg_orders").select("object_id", "object_value", "update_ts")


def order_status_summary(df: DataFrame) -> DataFrame:
    """Example handler: each staged order's status and number of items."""
    v = F.parse_json("object_value")
    return df.select("object_id", "update_ts",
                     text_field(v, "$.final_status").alias("final_status"),
                     F.size(array_field(v, "$.order_items")).alias("n_items"))


def custom_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental loader with a caller's handler applied to every batch."""
    docs = SourceFolder(spark, source_dir).order_docs
    wh = Warehouse(spark, new_run_root(spark, "custom_transform"))
    loader = _order_loader(wh, lambda df: order_status_summary(_stage_orders(df)),
                           target="order_status")
    loader.run(docs)
    loader.merge()
    return wh.read("order_status")
