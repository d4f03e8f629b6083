"""Jobs over the raw sources: relational reads, documents, API pages and cursor scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import parse_time
from ledgerflow.functions.jsonf import array_field, money, parse_strict, text_field, whole_number
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.operators.ranking import global_position
from ledgerflow.plans import dimensional as dim
from ledgerflow.plans import staging as stg
from ledgerflow.plans.layers import Layers
from ledgerflow.schemas import TS
from ledgerflow.sources.relational import past_threshold, tagged_union
from ledgerflow.sources.tables import SourceFolder


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def source_relational(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three loyalty tables past threshold -1, typed, tagged with their table name."""
    src = SourceFolder(spark, source_dir)
    union = tagged_union({"outbox_events": past_threshold(src.outbox_events, -1),
                          "loyalty_users": past_threshold(src.loyalty_users, -1),
                          "loyalty_ranks": past_threshold(src.loyalty_ranks, -1)})
    return union.select(
        "source", F.col("id").cast("bigint"), F.col("event_ts").cast(TS), "event_type",
        "event_value", "order_user_id", "name",
        F.col("bonus_percent").cast("decimal(19,5)"),
        F.col("min_payment_threshold").cast("decimal(19,5)"))


ORDER_ITEM = "struct<id:string,name:string,price:decimal(14,2),quantity:int>"


def source_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order document as a nested record with the fields the warehouse uses."""
    docs = SourceFolder(spark, source_dir).order_docs
    v = F.col("_v")
    items = F.transform(array_field(v, "$.order_items"), lambda it: F.struct(
        text_field(it, "$.id").alias("id"), text_field(it, "$.name").alias("name"),
        money(it, "$.price").alias("price"), whole_number(it, "$.quantity").alias("quantity")))
    return docs.select("object_id", "update_ts", parse_strict("doc").alias("_v")).select(
        "object_id", F.col("update_ts").alias("store_ts"),
        text_field(v, "$._id").alias("doc_id"),
        parse_time(text_field(v, "$.date")).alias("date"),
        parse_time(text_field(v, "$.update_ts")).alias("doc_update_ts"),
        text_field(v, "$.final_status").alias("final_status"),
        text_field(v, "$.restaurant.id").alias("restaurant_id"),
        text_field(v, "$.user.id").alias("user_id"),
        items.cast(f"array<{ORDER_ITEM}>").alias("order_items"))


def source_paged_api(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of both endpoints' pages, read until each series' first empty page."""
    src = SourceFolder(spark, source_dir)
    out = None
    for endpoint, pages in (("deliveries", src.delivery_pages), ("couriers", src.courier_pages)):
        recs = stg.api_records(pages).select(
            F.lit(endpoint).alias("endpoint"), "fetch_id", "page_offset",
            F.col("pos").cast("int").alias("pos"), F.col("object_value").alias("record"))
        out = recs if out is None else out.unionByName(recs)
    return out


def _id_batches(spark, events: DataFrame, size: int) -> DataFrame:
    ranked = global_position(events.select("id"), "id", _buckets(spark))
    return ranked.select("id", F.floor((F.col("position") - 1) / size).cast("bigint")
                         .alias("batch_no"))


def scan_id_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbox batches by id cursor from -1, 100 ids per batch."""
    events = past_threshold(SourceFolder(spark, source_dir).outbox_events, -1)
    return _id_batches(spark, events, 100)


def scan_event_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales-event batches by id cursor, the type filter before the limit of 1,000."""
    events = past_threshold(SourceFolder(spark, source_dir).outbox_events, -1)
    return _id_batches(spark, events.where(F.col("event_type") == dim.BONUS_TRANSACTION), 1000)


LOOKBACK_RUN_DATE = dt.date(2024, 3, 15)
LOOKBACK_DAYS = 7


def lookback(deliveries: DataFrame, run_date: dt.date, days: int = LOOKBACK_DAYS,
             ts_field: str = "delivery_ts") -> DataFrame:
    """Staged deliveries at or after midnight ``days`` before ``run_date``; no upper bound."""
    start = dt.datetime.combine(run_date - dt.timedelta(days=days), dt.time())
    ts = parse_time(text_field(F.parse_json("object_value"), f"$.{ts_field}"))
    return (deliveries.select("object_id", ts.alias(ts_field))
            .where(F.col(ts_field) >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")))


def scan_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged deliveries inside the look-back of run date 2024-03-15."""
    return lookback(Layers(spark, source_dir).stg_deliveries, LOOKBACK_RUN_DATE)


def agg_high_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest id or store time of each source: where a cursor ends after reading all."""
    src = SourceFolder(spark, source_dir)
    parts = []
    for name in ("loyalty_ranks", "loyalty_users", "outbox_events"):
        parts.append(getattr(src, name).agg(F.max("id").alias("high_id")).select(
            F.lit(name).alias("table_name"), "high_id", F.lit(None).cast(TS).alias("high_ts")))
    for name, col in (("restaurant_docs", "update_ts"), ("user_docs", "update_ts"),
                      ("order_docs", "update_ts"), ("courier_pages", "load_ts"),
                      ("delivery_pages", "load_ts")):
        parts.append(getattr(src, name).agg(F.max(col).alias("high_ts")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("high_id"),
            "high_ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_data_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged deliveries after merging every daily look-back, with the first run date seen."""
    recs = stg.api_records(SourceFolder(spark, source_dir).delivery_pages)
    keyed = recs.where(F.col("object_id").isNotNull())
    firsts = keyed.groupBy("object_id").agg(F.min("run_date").alias("first_run_date"))
    latest = latest_per_key(
        keyed.select("object_id", "series_ts", "fetch_id", "page_offset", "pos", "object_value",
                     F.col("load_ts")), "object_id",
        ["series_ts", "fetch_id", "page_offset", "pos"])
    v = F.parse_json("object_value")
    return latest.join(firsts, "object_id").select(
        "object_id", text_field(v, "$.delivery_id").alias("delivery_id"),
        whole_number(v, "$.rate").alias("rate"), money(v, "$.tip_sum").alias("tip_sum"),
        "load_ts", "first_run_date")


DOCUMENT_BATCH = 10_000


def scan_ts_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order documents in batches of 10,000 by store-time cursor, each batch extended through ties."""
    from ledgerflow.sources.cursors import ts_cursor_batches

    docs = SourceFolder(spark, source_dir).order_docs.where(
        F.col("update_ts") > F.lit(stg.DOCUMENT_START).cast("timestamp_ntz"))
    return ts_cursor_batches(docs.select("object_id", "update_ts"), "update_ts",
                             DOCUMENT_BATCH, _buckets(spark)).select(
        "object_id", "update_ts", "batch_no")


def scan_ts_cursor_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batches in which bulk-imported order documents are read, thousands sharing a store time.

    ``rows_past_limit`` counts what a plain limit would have cut off a batch and then skipped.
    """
    from ledgerflow.sources.cursors import ts_cursor_batches

    start = F.lit(stg.DOCUMENT_START).cast("timestamp_ntz")
    docs = SourceFolder(spark, source_dir).order_import_docs.where(F.col("update_ts") > start)
    read = ts_cursor_batches(docs.select("object_id", "update_ts"), "update_ts", DOCUMENT_BATCH,
                             _buckets(spark))
    # Versions of an order are counted once: rows are summed per batch and order first.
    orders = read.groupBy("batch_no", "object_id").agg(F.count("*").alias("n"),
                                                       F.max("update_ts").alias("last"))
    batches = orders.groupBy("batch_no").agg(
        F.max("last").alias("cursor_to"), F.sum("n").alias("rows_read"),
        F.count("*").alias("orders_read"))
    before = F.lag("cursor_to").over(Window.orderBy("batch_no"))   # one row per batch
    return batches.select(
        "batch_no", F.coalesce(before, start).alias("cursor_from"), "cursor_to", "rows_read",
        "orders_read", F.greatest(F.col("rows_read") - DOCUMENT_BATCH, F.lit(0).cast("bigint"))
        .alias("rows_past_limit"))
