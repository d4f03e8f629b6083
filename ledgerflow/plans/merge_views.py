"""Jobs that exercise the keyed-merge operators on the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import money, text_field, whole_number
from ledgerflow.operators import merge as M
from ledgerflow.plans import dimensional as dim
from ledgerflow.plans import staging as stg
from ledgerflow.plans.layers import Layers
from ledgerflow.schemas import DEFAULTS, STAGING
from ledgerflow.session import new_run_root
from ledgerflow.sources.tables import SourceFolder
from ledgerflow.storage import Warehouse

SPLIT_TS = "2023-01-01 00:00:00"


def _buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _split() -> F.Column:
    return F.lit(SPLIT_TS).cast("timestamp_ntz")


def upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """User documents merged by key: stored ids kept, the batch's last row winning."""
    docs = SourceFolder(spark, source_dir).user_docs.select("object_id", "update_ts", "doc")
    wh = Warehouse(spark, new_run_root(spark, "upsert_latest"))
    before = M.latest_per_key(docs.where(F.col("update_ts") < _split()), "object_id",
                              ["update_ts"])
    target = wh.replace("users", M.assign_surrogate_ids(before, "object_id", 0, _buckets(spark)))
    batch = docs.where(F.col("update_ts") >= _split())
    for _ in range(2):  # merging the same batch again changes nothing
        merged = M.upsert_latest(target, batch.withColumn("id", F.lit(None).cast("bigint")),
                                 "object_id", ["update_ts"], keep_from_target=["id"])
        known = merged.where(F.col("id").isNotNull())
        fresh = M.assign_surrogate_ids(merged.where(F.col("id").isNull()).drop("id"),
                                       "object_id", M.max_id(target), _buckets(spark))
        target = wh.replace("users", known.unionByName(fresh.select(*known.columns)))
    return target.select("object_id", "update_ts", "doc", "id")


def upsert_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order items by item id: name and price from the last row, first_seen from the first."""
    orders = dim.order_fields(Layers(spark, source_dir).stg_orders)
    items = dim.order_items(orders).select(
        F.col("item_id").alias("product_id"), "update_ts", "object_id", "pos",
        F.col("item_name").alias("product_name"), F.col("price").alias("product_price"),
        F.col("update_ts").alias("first_seen"))
    target = spark.createDataFrame([], "product_id string, product_name string, "
                                       "product_price decimal(14,2), first_seen timestamp_ntz")
    return M.upsert_columns(target, items, "product_id", ["update_ts", "object_id", "pos"],
                            listed=["product_name", "product_price"])


def insert_ignore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery records inserted by delivery id; the first record wins, repeats add nothing."""
    recs = stg.api_records(SourceFolder(spark, source_dir).delivery_pages)
    v = F.col("record")
    rows = recs.select(text_field(v, "$.delivery_id").alias("delivery_id"), "load_ts",
                       "page_offset", "pos", text_field(v, "$.courier_id").alias("courier_id"),
                       whole_number(v, "$.rate").alias("rate"),
                       money(v, "$.tip_sum").alias("tip_sum")).where(
        F.col("delivery_id").isNotNull())
    target = spark.createDataFrame([], "delivery_id string, courier_id string, rate int, "
                                       "tip_sum decimal(14,2), load_ts timestamp_ntz")
    wh = Warehouse(spark, new_run_root(spark, "insert_ignore"))
    for _ in range(2):  # inserting the same records again adds nothing
        target = wh.replace("deliveries", M.insert_ignore(
            target, rows, "delivery_id", ["load_ts", "page_offset", "pos"]))
    return target


def append_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier snapshot records appended to a keyless history, one row per record per series."""
    recs = stg.api_records(SourceFolder(spark, source_dir).courier_pages)
    rows = recs.select("run_date", text_field(F.col("record"), "$._id").alias("courier_id"),
                       text_field(F.col("record"), "$.name").alias("courier_name"))
    target = spark.createDataFrame([], "run_date date, courier_id string, courier_name string")
    return M.append_rows(target, rows)


def update_from_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders given the courier of their newest staged delivery (null if unknown)."""
    layers = Layers(spark, source_dir)
    target = layers.stg_orders.select(F.col("object_id").alias("order_key"),
                                      F.lit(None).cast("string").alias("courier_id"))
    last = dim.latest_delivery_per_order(layers.stg_deliveries)
    known = layers.stg_couriers.select(F.col("object_id").alias("_cid"), F.lit(True).alias("_k"))
    lookup = last.join(known, last["courier_id"] == known["_cid"], "left")
    return M.update_from_lookup(target, lookup, "order_key", "courier_id",
                                F.when(F.col("_k"), F.col("courier_id")))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids for user keys over two loads (column ``round``): first-load ids kept, later ids above them."""
    docs = SourceFolder(spark, source_dir).user_docs
    first_seen = docs.groupBy("object_id").agg(F.min("update_ts").alias("first_ts"))
    wh = Warehouse(spark, new_run_root(spark, "surrogate_keys"))
    schema = "user_id string, id bigint, round int"
    target = spark.createDataFrame([], schema)
    for rnd, keys in ((1, first_seen.where(F.col("first_ts") < _split())),
                      (2, first_seen), (2, first_seen)):  # the second load twice: ids unchanged
        fresh = (keys.select(F.col("object_id").alias("user_id"))
                 .join(target.select("user_id"), "user_id", "left_anti"))
        numbered = M.assign_surrogate_ids(fresh, "user_id", M.max_id(target), _buckets(spark))
        target = wh.replace("user_ids", target.unionByName(
            numbered.withColumn("round", F.lit(rnd))))
    return target


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rows in exactly the table's columns and types; omitted columns take their default."""
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in STAGING[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_conformed(spark: SparkSession, root: str, table: str,
                    inputs: dict[str, DataFrame]) -> DataFrame:
    """Write each input through ``table``'s declared shape, creating the table when absent.

    ``inputs`` maps a source label to rows that may lack some of the table's
    columns; those take the table's zero default, while explicit nulls stay null.
    Returns the written rows with their ``source`` label.
    """
    wh = Warehouse(spark, root)
    if not wh.exists(table):  # create the table when absent
        wh.replace(table, spark.createDataFrame([], STAGING[table]))
    written = []
    for label, rows in inputs.items():
        folder = wh.write_folder(table, conform(rows, table))
        wh.commit(appended={table: [folder]})
        written.append(spark.read.parquet(folder).select(F.lit(label).alias("source"), "*"))
    return reduce(DataFrame.unionByName, written)
