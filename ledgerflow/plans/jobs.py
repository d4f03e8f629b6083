"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

A job builds a fresh warehouse under the session's shared checkpoint folder,
runs the tasks it needs, and returns its result read back from the written
tables (which also cuts the lineage).  ``source_dir`` holds the eight source
tables as Parquet: ``loyalty_ranks``, ``loyalty_users``, ``outbox_events``,
``restaurant_docs``, ``user_docs``, ``order_docs``, ``courier_pages`` and
``delivery_pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.marts import LEDGER_COLUMNS, SETTLEMENT_COLUMNS
from ledgerflow.plans.pipeline import (
    DDS_TABLES, MART_TABLES, STAGING_TABLES, WarehouseLoads)
from ledgerflow.schemas import DIMENSIONAL, STAGING
from ledgerflow.session import new_run_root
from ledgerflow.storage import Warehouse


def open_loads(spark: SparkSession, source_dir: str, name: str) -> WarehouseLoads:
    """Loads of a new, empty warehouse for one job run."""
    return WarehouseLoads(spark, Warehouse(spark, new_run_root(spark, name)), source_dir)


def _columns(df: DataFrame, table: str) -> DataFrame:
    schema = {**STAGING, **DIMENSIONAL}[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# --- staging ------------------------------------------------------------------------------
def _staged(spark, source_dir, name, run) -> DataFrame:
    loads = open_loads(spark, source_dir, name)
    run(loads)
    return loads


def stg_ranks_load(spark: SparkSession, source_dir: str) -> DataFrame:
    loads = _staged(spark, source_dir, "stg_ranks", lambda l: l.stage_by_id("stg_ranks"))
    return _columns(loads.read("stg_ranks"), "stg_ranks")


def stg_bonus_users_load(spark: SparkSession, source_dir: str) -> DataFrame:
    loads = _staged(spark, source_dir, "stg_bonus_users",
                    lambda l: l.stage_by_id("stg_bonus_users"))
    return _columns(loads.read("stg_bonus_users"), "stg_bonus_users")


def stg_outbox_load(spark: SparkSession, source_dir: str) -> DataFrame:
    loads = _staged(spark, source_dir, "stg_events", lambda l: l.stage_by_id("stg_events"))
    return _columns(loads.read("stg_events"), "stg_events")


def _docs(kind, table):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        loads = _staged(spark, source_dir, table, lambda l: l.stage_documents(kind))
        return _columns(loads.read(table), table)
    job.__name__ = f"{table}_load"
    job.__doc__ = f"Stage {kind} documents by time cursor, latest version winning."
    return job


stg_restaurants_load = _docs("restaurants", "stg_restaurants")
stg_users_load = _docs("users", "stg_users")
stg_orders_load = _docs("orders", "stg_orders")


def stg_couriers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    loads = _staged(spark, source_dir, "stg_couriers", lambda l: l.stage_couriers())
    return _columns(loads.read("stg_couriers"), "stg_couriers")


def stg_deliveries_load(spark: SparkSession, source_dir: str) -> DataFrame:
    loads = _staged(spark, source_dir, "stg_deliveries", lambda l: l.stage_deliveries())
    return _columns(loads.read("stg_deliveries"), "stg_deliveries")


# --- dimensional layer ----------------------------------------------------------------------
class _DimensionJob:
    """One dimensional table computed over the lazy full-load plan and persisted.

    The staging input and parent dimensions come from ``Layers`` in the same
    plan; only the target table (with surrogate ids numbered from an empty
    table) and its rejects are written, then read back.
    """

    def __init__(self, spark: SparkSession, source_dir: str, name: str,
                 time_field: str = "update_ts"):
        from ledgerflow.plans.layers import Layers

        self.spark = spark
        self.layers = Layers(spark, source_dir, time_field)
        self.wh = Warehouse(spark, new_run_root(spark, name))
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def dimension(self, table: str, rows: DataFrame, key: str, rejects=None,
                  keep=()) -> DataFrame:
        from ledgerflow.operators.merge import merge_dimension

        target = self.spark.createDataFrame([], DIMENSIONAL[table])
        merged = merge_dimension(target, rows, key, self.buckets, keep_from_target=keep)
        frames = {table: merged.select(*DIMENSIONAL[table].fieldNames())}
        if rejects is not None:
            frames[f"rejects_{table}"] = rejects
        self.wh.write_many(frames)
        return _columns(self.wh.read(table), table)


def dds_users_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension from staged users; users lacking name or login are set aside."""
    job = _DimensionJob(spark, source_dir, "dm_users")
    rows, rejects = job.layers._dm_users
    return job.dimension("dm_users", rows, "user_id", rejects)


def dds_restaurants_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The restaurant dimension from staged restaurants, with validity stamps."""
    job = _DimensionJob(spark, source_dir, "dm_restaurants")
    return job.dimension("dm_restaurants", job.layers.dm_restaurants, "restaurant_id")


def dds_timestamps_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of distinct order date-times; years outside 2022-2499 set aside."""
    job = _DimensionJob(spark, source_dir, "dm_timestamps")
    rows, rejects = job.layers._dm_timestamps
    return job.dimension("dm_timestamps", rows, "ts", rejects)


def dds_products_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sighted in orders of known restaurants, the last sighting winning."""
    job = _DimensionJob(spark, source_dir, "dm_products")
    return job.dimension("dm_products", job.layers.dm_products, "product_id")


def dds_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension; orders whose restaurant, user or calendar time is unknown set aside."""
    job = _DimensionJob(spark, source_dir, "dm_orders")
    rows, rejects = job.layers._dm_orders
    return job.dimension("dm_orders", rows, "order_key", rejects)


def dds_orders_load_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension resolving the calendar by the order's date."""
    job = _DimensionJob(spark, source_dir, "dm_orders_by_date", time_field="date")
    rows, rejects = job.layers._dm_orders
    return job.dimension("dm_orders", rows, "order_key", rejects)


def dds_couriers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier dimension from staged courier records; records without a name set aside."""
    job = _DimensionJob(spark, source_dir, "dm_couriers")
    rows, rejects = job.layers._dm_couriers
    return job.dimension("dm_couriers", rows, "courier_id", rejects)


def dds_order_courier_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order dimension with each delivered order's newest courier written in place."""
    from ledgerflow.operators.merge import update_from_lookup
    from ledgerflow.plans import dimensional as dim

    job = _DimensionJob(spark, source_dir, "order_couriers")
    rows, rejects = job.layers._dm_orders
    orders = job.dimension("dm_orders", rows, "order_key", rejects)
    lookup = dim.order_courier_lookup(job.layers.stg_deliveries, job.layers.dm_couriers)
    updated = update_from_lookup(orders, lookup, "order_key", "courier_id", F.col("courier_id"))
    return _columns(job.wh.replace("dm_orders", updated), "dm_orders")


def dds_product_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales facts: one row per paid item of a known order and product; rejects kept."""
    job = _DimensionJob(spark, source_dir, "fct_product_sales")
    facts, rejects = job.layers._sales
    job.wh.write_many({"fct_product_sales": facts, "rejects_fct_product_sales": rejects},
                      appends=["fct_product_sales"])
    return _columns(job.wh.read("fct_product_sales"), "fct_product_sales")


def dds_deliveries_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery facts: one row per delivery with a known order and courier and a valid rating."""
    from ledgerflow.operators.merge import assign_surrogate_ids

    job = _DimensionJob(spark, source_dir, "fct_deliveries")
    facts, rejects = job.layers._deliveries_fct
    numbered = assign_surrogate_ids(facts, "delivery_id", 0, job.buckets)
    job.wh.write_many({"fct_deliveries": numbered, "rejects_fct_deliveries": rejects},
                      appends=["fct_deliveries"])
    return _columns(job.wh.read("fct_deliveries"), "fct_deliveries")


# --- whole warehouse ------------------------------------------------------------------------------
def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """All sources through staging and the dimensional layer to both marts; row counts."""
    loads = open_loads(spark, source_dir, "full_load")
    loads.full_load()
    return loads.row_counts(STAGING_TABLES + DDS_TABLES + MART_TABLES)


# --- scheduled entry points ------------------------------------------------------------------
def _counts(loads: WarehouseLoads, tables: list[str], rejected: dict[str, DataFrame]) -> DataFrame:
    rows = [(t, loads.read(t).count(), rejected[t].count() if t in rejected else 0)
            for t in tables]
    return loads.spark.createDataFrame(rows, "table_name string, row_count bigint, rejected bigint")


def bonus_system_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranks, loyalty users, then outbox events, each from its saved cursor until exhausted."""
    loads = open_loads(spark, source_dir, "bonus_system")
    tables = ["stg_ranks", "stg_bonus_users", "stg_events"]
    for t in tables:
        while loads.stage_by_id(t).changed:
            pass
    return _counts(loads, tables, {t: loads.rejects(t) for t in tables})


DOCUMENT_BATCH = 10_000


def order_system_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants, users and orders by time cursor, 10,000 per batch extended through ties."""
    loads = open_loads(spark, source_dir, "order_system")
    for kind in ("restaurants", "users", "orders"):
        loads.stage_document_batches(kind, DOCUMENT_BATCH)
    tables = ["stg_restaurants", "stg_users", "stg_orders"]
    return _counts(loads, tables,
                   {t: loads.rejects(t).where(F.col("reason") == "length") for t in tables})


def courier_system_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier snapshots and delivery look-backs merged into staging.

    Series are merged newest-wins by their load time, so catching up many run
    dates in one merge leaves the same staging as merging them day by day.
    """
    loads = open_loads(spark, source_dir, "courier_system")
    loads.stage_couriers()
    loads.stage_deliveries()
    tables = ["stg_couriers", "stg_deliveries"]
    return _counts(loads, tables, {t: loads.rejects(t) for t in tables})


def stg_to_dds_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """With staging complete, the nine dimensional tasks in parent-first order."""
    loads = open_loads(spark, source_dir, "stg_to_dds")
    loads.run_staging()
    loads.run_dds()
    rejected = {t: loads.rejects(t) for t in
                ("dm_users", "dm_timestamps", "dm_orders", "fct_product_sales", "dm_couriers",
                 "fct_deliveries")}
    return _counts(loads, DDS_TABLES, rejected)


CURSOR_KEYS = ["example_ranks_origin_to_stg_workflow", "users_origin_to_stg_workflow",
               "outbox_origin_to_stg_workflow", "restaurants_to_stg", "users_to_stg",
               "orders_to_stg"]


def cursor_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staging workflow's cursor after loading its source to the end."""
    loads = open_loads(spark, source_dir, "cursor_state")
    for t in ("stg_ranks", "stg_bonus_users", "stg_events"):
        while loads.stage_by_id(t).changed:
            pass
    for kind in ("restaurants", "users", "orders"):
        loads.stage_document_batches(kind, DOCUMENT_BATCH)
    # A further run with no new rows leaves every cursor as it is.
    loads.stage_document_batches("orders", DOCUMENT_BATCH)
    rows = []
    for key in CURSOR_KEYS:
        value = loads.wh.cursor(key)
        if key.endswith("_workflow"):
            rows.append((key, -1 if value is None else int(value), None))
        else:
            from ledgerflow.plans.staging import DOCUMENT_START
            rows.append((key, None, value or DOCUMENT_START))
    df = spark.createDataFrame(rows, "workflow_key string, last_loaded_id bigint, ts string")
    return df.select("workflow_key", "last_loaded_id",
                     F.col("ts").cast("timestamp_ntz").alias("last_loaded_ts"))


# --- repeated runs ------------------------------------------------------------------------------
def _fingerprint(loads: WarehouseLoads) -> tuple:
    return tuple(sorted((k, str(v)) for k, v in loads.wh.cursors().items()
                        if not k.endswith(":parents"))) + tuple(
        (t, tuple(loads.wh.folders(t))) for t in DDS_TABLES)


DDS_BATCH = 1_000


def dds_catch_up_iterative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled dimensional runs of at most 1,000 staging rows per task until nothing changes."""
    loads = open_loads(spark, source_dir, "catch_up")
    loads.run_staging()
    while True:
        before = _fingerprint(loads)
        loads.run_dds(limit=DDS_BATCH)
        if _fingerprint(loads) == before:
            break
    return loads.row_counts(DDS_TABLES)


RETRY_SPLIT = "2024-01-01 00:00:00"


def reject_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales loaded before half their orders exist; the rejects are retried by the second load."""
    loads = open_loads(spark, source_dir, "reject_retry")
    for kind in ("restaurants", "users", "orders"):
        loads.stage_documents(kind)
    loads.stage_by_id("stg_events")
    for task in ("dm_users", "dm_restaurants", "dm_timestamps", "dm_products"):
        getattr(loads, task)()
    staged = loads.read("stg_orders")
    early = F.col("update_ts") < F.lit(RETRY_SPLIT).cast("timestamp_ntz")
    loads.dm_orders(rows=staged.where(early))
    loads.fct_product_sales(rows=loads.read("stg_events"))
    loads.dm_orders(rows=staged.where(~early))
    loads.fct_product_sales(rows=loads.read("stg_events").limit(0))
    return _columns(loads.read("fct_product_sales"), "fct_product_sales")


def late_parents_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with their order, courier and product, where restaurants and couriers arrive last.

    Each arrival is followed by one dimensional run, which also takes up what was set aside.
    """
    loads = open_loads(spark, source_dir, "late_parents")
    loads.stage_by_id("stg_events")
    loads.stage_documents("users")
    loads.stage_documents("orders")
    loads.stage_deliveries()
    loads.run_dds()
    loads.stage_documents("restaurants")
    loads.run_dds()
    loads.stage_couriers()
    loads.run_dds()
    orders = loads.read("dm_orders").select("order_key", "order_status", "courier_id")
    products = loads.read("dm_products").select("product_id", "product_name", "product_price",
                                                "restaurant_id")
    return (loads.read("fct_product_sales").join(orders, "order_key").join(products, "product_id")
            .select("event_id", "item_pos", "order_key", "order_status", "courier_id", "product_id",
                    "product_name", "product_price", "restaurant_id", "total_sum"))


def dds_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two staging states (before 2024, then all rows) carried into the order dimension."""
    loads = open_loads(spark, source_dir, "dds_incremental")
    early = F.col("update_ts") < F.lit(RETRY_SPLIT).cast("timestamp_ntz")
    sources = {"restaurants": loads.src.restaurant_docs, "users": loads.src.user_docs,
               "orders": loads.src.order_docs}
    tasks = ("dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders")
    for state in (early, F.lit(True)):
        for kind, source in sources.items():
            loads.stage_documents(kind, source=source.where(state))
        for task in tasks:
            getattr(loads, task)()
    return _columns(loads.read("dm_orders"), "dm_orders")


def _surrogate_keyed(spark, source_dir, name, dim_table, key, rows_of, mart, mart_table, columns):
    job = _DimensionJob(spark, source_dir, name)
    dims = job.dimension(dim_table, rows_of(job.layers), key)
    ids = dims.select(key, F.col("id").alias("_sid"))
    keyed = (mart(job.layers).join(ids, key)
             .withColumn(key, F.col("_sid").cast("string")).select(*columns))
    return job.wh.replace(mart_table, keyed).select(*columns)


def settlement_report_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The settlement report keyed by the restaurant's warehouse surrogate id, as text."""
    from ledgerflow.plans import marts

    return _surrogate_keyed(spark, source_dir, "settlement_surrogate", "dm_restaurants",
                            "restaurant_id", lambda l: l.dm_restaurants,
                            lambda l: l.settlement_report, "dm_settlement_report",
                            marts.SETTLEMENT_COLUMNS)


def courier_ledger_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The courier ledger keyed by the courier's warehouse surrogate id, as text."""
    from ledgerflow.plans import marts

    return _surrogate_keyed(spark, source_dir, "ledger_surrogate", "dm_couriers", "courier_id",
                            lambda l: l.dm_couriers, lambda l: l.courier_ledger,
                            "dm_courier_ledger", marts.LEDGER_COLUMNS)
