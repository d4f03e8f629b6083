"""The warehouse's scheduled tasks, persisted with cursors.

``WarehouseLoads`` runs each load of ``staging``, ``dimensional`` and ``marts``
against a ``Warehouse``: it reads past the task's cursor, transforms, merges
into the stored table and commits rows and cursor together.  Every write to a
staging table numbers its rows as one ``load_batch``; the dimensional loads read staging
rows by that batch number, so a later version of an order (a status change, a
rename) re-enters the dimensional layer with its surrogate id kept.

Rows rejected for a missing parent are kept per target and offered again on the
next run, so a sale that arrives before its order loads exactly once.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.lookups import found_flag
from ledgerflow.operators.merge import (
    assign_surrogate_ids, latest_per_key, max_id, merge_dimension, merge_newer, upsert_latest)
from ledgerflow.plans import dimensional as dim
from ledgerflow.plans.batches import load_batches, time_batches
from ledgerflow.plans import marts
from ledgerflow.plans import staging as stg
from ledgerflow.functions.calendar import order_month, parse_time
from ledgerflow.functions.jsonf import parse_strict, text_field
from ledgerflow.functions.keys import object_key
from ledgerflow.plans.rejects import empty_rejects
from ledgerflow.schemas import DIMENSIONAL, MARTS, REJECTS, STAGING, TS
from ledgerflow.sources.paged_api import page_records
from ledgerflow.sources.tables import SourceFolder
from ledgerflow.storage import NO_PART, Warehouse

# Cursor names of the staging workflows.
ID_WORKFLOWS = {
    "stg_ranks": "example_ranks_origin_to_stg_workflow",
    "stg_bonus_users": "users_origin_to_stg_workflow",
    "stg_events": "outbox_origin_to_stg_workflow",
}
TS_WORKFLOWS = {"restaurants": "restaurants_to_stg", "users": "users_to_stg",
                "orders": "orders_to_stg"}
DOC_TABLES = {"restaurants": ("restaurant_docs", "stg_restaurants"),
              "users": ("user_docs", "stg_users"),
              "orders": ("order_docs", "stg_orders")}

# Dimensional tasks in parent-first order.
DDS_TASKS = ["dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders",
             "fct_product_sales", "dm_couriers", "order_couriers", "fct_deliveries"]
STAGING_TABLES = ["stg_ranks", "stg_bonus_users", "stg_events", "stg_restaurants",
                  "stg_users", "stg_orders", "stg_couriers", "stg_deliveries"]
DDS_TABLES = ["dm_users", "dm_restaurants", "dm_timestamps", "dm_products", "dm_orders",
              "fct_product_sales", "dm_couriers", "fct_deliveries"]
MART_TABLES = ["dm_settlement_report", "dm_courier_ledger"]

_LOAD_BATCH = T.StructField("load_batch", T.LongType())


def _with_batch(schema: T.StructType, *extra: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(extra) + [_LOAD_BATCH])


# Stored schemas: the table's columns plus bookkeeping (ordering of API records,
# the first run date of a delivery, the event time of a sale, the batch number, and
# which order or delivery set a row's values, so that only a later one replaces them).
STORED: dict[str, T.StructType] = {
    **{n: _with_batch(s) for n, s in STAGING.items()
       if n not in ("stg_couriers", "stg_deliveries", "stg_orders", "stg_events")},
    "stg_orders": _with_batch(STAGING["stg_orders"], T.StructField("order_month", T.StringType())),
    "stg_events": _with_batch(STAGING["stg_events"], T.StructField("id_block", T.StringType())),
    "stg_couriers": _with_batch(STAGING["stg_couriers"], T.StructField("series_ts", TS),
                                T.StructField("fetch_id", T.StringType()),
                                T.StructField("page_offset", T.IntegerType()),
                                T.StructField("pos", T.IntegerType()),
                                T.StructField("first_run_date", T.DateType()),
                                T.StructField("delivery_month", T.StringType())),
    "stg_deliveries": _with_batch(STAGING["stg_deliveries"], T.StructField("series_ts", TS),
                                  T.StructField("fetch_id", T.StringType()),
                                  T.StructField("page_offset", T.IntegerType()),
                                  T.StructField("pos", T.IntegerType()),
                                  T.StructField("first_run_date", T.DateType()),
                                  T.StructField("delivery_month", T.StringType())),
    **DIMENSIONAL,
    "dm_orders": T.StructType(list(DIMENSIONAL["dm_orders"].fields)
                              + [T.StructField("order_month", T.StringType()),
                                 T.StructField("courier_ts", TS),
                                 T.StructField("courier_key", T.StringType())]),
    "dm_products": T.StructType(list(DIMENSIONAL["dm_products"].fields)
                                + [T.StructField("seen_in", T.StringType()),
                                   T.StructField("seen_pos", T.IntegerType())]),
    # Orders whose products wait for their restaurant, and each order's newest delivery while its
    # order or courier is unknown.
    "waiting_products": T.StructType([T.StructField("object_id", T.StringType()),
                                      T.StructField("restaurant_id", T.StringType())]),
    "waiting_couriers": T.StructType([T.StructField("order_key", T.StringType()),
                                      T.StructField("update_ts", TS),
                                      T.StructField("object_id", T.StringType()),
                                      T.StructField("courier_id", T.StringType())]),
    "dm_timestamps": T.StructType(list(DIMENSIONAL["dm_timestamps"].fields)
                                  + [T.StructField("ts_month", T.StringType())]),
    "fct_product_sales": T.StructType(list(DIMENSIONAL["fct_product_sales"].fields)
                                      + [T.StructField("event_ts", TS)]),
    **MARTS,
}


# Which of two API records is the later one: series by their start, then their id.
SERIES_ORDER = ["series_ts", "fetch_id", "page_offset", "pos"]


def newest_record(target: DataFrame, batch: DataFrame) -> DataFrame:
    """API records merged by key: the newest series wins; the earliest run date is kept."""
    batch = batch.select(*target.columns)
    batch_keys = batch.select("object_id").distinct()
    untouched = target.join(batch_keys, "object_id", "left_anti")
    touched = target.join(batch_keys, "object_id", "left_semi")
    both = touched.unionByName(batch)
    firsts = both.groupBy("object_id").agg(F.min("first_run_date").alias("first_run_date"))
    winners = latest_per_key(both.drop("first_run_date"), "object_id",
                             SERIES_ORDER)
    return untouched.unionByName(winners.join(firsts, "object_id").select(*target.columns))


def run_together(tasks) -> list:
    """Run independent tasks as concurrent Spark jobs; the first failure is raised."""
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


@dataclass
class RunResult:
    table: str
    rows_in: int = 0
    changed: bool = False

# How far each fetch series was merged into a table.
_SERIES = T.StructType([T.StructField("fetch_id", T.StringType()),
                        T.StructField("last_offset", T.IntegerType())])


class WarehouseLoads:
    """Tasks of one warehouse, reading sources from ``source_dir``."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, source_dir: str,
                 buckets: int | None = None):
        self.spark = spark
        self.wh = warehouse
        self.src = SourceFolder(spark, source_dir)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        self._local = threading.local()

    # -- helpers -------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        return self.wh.read(name, STORED.get(name))

    def rejects(self, target: str) -> DataFrame:
        return self.wh.read(f"rejects_{target}", REJECTS)

    # Tables that grow with the data are stored in partitions, so a batch
    # rewrites only the partitions it touches: order tables by the month the
    # order was placed, the calendar by month, the outbox by blocks of ids.
    PARTITIONED = {"stg_orders": "order_month", "dm_orders": "order_month",
                   "dm_timestamps": "ts_month", "stg_events": "id_block",
                   "stg_deliveries": "delivery_month"}
    # Tables whose partition is a function of the key: a key never changes partition.
    KEY_PARTITIONED = {"dm_timestamps", "stg_events"}
    EVENT_BLOCK = 1_000_000

    def _touched_parts(self, table: str, batch: DataFrame, keys: list[str]) -> list[str]:
        """Partitions holding the batch's rows now or after the merge (one row per month)."""
        part = self.PARTITIONED[table]
        value = F.coalesce(F.col(part), F.lit(NO_PART))
        incoming = batch.select(value.alias("p"))
        if table not in self.KEY_PARTITIONED:
            holders = (self.read(table).join(batch.select(*keys).distinct(), keys, "left_semi")
                       .select(value.alias("p")))
            incoming = incoming.unionByName(holders)
        return sorted(r["p"] for r in incoming.distinct().collect())

    def _merge_parts(self, table: str, batch: DataFrame, keys: list[str], merge) -> tuple:
        """Merge ``batch`` into only the partitions of ``table`` it touches.

        Returns the merged rows of those partitions and the partition values.
        """
        touched = self._touched_parts(table, batch, keys)
        current = self.wh.read_parts(table, touched, STORED.get(table))
        return merge(current), touched

    def _write_parts(self, table: str, merged: DataFrame, touched: list[str],
                     others: dict, appends=(), cursors=None) -> None:
        """Write merged partitions and other tables, then commit them together."""
        part = self.PARTITIONED[table]
        try:
            # Rows of a partition are brought together first: else every task would write a small
            # file to every partition, and each later read would open them all.
            written = (self.wh.write_partitions(table, merged.hint("rebalance", part), part)
                       if touched else {})
            tables, appended = {}, {}
            for name, df in others.items():
                path = self.wh.write_folder(name, df)
                (appended if name in appends else tables)[name] = [path]
            emptied = {p: [] for p in touched if p not in written}
            self.wh.commit(tables, cursors, appended, partitions={table: {**emptied, **written}})
        finally:
            self._release()

    def _next_batch(self, table: str) -> int:
        """Batches of a staging table are numbered by its own writes, whoever else commits."""
        return self.wh.cursor(f"batch:{table}", 0) + 1

    def _stamp(self, df: DataFrame, table: str) -> DataFrame:
        return df.withColumn("load_batch", F.lit(self._next_batch(table)).cast("bigint"))

    def _batch_cursor(self, table: str) -> dict:
        """State entry recording the batch number of this write to a staging table."""
        return {f"batch:{table}": self._next_batch(table)}

    # -- staging: loyalty database (id cursor) ---------------------------------------
    def _id_batch(self, source: DataFrame, cursor: int, limit: int | None) -> DataFrame:
        batch = source.where(F.col("id") > F.lit(cursor))
        if limit:
            edge = batch.select("id").orderBy("id").limit(limit).agg(F.max("id")).first()[0]
            batch = batch.where(F.col("id") <= F.lit(edge if edge is not None else cursor))
        return batch

    def stage_by_id(self, table: str, limit: int | None = None) -> RunResult:
        """One run of ``stg_ranks``, ``stg_bonus_users`` or ``stg_events`` past its id cursor."""
        key = ID_WORKFLOWS[table]
        source = {"stg_ranks": self.src.loyalty_ranks, "stg_bonus_users": self.src.loyalty_users,
                  "stg_events": self.src.outbox_events}[table]
        cursor = self.wh.cursor(key, -1)
        batch = self._id_batch(source, cursor, limit)
        stats = batch.agg(F.max("id"), F.count(F.lit(1))).first()
        if stats[0] is None:
            return RunResult(table)
        if table == "stg_ranks":
            staged, rejects = stg.stage_ranks(batch)
        elif table == "stg_events":
            batch = self._keep(batch.withColumn("_v", parse_strict("event_value")))
            staged, rejects = stg.stage_events(batch)
        else:
            staged, rejects = stg.stage_bonus_users(batch), empty_rejects(self.spark)
        self.merge_staged_rows(table, staged, rejects,
                               {key: int(stats[0]), **self._batch_cursor(table)})
        return RunResult(table, int(stats[1]), True)

    def merge_staged_rows(self, table: str, staged: DataFrame, rejects: DataFrame,
                          cursors: dict) -> None:
        """Upsert staged loyalty rows by id (the last row wins) and commit with ``cursors``."""
        if table in self.PARTITIONED:
            block = F.format_string("%012d", F.floor(F.col("id") / self.EVENT_BLOCK).cast("bigint"))
            batch = self._keep(self._stamp(staged, table).withColumn("id_block", block))
            merged, touched = self._merge_parts(
                table, batch, ["id"], lambda current: upsert_latest(current, batch, "id", ["id"]))
            self._write_parts(table, merged, touched, {f"rejects_{table}": rejects},
                              appends=[f"rejects_{table}"], cursors=cursors)
            return
        merged = upsert_latest(self.read(table), self._stamp(staged, table), "id", ["id"])
        self._write_kept({table: merged, f"rejects_{table}": rejects},
                         appends=[f"rejects_{table}"], cursors=cursors)

    # -- staging: document store (time cursor) ----------------------------------------
    def stage_documents(self, kind: str, limit: int | None = None,
                        source: DataFrame | None = None) -> RunResult:
        """One run of a document load past its time cursor, extended through ties.

        ``source`` replaces the source table (rows that have arrived so far).
        """
        source_name, table = DOC_TABLES[kind]
        key = TS_WORKFLOWS[kind]
        cursor = self.wh.cursor(key, stg.DOCUMENT_START)
        source = getattr(self.src, source_name) if source is None else source
        fresh = source.where(
            F.col("update_ts") > F.lit(cursor).cast("timestamp_ntz"))
        if limit:
            edge = (fresh.select("update_ts").orderBy("update_ts").limit(limit)
                    .agg(F.max("update_ts")).first()[0])
            if edge is None:
                return RunResult(table)
            fresh = fresh.where(F.col("update_ts") <= F.lit(str(edge)).cast("timestamp_ntz"))
        stats = fresh.agg(F.max("update_ts"), F.count(F.lit(1))).first()
        if stats[0] is None:
            return RunResult(table)
        fresh = self._keep(fresh.withColumn("_v", parse_strict("doc")))
        staged, rejects = stg.stage_documents(fresh, kind, table,
                                              after=F.lit(cursor).cast("timestamp_ntz"))
        self.merge_staged_documents(table, staged, rejects,
                                    {key: str(stats[0]), **self._batch_cursor(table)})
        return RunResult(table, int(stats[1]), True)

    def stage_document_batches(self, kind: str, limit: int) -> int:
        """Document loads of ``limit`` rows, extended through ties, until no row is past the cursor.

        Each batch is committed with its cursor, and all are merged into the staging table at the
        end.  Returns the number of batches.
        """
        source_name, table = DOC_TABLES[kind]
        key, arrived = TS_WORKFLOWS[kind], f"arrived_{table}"
        cursor = F.lit(self.wh.cursor(key, stg.DOCUMENT_START)).cast("timestamp_ntz")
        fresh = getattr(self.src, source_name).where(F.col("update_ts") > cursor)

        def shape(batch: DataFrame) -> dict[str, DataFrame]:
            staged, rejects = stg.stage_documents(batch, kind, table, after=cursor)
            return {arrived: staged, f"rejects_{table}": rejects}

        n = load_batches(self.wh, key, time_batches(fresh, "update_ts", limit), shape)
        staged = self.wh.read(arrived, STAGING[table])
        if not staged.isEmpty():
            self.merge_staged_documents(table, staged, empty_rejects(self.spark),
                                        self._batch_cursor(table), {arrived: staged.limit(0)})
        return n

    def merge_staged_documents(self, table: str, staged: DataFrame, rejects: DataFrame,
                               cursors: dict, others: dict | None = None) -> None:
        """Merge staged envelopes (a stored row is replaced only by a newer one) and commit.

        ``others`` are tables replaced in the same commit.
        """
        others = {f"rejects_{table}": rejects, **(others or {})}
        if table in self.PARTITIONED:
            batch = self._keep(self._stamp(staged, table).withColumn("order_month", order_month(
                parse_time(text_field(F.parse_json("object_value"), "$.date")))))
            merged, touched = self._merge_parts(
                table, batch, ["object_id"],
                lambda current: merge_newer(current, batch, "object_id", ["update_ts"]))
            self._write_parts(table, merged, touched, others,
                              appends=[f"rejects_{table}"], cursors=cursors)
            return
        merged = merge_newer(self.read(table), self._stamp(staged, table), "object_id", ["update_ts"])
        self._write_kept({table: merged, **others},
                         appends=[f"rejects_{table}"], cursors=cursors)

    # -- staging: courier API ------------------------------------------------------------
    def stage_api(self, table: str, pages: DataFrame) -> RunResult:
        """Merge the records of some fetch series into ``stg_couriers`` or ``stg_deliveries``.

        The newest series wins per key; merging several days at once gives the
        same table as merging them day by day.  ``first_run_date`` keeps the
        earliest run date whose series held the key.
        """
        cursor_key = f"api:{table}"
        # Series not merged yet, whenever they were fetched, and those that have more pages than when
        # they were merged; these are read again whole.  No page body is parsed for this.
        merged_series = (self.wh.read(f"series_{table}", _SERIES).groupBy("fetch_id")
                         .agg(F.max("last_offset").alias("merged_to")))
        series = self._keep(
            pages.groupBy("fetch_id").agg(F.min("load_ts").alias("series_ts"),
                                          F.max("page_offset").alias("last_offset"))
            .join(merged_series, "fetch_id", "left")
            .where("merged_to is null or last_offset > merged_to"))
        pages = pages.join(series.select("fetch_id"), "fetch_id", "left_semi")
        high = series.agg(F.max("series_ts")).first()[0]
        if high is None:
            return RunResult(table)
        high = max(str(high), self.wh.cursor(cursor_key, ""))
        recs = self._keep(page_records(pages).select(
            object_key(F.col("record")).alias("object_id"), "record", F.col("load_ts").alias("update_ts"),
            *SERIES_ORDER, F.col("run_date").alias("first_run_date")))
        # Look-backs repeat most records, so each key's newest is found before any is written as text.
        order = [*SERIES_ORDER, "update_ts"]
        keyed = (recs.where(F.col("object_id").isNotNull()).groupBy("object_id")
                 .agg(F.max_by(F.struct("record", *order), F.struct(*order)).alias("_row"),
                      F.min("first_run_date").alias("first_run_date"))
                 .select("object_id", "first_run_date", "_row.*")
                 .withColumn("object_value", F.to_json("record"))
                 .withColumn("delivery_month", order_month(
                     parse_time(text_field(F.col("record"), "$.delivery_ts"))))
                 .drop("record"))
        rejects = (recs.where(F.col("object_id").isNull())
                   .join(series.select("fetch_id", "merged_to"), "fetch_id")
                   .where("merged_to is null or page_offset > merged_to")
                   .select(F.lit(table).alias("target"), F.lit("key").alias("reason"),
                           F.concat_ws(":", "fetch_id", "page_offset", "pos").alias("row_key"),
                           F.lit(None).cast("bigint").alias("event_id"),
                           F.lit(None).cast("int").alias("item_pos"),
                           F.lit(None).cast("string").alias("missing")))
        cursors = {cursor_key: high, **self._batch_cursor(table)}
        others = {f"rejects_{table}": rejects, f"series_{table}": series.select("fetch_id", "last_offset")}
        if table in self.PARTITIONED:
            batch = self._keep(self._stamp(keyed, table).select(*STORED[table].fieldNames()))
            merged, touched = self._merge_parts(
                table, batch, ["object_id"], lambda current: newest_record(current, batch))
            self._write_parts(table, merged, touched, others, appends=others, cursors=cursors)
            return RunResult(table, 0, True)
        target = self.read(table)
        merged = newest_record(target, self._stamp(keyed, table).select(*target.columns))
        self._write_kept({table: merged, **others}, appends=others, cursors=cursors)
        return RunResult(table, 0, True)

    def stage_couriers(self, run_date=None) -> RunResult:
        pages = self.src.courier_pages
        if run_date is not None:
            pages = pages.where(F.col("run_date") == F.lit(run_date))
        return self.stage_api("stg_couriers", pages)

    def stage_deliveries(self, run_date=None) -> RunResult:
        pages = self.src.delivery_pages
        if run_date is not None:
            pages = pages.where(F.col("run_date") == F.lit(run_date))
        return self.stage_api("stg_deliveries", pages)

    def run_staging(self, limit: int | None = None) -> None:
        """Every staging load until its source is exhausted."""
        for table in ID_WORKFLOWS:
            while self.stage_by_id(table, limit).changed and limit:
                pass
        for kind in DOC_TABLES:
            while self.stage_documents(kind, limit).changed and limit:
                pass
        self.stage_couriers()
        self.stage_deliveries()

    # -- dimensional layer ------------------------------------------------------------------
    def _staged_since(self, table: str, task: str, limit: int | None,
                      order: list[str]) -> tuple[DataFrame, object]:
        """Staging rows past the task's cursor (batch number, then ``order``), at most ``limit``."""
        rows = self.read(table)
        cursor = self.wh.cursor(f"dds:{task}", None)
        if cursor is not None:
            b, k = cursor
            after = F.col("load_batch") > F.lit(b)
            if k is not None:
                after = after | ((F.col("load_batch") == F.lit(b)) & (F.col(order[0]) > F.lit(k)))
            rows = rows.where(after)
        if not limit:
            # Whole batches: the newest staging batch number is in the state, no scan needed.
            newest = self.wh.cursor(f"batch:{table}")
            if newest is None or (cursor is not None and cursor[1] is None
                                  and cursor[0] >= newest):
                return rows.limit(0), None
            return rows, [int(newest), None]
        if limit:
            rows = rows.orderBy("load_batch", *order).limit(limit)
        last = rows.select("load_batch", *order).orderBy(
            F.col("load_batch").desc(), *[F.col(c).desc() for c in order]).first()
        new_cursor = None if last is None else [int(last[0]), last[1]]
        return rows, new_cursor

    def _ready(self, task: str, parents: dict[str, tuple[str, str]]) -> DataFrame | None:
        """Open rejects whose missing parent has arrived; None if there are none.

        ``parents`` names, for each reason, the parent table and its key.  Only keys are compared:
        rows that still wait are not read from staging.
        """
        tables = [table for table, _ in parents.values()]
        if self.wh.cursor(f"dds:{task}:parents") == self._parents(tables):
            return None
        waiting = self.rejects(task).where("missing is not null")
        found = [waiting.where(F.col("reason") == reason).join(
            self.read(table).select(F.col(key).cast("string").alias("missing")), "missing",
            "left_semi") for reason, (table, key) in parents.items()]
        ready = self._keep(reduce(DataFrame.unionByName, found))
        return None if ready.isEmpty() else ready

    def _with_ready(self, rows: DataFrame, table: str, key: str, ready: DataFrame | None,
                    waiting_key: str) -> DataFrame:
        """Add the staged rows that ``ready`` names, from the partitions that hold them."""
        if ready is None:
            return rows
        keys = ready.select(F.col(waiting_key).alias(key)).distinct()
        part = F.coalesce(F.col(self.PARTITIONED[table]), F.lit(NO_PART)).alias("p")
        held = self.read(table).join(keys, key, "left_semi").select(part).distinct().collect()
        again = self.wh.read_parts(table, [r["p"] for r in held], STORED[table])
        return (rows.select(*again.columns).unionByName(again.join(keys, key, "left_semi"))
                .dropDuplicates([key]))

    def _commit_dds(self, task: str, frames: dict, cursor, appends=(), parents=()) -> None:
        cursors = {f"dds:{task}": cursor} if cursor is not None else {}
        if parents:
            cursors[f"dds:{task}:parents"] = self._parents(parents)
        self._write_kept(frames, appends=appends, cursors=cursors)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Keep a parsed batch for every output the task writes (released after the write).

        The batch is bounded by the task's limit (or is the table once, in a
        full load); kept blocks that are lost are recomputed from their source,
        so nothing depends on them surviving.
        """
        kept = df.persist()
        self._kept.append(kept)
        return kept

    def _release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._local.kept = []

    @property
    def _kept(self) -> list:
        if not hasattr(self._local, "kept"):
            self._local.kept = []
        return self._local.kept

    def _keep_parsed(self, rows: DataFrame, text_col: str = "object_value") -> DataFrame:
        """The batch with its JSON parsed once into ``_v``, kept for the task's writes."""
        return self._keep(rows.withColumn("_v", F.parse_json(text_col)))

    def _write_kept(self, frames: dict, appends=(), cursors=None) -> None:
        try:
            self.wh.write_many(frames, appends=appends, cursors=cursors)
        finally:
            self._release()

    def _parents(self, parents) -> list:
        return [self.wh.revision(p) for p in parents]

    def _nothing_to_retry(self, task: str, cur, parents, open_rejects: DataFrame) -> bool:
        """No new rows, and either no open rejects or no parent changed since the last try."""
        if cur is not None:
            return False
        if self.wh.cursor(f"dds:{task}:parents") == self._parents(parents):
            return True
        return open_rejects.limit(1).count() == 0

    def dm_users(self, limit=None) -> RunResult:
        rows, cur = self._staged_since("stg_users", "dm_users", limit, ["object_id"])
        if cur is None:
            return RunResult("dm_users")
        accepted, rejects = dim.user_rows(self._keep_parsed(rows))
        merged = merge_dimension(self.read("dm_users"), accepted, "user_id", self.buckets)
        self._commit_dds("dm_users", {"dm_users": merged, "rejects_dm_users": rejects}, cur,
                         appends=["rejects_dm_users"])
        return RunResult("dm_users", 0, True)

    def dm_restaurants(self, limit=None) -> RunResult:
        rows, cur = self._staged_since("stg_restaurants", "dm_restaurants", limit, ["object_id"])
        if cur is None:
            return RunResult("dm_restaurants")
        merged = merge_dimension(self.read("dm_restaurants"), dim.restaurant_rows(rows),
                                 "restaurant_id", self.buckets)
        self._commit_dds("dm_restaurants", {"dm_restaurants": merged}, cur)
        return RunResult("dm_restaurants", 0, True)

    def dm_timestamps(self, limit=None) -> RunResult:
        rows, cur = self._staged_since("stg_orders", "dm_timestamps", limit, ["object_id"])
        if cur is None:
            return RunResult("dm_timestamps")
        cal, rejects = dim.calendar_rows(rows, self._keep)
        cal = cal.withColumn("ts_month", order_month(F.col("ts")))
        target = self.read("dm_timestamps")
        fresh = self._keep(cal.join(target.select("ts"), "ts", "left_anti"))
        start = max_id(target)
        merged, touched = self._merge_parts(
            "dm_timestamps", fresh, ["ts"],
            lambda current: merge_dimension(current, fresh, "ts", self.buckets,
                                            start_after=start))
        self._write_parts("dm_timestamps", merged, touched, {"rejects_dm_timestamps": rejects},
                          appends=["rejects_dm_timestamps"],
                          cursors={"dds:dm_timestamps": cur})
        return RunResult("dm_timestamps", 0, True)

    def dm_products(self, limit=None, rows: DataFrame | None = None) -> RunResult:
        """Load products from new staged orders and from orders whose restaurant has arrived."""
        if rows is None:
            rows, cur = self._staged_since("stg_orders", "dm_products", limit, ["object_id"])
        else:
            cur = self.wh.cursor("dds:dm_products") or [0, ""]
        restaurants, waiting = self.read("dm_restaurants"), self.read("waiting_products")
        ready = self._keep(waiting.join(restaurants, "restaurant_id", "left_semi"))
        if self._nothing_to_retry("dm_products", cur, ("dm_restaurants",), ready):
            self._release()
            return RunResult("dm_products")
        rows = self._keep_parsed(self._with_ready(
            rows, "stg_orders", "object_id", None if ready.isEmpty() else ready, "object_id"))
        target = self.read("dm_products")
        place = ["active_from", "seen_in", "seen_pos"]
        stored = target.select("product_id", F.struct(*place).alias("_stored"))
        products = self._keep(
            dim.product_sightings(rows, restaurants).join(stored, "product_id", "left")
            .where(F.col("_stored").isNull() | (F.struct(*place) >= F.col("_stored")))
            .drop("_stored"))
        merged = merge_dimension(target, products, "product_id", self.buckets)
        unknown = (dim.order_fields(rows).where("restaurant_id is not null")
                   .join(restaurants, "restaurant_id", "left_anti"))
        still = waiting.join(rows, "object_id", "left_anti").unionByName(
            unknown.select(*waiting.columns))
        self._commit_dds("dm_products", {"dm_products": merged, "waiting_products": still}, cur,
                         parents=("dm_restaurants",))
        return RunResult("dm_products", 0, True)

    # For each reason a row can be rejected for: the parent table it waits for, and its key.
    ORDER_PARENTS = {"restaurant": ("dm_restaurants", "restaurant_id"),
                     "user": ("dm_users", "user_id"), "timestamp": ("dm_timestamps", "ts")}
    SALES_PARENTS = {"order": ("dm_orders", "order_key"), "product": ("dm_products", "product_id")}
    DELIVERY_PARENTS = {"order": ("dm_orders", "order_key"), "courier": ("dm_couriers", "courier_id")}

    def dm_orders(self, limit=None, time_field: str = "update_ts", gate=None,
                  rows: DataFrame | None = None) -> RunResult:
        """Load the order dimension.

        ``gate`` (optional) returns rule counts for the batch; any violation
        raises before anything is written.  ``rows`` gives the staged rows of
        the batch explicitly instead of reading past the cursor.
        """
        if rows is None:
            rows, cur = self._staged_since("stg_orders", "dm_orders", limit, ["object_id"])
        else:
            cur = self.wh.cursor("dds:dm_orders") or [0, ""]
        if gate is not None:
            from ledgerflow.operators.quality import gate as check_gate
            check_gate(gate())
        ready = self._ready("dm_orders", self.ORDER_PARENTS)
        if cur is None and ready is None:
            self._release()
            return RunResult("dm_orders")
        rows = self._keep_parsed(self._with_ready(rows, "stg_orders", "object_id", ready, "row_key"))
        accepted, rejects = dim.order_rows(rows, self.read("dm_restaurants"),
                                           self.read("dm_users"), self.read("dm_timestamps"),
                                           time_field)
        start = max_id(self.read("dm_orders"))
        batch = self._keep(accepted)
        merged, touched = self._merge_parts(
            "dm_orders", batch, ["order_key"],
            lambda current: merge_dimension(current, batch, "order_key", self.buckets,
                                            keep_from_target=["courier_id", "courier_ts", "courier_key"],
                                            start_after=start))
        cursor = cur or self.wh.cursor("dds:dm_orders")
        cursors = {"dds:dm_orders": cursor} if cursor is not None else {}
        cursors["dds:dm_orders:parents"] = self._parents(t for t, _ in self.ORDER_PARENTS.values())
        # Rejects name the order by its document id, which equals its staging key.
        still = self.rejects("dm_orders").join(
            rows.select(F.col("object_id").alias("row_key")), "row_key", "left_anti")
        self._write_parts("dm_orders", merged, touched,
                          {"rejects_dm_orders": still.unionByName(rejects)}, cursors=cursors)
        return RunResult("dm_orders", 0, True)

    def fct_product_sales(self, limit=None, rows: DataFrame | None = None) -> RunResult:
        """Load sales facts from new staged events plus events with open rejects."""
        if rows is None:
            rows, cur = self._staged_since("stg_events", "fct_product_sales", limit, ["id"])
        else:
            cur = self.wh.cursor("dds:fct_product_sales") or [0, 0]
        ready = self._ready("fct_product_sales", self.SALES_PARENTS)
        if cur is None and ready is None:
            self._release()
            return RunResult("fct_product_sales")
        rows = self._with_ready(rows, "stg_events", "id", ready, "event_id")
        items, malformed = dim.sales_items(self._keep_parsed(rows.drop("load_batch"),
                                                             "event_value"))
        accepted, rejects = dim.sales_rows(items, self.read("dm_orders"), self.read("dm_products"))
        target = self.read("fct_product_sales")
        # Facts already stored for these events (a replay) are not inserted again.  The
        # batch's id range is pushed into the fact scan, so Parquet statistics skip the
        # row groups of other batches instead of reading all facts.
        lo, hi = rows.agg(F.min("id"), F.max("id")).first()
        stored = (target.where(F.col("event_id").between(lo if lo is not None else 0,
                                                         hi if hi is not None else -1))
                  .join(rows.select(F.col("id").alias("event_id")).distinct(),
                        "event_id", "left_semi"))
        fresh = accepted.join(stored.select("event_id", "item_pos"),
                              ["event_id", "item_pos"], "left_anti")
        # Open rejects: the earlier ones not retried now, plus this run's.
        kept = self.rejects("fct_product_sales").join(
            rows.select(F.col("id").alias("event_id")), "event_id", "left_anti")
        all_rejects = kept.unionByName(rejects).unionByName(malformed)
        self._commit_dds("fct_product_sales",
                         {"fct_product_sales": fresh.select(*target.columns),
                          "rejects_fct_product_sales": all_rejects},
                         cur or self.wh.cursor("dds:fct_product_sales"),
                         appends=["fct_product_sales"],
                         parents=[t for t, _ in self.SALES_PARENTS.values()])
        return RunResult("fct_product_sales", 0, True)

    def dm_couriers(self, limit=None) -> RunResult:
        rows, cur = self._staged_since("stg_couriers", "dm_couriers", limit, ["object_id"])
        if cur is None:
            return RunResult("dm_couriers")
        accepted, rejects = dim.courier_rows(self._keep_parsed(rows))
        merged = merge_dimension(self.read("dm_couriers"), accepted, "courier_id", self.buckets)
        self._commit_dds("dm_couriers", {"dm_couriers": merged,
                                         "rejects_dm_couriers": rejects}, cur,
                         appends=["rejects_dm_couriers"])
        return RunResult("dm_couriers", 0, True)

    def order_couriers(self, limit=None) -> RunResult:
        """Write the courier of each order's newest delivery onto the order.

        Deliveries whose order or courier is unknown wait and are tried again.
        """
        rows, cur = self._staged_since("stg_deliveries", "order_couriers", limit, ["object_id"])
        waiting = self.read("waiting_couriers")
        if cur is None and not self.wh.exists("waiting_couriers"):
            return RunResult("order_couriers")
        newest = latest_per_key(
            dim.latest_delivery_per_order(self._keep_parsed(rows)).select(*waiting.columns)
            .unionByName(waiting), "order_key", ["update_ts", "object_id"])
        newest = self._keep(found_flag(newest, self.read("dm_couriers"), "courier_id",
                                       "courier_id", "_known"))
        orders = self.read("dm_orders").select(
            "order_key", "order_month", F.col("courier_id").alias("_courier"),
            F.struct("courier_ts", "courier_key").alias("_stored"))
        value = F.struct(F.when(F.col("_known"), F.col("courier_id")).alias("courier_id"),
                         F.col("update_ts").alias("courier_ts"),
                         F.col("object_id").alias("courier_key"))
        place = F.struct(F.col("_new.courier_ts"), F.col("_new.courier_key"))
        changed = (F.col("_stored.courier_ts").isNull() | (place > F.col("_stored"))
                   | ((place == F.col("_stored"))
                      & ~F.col("_new.courier_id").eqNullSafe(F.col("_courier"))))
        updates = self._keep(newest.select("order_key", value.alias("_new"))
                             .join(orders, "order_key").where(changed)
                             .select("order_key", "order_month", "_new"))
        # Only months holding an order to change are rewritten.
        touched = sorted(r["p"] for r in updates.select(
            F.coalesce(F.col("order_month"), F.lit(NO_PART)).alias("p")).distinct().collect())
        if cur is None and not touched:
            self._release()
            return RunResult("order_couriers")
        current = self.wh.read_parts("dm_orders", touched, STORED["dm_orders"])
        updated = current.join(updates.select("order_key", "_new"), "order_key", "left")
        for c in ("courier_id", "courier_ts", "courier_key"):
            updated = updated.withColumn(c, F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}"))
                                         .otherwise(F.col(c)))
        still = (newest.join(orders.select("order_key", F.lit(True).alias("_loaded")),
                             "order_key", "left")
                 .where(F.col("_loaded").isNull() | ~F.col("_known")).select(*waiting.columns))
        self._write_parts("dm_orders", updated.select(*current.columns), touched,
                          {"waiting_couriers": still},
                          cursors={} if cur is None else {"dds:order_couriers": cur})
        return RunResult("order_couriers", 0, True)

    def fct_deliveries(self, limit=None) -> RunResult:
        rows, cur = self._staged_since("stg_deliveries", "fct_deliveries", limit, ["object_id"])
        ready = self._ready("fct_deliveries", self.DELIVERY_PARENTS)
        if cur is None and ready is None:
            self._release()
            return RunResult("fct_deliveries")
        rows = self._keep_parsed(self._with_ready(rows, "stg_deliveries", "object_id", ready,
                                                  "row_key"))
        accepted, rejects = dim.delivery_rows(rows, self.read("dm_orders"), self.read("dm_couriers"))
        still = self.rejects("fct_deliveries").join(
            rows.select(F.col("object_id").alias("row_key")), "row_key", "left_anti")
        target = self.read("fct_deliveries")
        fresh = accepted.join(target.select("delivery_id"), "delivery_id", "left_anti")
        numbered = assign_surrogate_ids(fresh, "delivery_id", max_id(target), self.buckets)
        self._commit_dds("fct_deliveries", {"fct_deliveries": numbered.select(*target.columns),
                                            "rejects_fct_deliveries": still.unionByName(rejects)},
                         cur or self.wh.cursor("dds:fct_deliveries"),
                         appends=["fct_deliveries"],
                         parents=[t for t, _ in self.DELIVERY_PARENTS.values()])
        return RunResult("fct_deliveries", 0, True)

    def run_dds(self, limit: int | None = None, time_field: str = "update_ts") -> bool:
        """One run of the nine dimensional tasks in parent-first order; True if any changed."""
        changed = False
        for task in DDS_TASKS:
            fn = getattr(self, task)
            res = fn(limit, time_field) if task == "dm_orders" else fn(limit)
            changed = changed or res.changed
        return changed

    # -- marts ------------------------------------------------------------------------------
    MART_PARENTS = {"dm_settlement_report": ("fct_product_sales", "dm_orders", "dm_restaurants"),
                    "dm_courier_ledger": ("fct_deliveries", "dm_orders", "dm_couriers")}

    def load_settlement_report(self) -> DataFrame:
        sales = marts.order_sales(self.read("fct_product_sales"), self.read("dm_orders"))
        return self._replace_mart("dm_settlement_report",
                                  marts.settlement_report(sales, self.read("dm_restaurants")))

    def load_courier_ledger(self) -> DataFrame:
        deliveries = marts.order_deliveries(self.read("fct_deliveries"), self.read("dm_orders"))
        return self._replace_mart("dm_courier_ledger",
                                  marts.courier_ledger(deliveries, self.read("dm_couriers")))

    def _replace_mart(self, mart: str, rows: DataFrame) -> DataFrame:
        return self.wh.replace(mart, rows, {f"mart:{mart}": self._parents(self.MART_PARENTS[mart])})

    def refresh_mart(self, mart: str) -> bool:
        """Compute a mart anew if a table it reads was written since; True if so."""
        if self.wh.cursor(f"mart:{mart}") == self._parents(self.MART_PARENTS[mart]):
            return False
        {"dm_settlement_report": self.load_settlement_report,
         "dm_courier_ledger": self.load_courier_ledger}[mart]()
        return True

    # -- whole runs -----------------------------------------------------------------------------
    def full_load(self, parallel: bool = True) -> None:
        """Staging, the dimensional layer and both marts, parents first.

        Loads that do not depend on each other run as concurrent Spark jobs (one
        thread each), in phases that keep parents before children; commits are
        serialised by the warehouse.
        """
        if not parallel:
            self.run_staging()
            self.run_dds()
            self.load_settlement_report()
            self.load_courier_ledger()
            return
        phases = [
            [lambda t=t: self.stage_by_id(t) for t in ID_WORKFLOWS]
            + [lambda k=k: self.stage_documents(k) for k in DOC_TABLES]
            + [self.stage_couriers, self.stage_deliveries],
            [self.dm_users, self.dm_restaurants, self.dm_timestamps, self.dm_couriers],
            [self.dm_products, self.dm_orders],
            [self.fct_product_sales, self.order_couriers],
            [self.fct_deliveries],
            [self.load_settlement_report, self.load_courier_ledger],
        ]
        for phase in phases:
            run_together(phase)

    def row_counts(self, tables) -> DataFrame:
        rows = [(t, self.read(t).count()) for t in tables]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
