"""Structured Streaming loads into the warehouse.

Each stream is read with ``readStream`` and written with ``foreachBatch``.
A micro-batch's effect is committed together with its batch id in the
warehouse state, so a micro-batch replayed after a restart from the checkpoint
is recognised and skipped: no row is staged twice or lost.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import staging as stg
from ledgerflow.plans.pipeline import STORED, WarehouseLoads
from ledgerflow.schemas import SOURCES
from ledgerflow.storage import Warehouse


def source_stream(spark: SparkSession, folder: str, table: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of source ``table`` in ``folder``: single files or folders of part files."""
    reader = spark.readStream.schema(SOURCES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


BatchWriter = Callable[[Warehouse, DataFrame, int], None]


def run_stream(stream: DataFrame, root: str, stream_key: str, write: BatchWriter,
               checkpoint: str, stop_after: int | None = None) -> None:
    """Drain ``stream`` into the warehouse at ``root``, one committed unit per micro-batch.

    ``stop_after`` stops the query after that many micro-batches (a restart
    from ``checkpoint`` continues where it stopped).
    """
    spark = stream.sparkSession
    seen = {"n": 0}

    def on_batch(df: DataFrame, batch_id: int) -> None:
        wh = Warehouse(spark, root)  # the committed state, as a restarted process sees it
        if wh.cursor(f"stream:{stream_key}", -1) >= batch_id:
            return  # replay of a committed micro-batch
        write(wh, df, batch_id)
        seen["n"] += 1
        if stop_after is not None and seen["n"] >= stop_after:
            raise _StopStream()

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as exc:  # the stop request surfaces as a query failure
        if stop_after is None or "_StopStream" not in str(exc):
            raise


class _StopStream(RuntimeError):
    pass


def write_outbox_batch(wh: Warehouse, df: DataFrame, batch_id: int) -> None:
    """Stage one micro-batch of outbox events (bodies that are not JSON set aside)."""
    staged, rejects = stg.stage_events(df)
    loads = WarehouseLoads(df.sparkSession, wh, "")
    loads.merge_staged_rows("stg_events", staged, rejects, {"stream:outbox": batch_id})


def write_order_docs_batch(wh: Warehouse, df: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of order versions: a row replaces a stored one only if newer."""
    staged, rejects = stg.stage_documents(df, "orders", "stg_orders")
    loads = WarehouseLoads(df.sparkSession, wh, "")
    loads.merge_staged_documents("stg_orders", staged, rejects, {"stream:order_docs": batch_id})


def stage_outbox_stream(spark: SparkSession, source_dir: str, root: str,
                        files_per_batch: int | None = None, stop_after: int | None = None):
    run_stream(source_stream(spark, source_dir, "outbox_events", files_per_batch), root,
               "outbox", write_outbox_batch, f"{root}/_checkpoints/outbox", stop_after)
    return Warehouse(spark, root)


def stage_order_docs_stream(spark: SparkSession, source_dir: str, root: str,
                            files_per_batch: int | None = None, stop_after: int | None = None):
    run_stream(source_stream(spark, source_dir, "order_docs", files_per_batch), root,
               "order_docs", write_order_docs_batch, f"{root}/_checkpoints/order_docs",
               stop_after)
    return Warehouse(spark, root)


def event_streams(loads: WarehouseLoads, batches: int) -> list[tuple[str, int]]:
    """Paths that cover the staged events in id order, and how many files a micro-batch takes.

    The table has a folder per block of ids.  Neighbouring blocks are streamed together, so that the
    micro-batches stay about ``batches`` in number, however many blocks and files there are.
    """
    folders = loads.wh.folders("stg_events")
    step = max(1, math.ceil(len(folders) / batches))
    groups = [folders[i:i + step] for i in range(0, len(folders), step)]
    each = max(1, batches // max(1, len(groups)))

    def pattern(group: list[str]) -> str:
        shared = os.path.commonprefix(group).rpartition("/")[0]
        return f"{shared}/{{{','.join(folder[len(shared) + 1:] for folder in group)}}}"

    return [(pattern(group) if len(group) > 1 else group[0],
             max(1, math.ceil(len(loads.spark.read.parquet(*group).inputFiles()) / each)))
            for group in groups]


def sales_facts_stream(loads: WarehouseLoads, checkpoint: str, slices: int = 8) -> DataFrame:
    """Sales facts from a stream of staged events while orders arrive in time order.

    Staged events are read as a stream; each micro-batch first loads the next
    slice of staged orders (in store-time order) into the product and order
    dimensions, then turns its events into facts.  Items whose order or product
    is not known yet are kept as rejects and retried by later batches and by a
    final pass once the orders are complete.
    """
    spark = loads.spark
    orders = loads.read("stg_orders")
    bounds = orders.select(F.percentile_approx("update_ts", [i / slices for i in range(1, slices)])
                           .alias("q")).first()["q"] or []
    edges = [str(b) for b in bounds]
    progress = {"slice": 0}

    def load_next_slice():
        i = progress["slice"]
        if i > len(edges):
            return
        ts = F.col("update_ts")
        cond = F.lit(True)
        if i > 0:
            cond = cond & (ts > F.lit(edges[i - 1]).cast("timestamp_ntz"))
        if i < len(edges):
            cond = cond & (ts <= F.lit(edges[i]).cast("timestamp_ntz"))
        part = orders.where(cond)
        loads.dm_products(rows=part)
        loads.dm_orders(rows=part)
        progress["slice"] = i + 1

    # The parts of the staged events are streamed in turn, each with its own checkpoint and
    # replay marker.
    for n, (path, files_per_batch) in enumerate(event_streams(loads, slices)):
        stream = (spark.readStream.schema(STORED["stg_events"])
                  .option("maxFilesPerTrigger", files_per_batch).parquet(path))
        marker = f"stream:sales:{n}"

        def on_batch(df: DataFrame, batch_id: int, marker=marker) -> None:
            if loads.wh.cursor(marker, -1) >= batch_id:
                return
            load_next_slice()
            loads.fct_product_sales(rows=df)
            loads.wh.commit(cursors={marker: batch_id})

        (stream.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", f"{checkpoint}/{n}")
         .trigger(availableNow=True).start().awaitTermination())
    while progress["slice"] <= len(edges):
        load_next_slice()
    # Retry the kept items until a pass changes nothing.
    empty = loads.read("stg_events").limit(0)
    while True:
        before = loads.read("fct_product_sales").count()
        loads.fct_product_sales(rows=empty)
        if loads.read("fct_product_sales").count() == before:
            break
    return loads.read("fct_product_sales")
