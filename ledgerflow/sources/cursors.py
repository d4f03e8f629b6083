"""Cursor scans: which batch each row falls in when a loader reads past a cursor.

A time-cursor loader reads, past the cursor, the ``limit`` oldest rows and then
every further row tied with the last of them, so no row is lost at a batch
edge.  The batch a row lands in therefore depends on every tie group before it.
``ts_cursor_batches`` computes that exactly without a single-task pass:

1. rows are counted per distinct time (one row per time);
2. those times are range-partitioned and sorted, and materialised with
   ``checkpoint()`` so both passes below see identical partitions;
3. per partition (``mapInPandas``), the batch state at the partition's start
   (how many rows the open batch already holds, ``0 <= e < limit``) is mapped
   to the state at its end and the number of batches closed inside - for
   every possible ``e`` at once, in time linear in the partition's rows;
4. the small per-partition tables (``limit`` entries each) are composed in
   partition order on the driver, giving each partition its entry state and
   first batch number, broadcast back as one row per partition;
5. a second per-partition pass numbers each time's batch, and the rows pick up
   their batch by an equi-join on the time.

Equal times always fall in one partition, so a tie never straddles two.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

# Functions of this module run in Python workers (mapInPandas, data source
# readers).  Shipping them by value lets workers run them even where this
# package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _closing_groups(cum_end: np.ndarray, start: int, limit: int) -> list[int]:
    """Indices of the groups that close a batch, for a batch opening at row ``start``."""
    closes, total = [], int(cum_end[-1]) if len(cum_end) else 0
    s = start
    while s < total:
        q = s + limit - 1
        if q >= total:
            break
        g = int(np.searchsorted(cum_end, q, side="right"))
        closes.append(g)
        s = int(cum_end[g])
    return closes


def _transfer(counts: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For each entry state ``e``: the exit state and the batches closed in the partition."""
    cum_end = np.cumsum(counts)
    total = int(cum_end[-1]) if len(cum_end) else 0
    e = np.arange(limit)
    exit_state = e + total
    closed = np.zeros(limit, dtype=np.int64)
    q0 = limit - 1 - e
    inside = q0 < total
    if inside.any():
        g0 = np.searchsorted(cum_end, q0[inside], side="right")
        starts = cum_end[g0]
        memo: dict[int, tuple[int, int]] = {}
        ex = np.empty(len(starts), dtype=np.int64)
        cl = np.empty(len(starts), dtype=np.int64)
        for i, s in enumerate(starts.tolist()):
            if s not in memo:
                chain = _closing_groups(cum_end, s, limit)
                last = int(cum_end[chain[-1]]) if chain else s
                memo[s] = (total - last, 1 + len(chain))
            ex[i], cl[i] = memo[s]
        exit_state[inside] = ex
        closed[inside] = cl
    return exit_state, closed


def _pack(a: np.ndarray) -> bytes:
    return zlib.compress(np.diff(a, prepend=0).astype(np.int64).tobytes())


def _unpack(b: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(b), dtype=np.int64))


def ts_cursor_batches(rows: DataFrame, ts_col: str, limit: int, partitions: int) -> DataFrame:
    """Add ``batch_no`` (0-based) to ``rows``: the batch a tie-extending cursor puts it in."""
    spark: SparkSession = rows.sparkSession
    checkpoint_root(spark)  # the shared folder checkpoint() writes to
    groups = (rows.groupBy(ts_col).agg(F.count(F.lit(1)).alias("n"))
              .repartitionByRange(partitions, ts_col).sortWithinPartitions(ts_col)
              .withColumn("pid", F.spark_partition_id())
              .checkpoint(eager=True))

    def summarise(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        exit_state, closed = _transfer(pdf["n"].to_numpy(dtype=np.int64), limit)
        yield pd.DataFrame({"pid": [int(pdf["pid"].iloc[0])], "exit": [_pack(exit_state)],
                            "closed": [_pack(closed)]})

    tables = groups.mapInPandas(summarise, "pid int, exit binary, closed binary").collect()
    by_pid = {r["pid"]: r for r in tables}
    entry, base, starts = 0, 0, []
    for pid in sorted(by_pid):
        starts.append((pid, entry, base))
        r = by_pid[pid]
        exit_state, closed = _unpack(r["exit"]), _unpack(r["closed"])
        entry, base = int(exit_state[entry]), base + int(closed[entry])
    entries = spark.createDataFrame(starts, "pid int, entry bigint, base bigint")

    def number(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames)
        counts = pdf["n"].to_numpy(dtype=np.int64)
        cum_end = np.cumsum(counts)
        e, b = int(pdf["entry"].iloc[0]), int(pdf["base"].iloc[0])
        first_close = limit - 1 - e
        closes = []
        if len(counts) and first_close < cum_end[-1]:
            g = int(np.searchsorted(cum_end, first_close, side="right"))
            closes = [g] + _closing_groups(cum_end, int(cum_end[g]), limit)
        idx = np.arange(len(counts))
        before = np.searchsorted(np.asarray(closes, dtype=np.int64), idx, side="left")
        yield pd.DataFrame({ts_col: pdf[ts_col].to_numpy(), "batch_no": b + before})

    numbered = (groups.join(F.broadcast(entries), "pid")
                .select(ts_col, "n", "pid", "entry", "base")
                .sortWithinPartitions(ts_col)
                .mapInPandas(number, f"{ts_col} timestamp_ntz, batch_no bigint"))
    return rows.join(numbered, ts_col)
