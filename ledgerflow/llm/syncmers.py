"""Document fingerprints from closed syncmers.

A window of ``K`` bytes is an anchor when the smallest hash among its ``S``-byte substrings
stands at one of its two edges.  That depends on the window alone, so an edit moves no anchor
outside the windows it touches.  A fingerprint holds every anchor of its text, in text order; two
fingerprints are alike as far as they share anchors in the same order.
"""

from __future__ import annotations

import hashlib
from base64 import b64encode
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read_texts, whole_texts

S, K = 8, 16
ROWS = 1_000      # compared at a time, as fingerprints are longer than their texts
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
          " edited_fingerprint string, near_edited double, near_next double")
_MIX, _FOLD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
Sketch = tuple[np.ndarray, np.ndarray]


def closed_syncmers(data: bytes) -> Sketch:
    """Hash and start of every anchor, in text order.

    A text too short to surely have any is hashed whole, into two of them.
    """
    if len(data) < 2 * K - S:
        whole = hashlib.blake2b(data, digest_size=8).digest() if data else b""
        return np.frombuffer(whole, "<u4"), np.arange(len(whole) // 4)
    raw = np.frombuffer(data, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(raw, S)
    inner = np.ascontiguousarray(windows).view("<u8").ravel() * _MIX
    inner ^= inner >> np.uint64(29)
    inner *= _FOLD
    # Smallest of the K - S + 1 = 9 inner hashes: doubled spans, the last one overlapping.
    least = np.minimum(inner[:-1], inner[1:])
    least = np.minimum(least[:-2], least[2:])
    least = np.minimum(least[:-4], least[4:])
    least = np.minimum(least[:-1], least[1:])
    first, last = inner[:-S], inner[S:]
    at = np.flatnonzero((first == least) | (last == least))
    hashes = (first[at] ^ (last[at] >> np.uint64(17))) * _MIX
    return (hashes >> np.uint64(32)).astype("<u4"), at


def sketch(text: str) -> Sketch:
    """The distinct hashes of all anchors, sorted, and their first positions."""
    hashes, at = closed_syncmers(text.encode())
    distinct, first = np.unique(hashes, return_index=True)
    return distinct, at[first]


def fingerprint(found: Sketch) -> str:
    """The 32-bit hashes of all anchors in text order, in Base64."""
    return b64encode(found[0][np.argsort(found[1])].tobytes()).decode()


def likeness(a: Sketch, b: Sketch) -> float:
    """Share, 0 to 1, of the anchors of both texts that keep their order."""
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    shared, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    ends: list[int] = []      # where the chains of 1, 2, ... anchors end in b, at the earliest
    for at in b[1][j][np.argsort(a[1][i])].tolist():
        if not ends or at > ends[-1]:
            ends.append(at)
        else:
            ends[bisect_left(ends, at)] = at
    return len(ends) / (len(a[0]) + len(b[0]) - len(shared))


def edited(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents sorted by descending id within ranges, each range closed by the next one's head.

    Range bounds are quantiles of the ids, found without reading texts.  Rows that close a range
    have ``closes`` set.  Ids that repeat stay in one range, ordered by text; null ids come last.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(docs.approxQuantile("doc_id", probabilities, 0.2 / ranges))) \
        if ranges > 1 else []
    above = F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"),
                     lambda bound: bound >= F.col("doc_id").cast("double"))
    dealt = docs.withColumn("part", F.when(F.col("doc_id").isNull(), len(bounds) + 1)
                            .otherwise(F.size(above)))
    heads = sorted((r["part"], r["head"]) for r in
                   dealt.groupBy("part").agg(F.max("doc_id").alias("head")).collect())
    if not heads:
        return dealt.withColumn("closes", F.lit(False))
    before = [heads[i - 1][0] for i in range(len(heads))]   # the first follows the last
    # One row per range, so small enough to send to every task.
    table = docs.sparkSession.createDataFrame(
        [(p, h, b) for (p, h), b in zip(heads, before, strict=True)],
        "head_part int, head long, before int")
    closing = (dealt.join(F.broadcast(table), (F.col("part") == F.col("head_part"))
                          & F.col("doc_id").eqNullSafe(F.col("head")))
               .groupBy("before").agg(F.min("text").alias("text"))
               .select(F.lit(None).cast("long").alias("doc_id"), "text",
                       F.col("before").alias("part"), F.lit(True).alias("closes")))
    return (dealt.select("doc_id", "text", "part", F.lit(False).alias("closes")).union(closing)
            .repartition(ranges, "part")
            .sortWithinPartitions("part", "closes", F.col("doc_id").desc_nulls_last(), "text"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and its edited copy, and compare them and the next document.

    The next document is the one with the next smaller id; after the last comes the first.  Null
    texts are empty; an empty text has an empty fingerprint, which is like another empty one only.
    Repeated rows follow each other.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in (whole.slice(first, ROWS) for whole in batches
                      for first in range(0, whole.num_rows, ROWS)):
            rows = []
            for doc_id, text, closes in zip(*(batch.column(c).to_pylist() for c in
                                              ("doc_id", "text", "closes")), strict=True):
                own = sketch(text)
                if waiting:
                    last_id, last, last_sketch = waiting
                    changed = edited(last, text)
                    other = sketch(changed)
                    rows.append((last_id, len(last), hashlib.sha256(changed.encode()).hexdigest(),
                                 fingerprint(last_sketch), fingerprint(other),
                                 likeness(last_sketch, other), likeness(last_sketch, own)))
                waiting = None if closes else (doc_id, text, own)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=[c.split()[0] for c in RESULT.split(",")])

    return with_following(whole_texts(docs), ranges).mapInArrow(compare, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints(read_texts(spark, folder))
