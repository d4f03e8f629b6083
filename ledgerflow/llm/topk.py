"""Exact top-k inner products from an impact-ordered index, score at a time.

Each block of vectors keeps, for every dimension, its members in segments of equal quantised
value.  A query takes the segments in order of falling impact (what the segment adds to a score
at least) and adds each to its members' sums.  Sums bound the scores from both sides; the search
stops once the bounds prove that few members can still be among the k best, and these are
rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEVELS = 16
FOUND = "query_id long, query_hash long, vec_id long, score long"


class ImpactIndex:
    """One block of integer vectors (rows of ``vectors``)."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low = vectors.min(axis=0)
        self.high = vectors.max(axis=0)
        self.width = (self.high - self.low) // LEVELS + 1
        levels = (vectors - self.low) // self.width
        # Members of segment (dimension, level) are members[starts[d, l]:starts[d, l + 1]].
        self.members = [np.argsort(column, kind="stable") for column in levels.T]
        self.starts = np.array([np.searchsorted(column, np.arange(LEVELS + 1), sorter=order)
                                for column, order in zip(levels.T, self.members, strict=True)])
        bottom = np.arange(LEVELS) * self.width[:, None]
        span = (self.high - self.low)[:, None]
        self.rise = np.minimum(bottom, span)                          # least value above low
        self.fall = np.maximum(span - bottom - self.width[:, None] + 1, 0)   # least below high

    def search(self, query: np.ndarray, k: int, skip: int, few: int = 128) \
            -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to the smaller id, without rows whose id is skip."""
        weight = np.abs(query)[:, None]
        impact = weight * np.where(query[:, None] >= 0, self.rise, self.fall)
        most = np.minimum(impact + weight * (self.width[:, None] - 1),
                          weight * (self.high - self.low)[:, None])
        filled = np.diff(self.starts, axis=1) > 0
        order = np.argsort(-impact, axis=None, kind="stable")
        order = order[(filled & (impact > 0)).ravel()[order]]
        sums = np.zeros(len(self.ids), np.int64)
        sums[self.ids == skip] = np.iinfo(np.int64).min // 2
        pending = np.where(filled, most, 0)
        error = (weight * (self.width[:, None] - 1)).ravel()
        k = min(k, len(sums))
        done = 0
        for stop in [len(order) * part // 8 for part in (3, 4, 5, 6, 7, 8)]:
            for segment in order[done:stop].tolist():
                d, level = divmod(segment, LEVELS)
                sums[self.members[d][self.starts[d, level]:self.starts[d, level + 1]]] += \
                    impact[d, level]
            pending.ravel()[order[done:stop]] = 0
            done = stop
            # A score lies between its sum and its sum plus what any dimension may still add.
            slack = np.maximum(pending.max(axis=1), error).sum()
            least = np.partition(sums, len(sums) - k)[len(sums) - k]
            possible = np.flatnonzero(sums + slack >= least)
            if len(possible) <= few:
                break
        possible = possible[self.ids[possible] != skip]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def _matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    out = np.zeros((len(vectors), dimensions), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, the floor of ``scale`` times each component.

    Rows without an id, without a vector, or with a null or non-finite component are left out;
    exact repeats of a row count once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
            .distinct())


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 16_384,
          query_rows: int = 1024) -> DataFrame:
    """The k vectors with the largest inner product with each query, except its own id.

    ``vectors`` and ``queries`` come from ``quantised``.  Every group of queries meets every block
    of vectors in a task of bounded size; only k rows per query and block leave it.  Vectors of
    different lengths are compared as if filled up with zeros.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("d")).first()
    blocks = max(1, ceil(sizes["n"] / block_rows))
    groups = max(1, ceil(queries.count() / query_rows))
    dimensions = max(1, sizes["d"] or 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)).cast("int")
    left = vectors.select("*", deal(blocks).alias("block"), every(groups).alias("part"))
    right = queries.select("*", F.xxhash64("v").alias("query_hash"), deal(groups).alias("part"),
                           every(blocks).alias("block"))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(rows) and len(asked):
            index = ImpactIndex(rows["vec_id"].to_numpy(), _matrix(rows["v"], dimensions))
            matrix = _matrix(asked["v"], dimensions)
            for vec_id, digest, query in zip(asked["vec_id"], asked["query_hash"], matrix,
                                             strict=True):
                ids, scores = index.search(query, k, vec_id)
                out.append(pd.DataFrame({"query_id": vec_id, "query_hash": digest, "vec_id": ids,
                                         "score": scores}))
        return pd.concat(out) if out else pd.DataFrame(
            {c: pd.Series(dtype="int64") for c in ("query_id", "query_hash", "vec_id", "score")})

    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInPandas(search, FOUND))
    best = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every embedding whose id is divisible by 50, among all others."""
    vectors = quantised(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
