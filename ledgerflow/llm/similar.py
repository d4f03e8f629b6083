"""Near duplicates: a Jaccard join of word 5-grams by chosen paths.

Each run deals the sets of 5-grams into a tree.  At a node, a set follows the one of its 5-grams
that ranks first under the node's own random order, so two sets stay together with a chance equal
to their similarity.  A bucket that is small enough is compared by brute force; larger ones are
split again, to a fixed depth, where what is still together is compared in blocks.  Runs are
repeated until a pair at the threshold is met with the wanted probability.

Texts with equal sets are compared as one.  A pair met in several runs counts in one bucket only,
the first that both share, so links are counted exactly without ever being listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.text import UnitMemory, encoded, read_texts, whole_texts
from ledgerflow.session import new_run_root

WORDS = 5
DEPTH = 3
SETS = "doc_id long, set_id long, paths array<long>, tokens binary"
MET = "set_id long, root long, links long"
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs until a pair at ``threshold`` met bucket ``depth`` together with chance ``recall``."""
    return ceil(log(1 - recall) / log(1 - threshold ** depth)) if threshold < 1 else 1


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of ``WORDS`` words (of all words, if there are fewer)."""
    if not len(words):
        return words
    n = min(WORDS, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * _A + words[k:len(words) - n + 1 + k]
    return np.unique(mix(total))


def chosen_paths(tokens: np.ndarray, runs: int) -> list[int]:
    """The buckets of a set: for each run, one for each depth."""
    out = []
    for run in range(runs):
        node = np.uint64(run + 1)
        for _ in range(DEPTH):
            least = int(mix((tokens ^ node) * _A).min())
            node = np.uint64((least * int(_B) + int(node)) & (1 << 64) - 1)
            out.append(int(node.astype(np.int64)))
    return out


def shingle_sets(docs: DataFrame, runs: int) -> DataFrame:
    """Each text's set of 5-grams (sorted 32-bit hashes), its id and its buckets.

    Words are what white space parts, in lower case.  An empty text has no set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = UnitMemory(lambda units: map(xxhash.xxh3_64_intdigest, units))
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = part.column("text").to_pylist()
                words: list[list[np.ndarray]] = [[] for _ in texts]
                for i, found in encoded(texts, lambda text: text.lower().split(), memory):
                    words[i].append(np.fromiter(found, np.uint64))
                sets = [shingles(np.concatenate(w)) if w else np.array([], np.uint64)
                        for w in words]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None
                              for s in sets], pa.int64()),
                    pa.array([chosen_paths(s, runs) if len(s) else [] for s in sets],
                             pa.list_(pa.int64())),
                    pa.array([np.unique(s.astype(np.uint32)).tobytes() for s in sets],
                             pa.binary()),
                ], names=["doc_id", "set_id", "paths", "tokens"])

    return whole_texts(docs).mapInArrow(read, SETS)


def buckets(sets: DataFrame, runs: int, small: int) -> DataFrame:
    """``set_id``, ``bucket``, ``n``: where each set is compared, buckets of equal members once."""
    paths = (sets.where("set_id is not null").groupBy("set_id").agg(F.first("paths").alias("p"))
             .select("set_id", F.posexplode("p").alias("at", "node"))
             .select("set_id", F.floor(F.col("at") / DEPTH).alias("run"),
                     (F.col("at") % DEPTH).alias("depth"), "node"))
    groups = (paths.groupBy("node").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("set_id").bitwiseAND((1 << 40) - 1)).alias("s"))
        .where("n > 1").select("node", "n", F.xxhash64("n", "s").alias("bucket")))
    leaf = F.when((F.col("n") <= small) | (F.col("depth") == DEPTH - 1),
                  F.struct("depth", "bucket", "n"))
    return (paths.join(groups, "node").groupBy("set_id", "run").agg(F.min(leaf).alias("leaf"))
            .where("leaf is not null").select("set_id", "leaf.bucket", "leaf.n").distinct())


def compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one bucket, or of two blocks of it: for each set how many, and a common root.

    Links count as many as the other set has copies.  ``side`` tells the blocks apart; a pair of
    two blocks is only looked at across, so that no pair is met twice.
    """
    rows = rows.drop_duplicates(["set_id", "side"]).sort_values("set_id", ignore_index=True)
    sets = [np.frombuffer(t, np.uint32) for t in rows["tokens"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    names, line = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(names), np.int32)
    bucket, side = rows["bucket"].iloc[0], rows["side"].to_numpy()
    across = rows["across"].iloc[0]
    width = max(map(len, rows["shared"]))
    shared = np.array([[*s, *[np.iinfo(np.int64).max] * (width - len(s))]
                       for s in map(sorted, rows["shared"])])
    copies, ids = rows["copies"].to_numpy(), rows["set_id"].to_numpy()
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(rows) - 1):
        own = line[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        both = np.add.reduceat(mark[line[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        mark[own] = 0
        alike = both >= threshold * (sizes[i] + sizes[i + 1:] - both)
        if across:
            alike &= side[i + 1:] != side[i]
        other = np.flatnonzero(alike) + i + 1
        if not len(other):
            continue
        mine = shared[i][shared[i] < np.iinfo(np.int64).max]
        met = (shared[other][:, :, None] == mine).any(axis=1)
        first = mine[met.argmax(axis=1)] == bucket
        links[i] += copies[other[first]].sum()
        links[other[first]] += copies[i]
        for j in other[first].tolist():
            a, b = top(i), top(j)
            root[max(a, b)] = min(a, b)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"set_id": ids[linked], "root": ids[[top(i) for i in linked]],
                         "links": links[linked]}, dtype="int64")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995,
                    small: int = 64, block: int = 1000) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` for every document.

    Two documents are linked when their sets of word 5-grams have a Jaccard similarity of at least
    ``threshold``, checked exactly; ``n_links`` counts the other documents linked to this one, and
    ``class_id`` is the smallest id among all documents reached over links.  Empty and null texts
    are linked to nothing.  Repeated rows are documents of their own, linked to each other.
    """
    spark = docs.sparkSession
    runs = runs_needed(threshold, recall)
    path = f"{new_run_root(spark, 'similar')}/sets"
    shingle_sets(docs, runs).write.parquet(path)
    sets = spark.read.schema(SETS).parquet(path)
    copies = (sets.where("set_id is not null").groupBy("set_id")
              .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc")))
    places = buckets(sets, runs, small).checkpoint()
    shared = places.groupBy("set_id").agg(F.collect_set("bucket").alias("shared"))
    members = (sets.select("set_id", "tokens").join(shared, "set_id")
               .groupBy("set_id").agg(F.first("tokens").alias("tokens"),
                                      F.first("shared").alias("shared"),
                                      F.count("*").alias("copies")))
    # A bucket of several blocks is compared block by block: each block with itself and each other.
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int")
    spread = (places.withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("set_id", "bucket", F.least("own", "with").alias("i"),
                      F.greatest("own", "with").alias("j"), F.col("own").alias("side"),
                      (F.col("own") != F.col("with")).alias("across")))
    met = (spread.join(members, "set_id").groupBy("bucket", "i", "j")
           .applyInPandas(lambda rows: compare(rows, threshold), MET).checkpoint())
    roots = connected_components(met.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("set_id").agg(F.sum("links").alias("links"))
    classes = (copies.join(roots, F.col("set_id") == F.col("node"), "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    least = classes.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    found = (classes.join(least, "root").join(links, "set_id", "left")
             .select("set_id", "class_id",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
             .where("n_links > 0"))
    return (sets.select("doc_id", "set_id").join(found, "set_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_texts(spark, folder))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, with all columns, that have the smallest id of their class.

    Of rows that repeat a document, one stays.  Documents without an id cannot be named as copies
    and stay.
    """
    classes = near_duplicates(docs).where("doc_id is not null and n_links > 0")
    stays, rows = (f"{'_'.join(docs.columns)}_{name}" for name in ("stays", "rows"))  # clash with none
    named = classes.groupBy("doc_id").agg(
        F.min(F.col("class_id") == F.col("doc_id")).alias(stays), F.count("*").alias(rows))
    # Rows are dealt by ``doc_id`` once, for the join and for telling repeated rows apart.
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.lit(0)))
    marked = (docs.join(named.where(~F.col(stays) | (F.col(rows) > 1)), "doc_id", "left")
              .where(F.col(stays).isNull() | F.col(stays)).withColumn(rows, row))
    return marked.where(F.col(stays).isNull() | (F.col(rows) == 1)).select(*docs.columns)
