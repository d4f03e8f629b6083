"""A Katz back-off model over words, and the probability it gives to every text.

A word's probability after another rests on the pair's Good-Turing discounted count; pairs never
seen back off to the word alone, weighted so that all continuations of a word add up to exactly one.

Texts are held in blocks of some megabytes.  A block asks for the counts of its different words, and
then for those of its different pairs, each at the group of tasks that counts them; so no count
is sent more than once a block, and neither the texts nor the model are ever whole in a task.
``fit`` writes the same model as tables, for use apart from scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read_texts, whole_texts
from ledgerflow.session import new_run_root

END = 1                      # the hash that stands for the end of a text, and its start
DISCOUNTED = 5               # counts up to this are discounted
BLOCK_BYTES = 16 << 20       # text in a block, and for each group of words or pairs
FREQUENT = 1000              # a word that is more than this part of all has its pairs dealt out
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
MESSAGES = "block long, bucket int, a binary, b binary, c binary, d binary, e binary, f binary"
_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int32()),
                    *((c, pa.binary()) for c in "abcdef")])
SUMS = ", ".join(f"s{i} double" for i in range(1, DISCOUNTED + 3))
COUNTED = f"block long, bucket int, a binary, b binary, before long, {SUMS}"
TOTALS, PARTS = -1, -2       # in place of a block: totals of a group, parts of a frequent word
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
          " base_score double, score double")

# Equal words are found by the sum of their bytes' values times powers of an odd number, which
# running sums give for all words of a text at once; only different words are then hashed singly.
_WINDOW, _LONG = 1 << 20, 1 << 12
_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) for b in range(256)], np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _powers(base: int) -> np.ndarray:
    steps = np.full(_WINDOW + _LONG, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(int(_A)), _powers(pow(int(_A), -1, 1 << 64))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0,
                      F.lit(False))


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * _B
    return keys ^ (keys >> np.uint64(31))


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by its end, and how many each text has."""
    texts = texts.cast(pa.large_string())
    _, edges, data = texts.buffers()
    edges = np.frombuffer(edges, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    # A word begins after white space or with its text, and ends likewise.
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    starts = np.flatnonzero(word & (edge[:-1] | ~np.r_[False, word[:-1]]))
    ends = np.flatnonzero(word & (edge[1:] | ~np.r_[word[1:], False])) + 1
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(data), _WINDOW):
        x, y = np.searchsorted(starts, (first, first + _WINDOW))
        part = _VALUES[data[first:first + _WINDOW + _LONG]]
        sums = np.r_[np.uint64(0), np.cumsum(part * _UP[:len(part)], dtype=np.uint64)]
        at, to = starts[x:y] - first, np.minimum(ends[x:y] - first, len(part))
        hashes[x:y] = _mixed((sums[to] - sums[at]) * _DOWN[at])
    whole = data.tobytes()
    digest = lambda i: xxhash.xxh3_64_intdigest(whole[starts[i]:ends[i]].lower())
    for i in np.flatnonzero(ends - starts > _LONG):
        hashes[i] = digest(i)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    hashes = np.array([digest(i) for i in first.tolist()], np.uint64)[which]
    sizes = np.diff(np.searchsorted(starts, edges)) + 1
    line = np.full(sizes.sum(), END, np.uint64)
    closing = np.zeros(len(line), bool)
    closing[np.cumsum(sizes) - 1] = True
    line[~closing] = hashes
    return line, sizes


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * _A ^ word) * _B
    return mixed ^ (mixed >> np.uint64(31))


def token_counts(docs: DataFrame, pairs: bool) -> DataFrame:
    """``word`` (and the word ``before`` it) with its count ``c``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, _ = token_hashes(batch.column("text"))
            before = np.r_[np.uint64(END), line[:-1]] if pairs else np.zeros_like(line)
            _, first, n = np.unique(pair_keys(before, line), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before[first].view(np.int64)), pa.array(line[first].view(np.int64)),
                 pa.array(n)], names=["before", "word", "c"])

    return (docs.select("text").mapInArrow(count, "before long, word long, c long")
            .groupBy("before", "word").agg(F.sum("c").alias("c")))


def kept_shares(n: dict[int, int]) -> list[float]:
    """Good-Turing: r counts as (r + 1) n[r+1] / n[r]; the share of r kept, for r from 1."""
    shares = []
    for r in range(1, DISCOUNTED + 1):
        share = (r + 1) * n.get(r + 1, 0) / (r * n[r]) if n.get(r) else 1.0
        # Sparse or copied text can give shares outside (0, 1): take half a count off instead.
        shares.append(share if 0 < share < 1 else (r - 0.5) / r)
    return shares


def discounts(counts: DataFrame) -> Column:
    n = {r["c"]: r["count"] for r in counts.where(F.col("c") <= DISCOUNTED + 1)
         .groupBy("c").count().collect()}
    factor = F.lit(1.0)
    for r, share in enumerate(kept_shares(n), 1):
        factor = F.when(F.col("c") == r, share).otherwise(factor)
    return factor


def fit(train: DataFrame, folder: str) -> dict:
    """Write the model's tables under ``folder`` and return its totals.

    ``words``: ``key``, count ``c``, and ``gain``, the log10 of a word's own probability times the
    back-off weight of what follows it.  ``pairs``: ``key`` and ``gain``, what the pair's own
    probability adds to that.
    """
    spark = train.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = stored(token_counts(train, False).select("word", "c"), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    words = words.withColumn("p", discounts(words) * F.col("c") / max(total, 1))
    unseen = 1 - (words.agg(F.sum("p")).first()[0] or 0.0)
    pairs = stored(token_counts(train, True), "pair-counts")
    pairs = (pairs.withColumn("discount", discounts(pairs))
             .join(words.select("word", "p"), "word")
             .join(words.select(F.col("word").alias("before"), F.col("c").alias("n")), "before")
             .withColumn("q", F.col("discount") * F.col("c") / (F.col("n") + 1)))
    # Where every word has followed, only unknown words are left to back off to.
    weights = pairs.groupBy("before").agg(
        ((1 - F.sum("q")) / F.greatest(1 - F.sum("p"), F.lit(1e-12))).alias("alpha"))
    alpha = F.coalesce("alpha", F.lit(1.0))
    stored(words.join(weights.withColumnRenamed("before", "word"), "word", "left")
           .select(F.col("word").alias("key"), "c", F.log10(F.col("p") * alpha).alias("gain")),
           "words")
    stored(pairs.join(weights, "before").select(
        "before", "word", F.log10(F.col("q") / (F.col("p") * F.col("alpha"))).alias("gain")),
        "pairs")
    return {"tokens": total, "words": distinct, "unseen": float(np.log10(max(unseen, 1e-12)))}


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    size = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, size).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(
        np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _messages(rows: list[tuple], schema: str = MESSAGES) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame([row + (None,) * (len(names) - len(row)) for row in rows], columns=names)


def _ranges(sorted_: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Number and bounds of each stretch between ``edges`` that holds anything."""
    at = np.searchsorted(sorted_, edges)
    for i in np.flatnonzero(at[1:] > at[:-1]):
        yield int(i), at[i], at[i + 1]


def text_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Each block as a row of its own (no ``bucket``) and a row for each group of its words."""
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            number = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            for _, x, y in _ranges(number, np.arange(number[-1] + 2 if len(number) else 1)):
                part = batch.slice(x, y - x)
                line, sizes = token_hashes(part.column("text"))
                words, line = np.unique(line, return_inverse=True)
                held = part.column("held_out").to_numpy(zero_copy_only=False)
                counts = np.bincount(line[np.repeat(~held, sizes)], minlength=len(words))
                ids = part.column("doc_id")
                rows = [(block, None, pack(line.astype(np.uint32)), pack(sizes), pack(held),
                         pack(pc.fill_null(ids, 0).to_numpy()),
                         pack(ids.is_valid().to_numpy(zero_copy_only=False)))]
                at = [*np.searchsorted(words, edges), len(words)]
                rows += [(block, b, pack(np.diff(words[i:j], prepend=np.uint64(0))),
                          pack(counts[i:j]))
                         for b, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)) if i < j]
                yield pa.RecordBatch.from_pandas(_messages(rows), schema=_ARROW)
                block += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       held_out().alias("held_out")).mapInArrow(deal, MESSAGES)


def _totals(counts: np.ndarray) -> tuple:
    """How many counts there are of 1, 2, ... each."""
    return tuple(float((counts == r).sum()) for r in range(1, DISCOUNTED + 2))


def count_words(asked: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Number the words of a group, frequent ones first, and tell each block numbers and counts."""
    words = [np.cumsum(unpack(a, np.uint64), dtype=np.uint64) for a in asked["a"]]
    _, which = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(which, np.concatenate([unpack(b) for b in asked["b"]])).astype(np.int64)
    bucket = int(asked["bucket"].iloc[0])
    number = np.empty(len(counts), np.int64)
    number[np.argsort(-counts, kind="stable")] = np.arange(len(counts)) * buckets + bucket
    rows = [(int(block), bucket, pack(number[own]), pack(counts[own])) for block, own in zip(
        asked["block"], np.split(which, np.cumsum([len(w) for w in words])[:-1]), strict=True)]
    rows.append((TOTALS, bucket, pack(np.array([counts.sum(), (counts > 0).sum(),
                                                *_totals(counts)], np.int64))))
    return _messages(rows)


class Totals:
    """What all tasks know of the model: totals and the shares of small counts that are kept."""

    def __init__(self, tokens: int, words: int, n: list[int]):
        self.tokens, self.words = tokens, words
        self.kept = np.array(kept_shares(dict(enumerate(map(int, n), 1))))
        small = np.arange(1, DISCOUNTED + 1)
        self.unseen = max(((1 - self.kept) * small * n[:DISCOUNTED]).sum() / tokens
                          if tokens else 1.0, 1e-12)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The probability of words by themselves."""
        return discounted(counts, self.kept) / max(self.tokens, 1)

    def frequent(self, counts: np.ndarray) -> np.ndarray:
        return counts * FREQUENT > self.tokens


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    return counts * np.r_[1.0, kept, 1.0][np.minimum(counts, DISCOUNTED + 1)]


class Block:
    """The texts of a block with the numbers and counts of their words, and their pairs.

    Pairs stand by the group that counts them, then by their first word.
    """

    def __init__(self, rows: pd.DataFrame, totals: Totals, buckets: int):
        body = rows[rows["bucket"].isna()].iloc[0]
        told = rows[rows["bucket"].notna()].sort_values("bucket")
        self.numbers = np.concatenate([unpack(a) for a in told["a"]])
        self.counts = np.concatenate([unpack(b) for b in told["b"]])
        self.line = unpack(body["a"], np.uint32).astype(np.int64)
        self.sizes, self.held = unpack(body["b"]), unpack(body["c"], bool)
        self.ids, self.named = unpack(body["d"]), unpack(body["e"], bool)
        # A text begins after the end of another; the first one's too.
        pairs, which = np.unique(np.r_[self.line[-1], self.line[:-1]] << 32 | self.line,
                                 return_inverse=True)
        before, word = pairs >> 32, pairs & 0xFFFFFFFF
        self.frequent = totals.frequent(self.counts[before])
        key = self.numbers[before].astype(np.uint64) * _A + np.where(
            self.frequent, self.numbers[word], 0).astype(np.uint64)
        bucket = (_mixed(key) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.bucket, self.before, self.word = bucket[order], before[order], word[order]
        self.frequent, self.pair_of = self.frequent[order], place[which]

    def asked(self, block: int, buckets: int) -> pd.DataFrame:
        learnt = np.bincount(self.pair_of[np.repeat(~self.held, self.sizes)],
                             minlength=len(self.word))
        rows = []
        for b, x, y in _ranges(self.bucket, np.arange(buckets + 1)):
            first = x + np.flatnonzero(np.diff(self.before[x:y], prepend=-1))
            before, word = self.before[first], self.word[x:y]
            rows.append((block, b, pack(self.numbers[before]), pack(self.counts[before]),
                         pack(np.diff(first, append=y)), pack(self.numbers[word]),
                         pack(self.counts[word]), pack(learnt[x:y])))
        return _messages(rows)


def count_pairs(asked: pd.DataFrame, totals: Totals) -> pd.DataFrame:
    """Tell each block its pairs' counts and, for pairs never seen, what follows their first word.

    That is how many different words follow 1, 2, ... times, how often the others do, and how likely
    all these words are by themselves.
    """
    column = lambda name: [unpack(x) for x in asked[name]]
    befores, words, sizes = column("a"), column("d"), column("c")
    known, own = np.unique(np.concatenate(befores), return_inverse=True)
    before = np.repeat(own, np.concatenate(sizes))
    _, word = np.unique(np.concatenate(words), return_inverse=True)
    pairs, first, which = np.unique(before << 32 | word, return_index=True, return_inverse=True)
    counts = np.bincount(which, np.concatenate(column("f"))).astype(np.int64)
    share = totals.share(np.concatenate(column("e"))[first])
    add = lambda rows, values=None: np.bincount(
        (pairs >> 32)[rows], None if values is None else values[rows], len(known)).astype(float)
    follow = np.stack([*(add(counts == r) for r in range(1, DISCOUNTED + 1)),
                       add(counts > DISCOUNTED, counts), add(counts > 0, share)])
    often = np.zeros(len(known), bool)
    often[own] = totals.frequent(np.concatenate(column("b")))
    bucket = int(asked["bucket"].iloc[0])
    rows, at, pair_at = [], 0, 0
    for block, n, pairs_of in zip(asked["block"], map(len, befores), sizes, strict=True):
        total = int(pairs_of.sum())
        c = counts[which[pair_at:pair_at + total]]
        new = own[at:at + n][np.unique(np.repeat(np.arange(n), pairs_of)[c == 0])]
        rows.append((int(block), bucket, pack(c), pack(follow[:, new[~often[new]]].T.ravel())))
        at, pair_at = at + n, pair_at + total
    rows.append((TOTALS, bucket, None, None, None, *_totals(counts)))
    rows += [(PARTS, bucket, None, None, int(known[i]), *map(float, follow[:, i]))
             for i in np.flatnonzero(often)]
    return _messages(rows, COUNTED)


def block_scores(block: Block, told: pd.DataFrame, totals: Totals, kept: np.ndarray,
                 often: tuple[np.ndarray, np.ndarray]) -> pd.DataFrame:
    told = told.sort_values("bucket")
    seen = np.concatenate([unpack(a) for a in told["a"]])
    n = block.counts[block.before] + 1
    follow = np.zeros((len(seen), DISCOUNTED + 2))
    new = seen == 0
    rare = np.flatnonzero(new & ~block.frequent)
    # One answer for each first word, in the order of the pairs.
    answer = np.cumsum(np.diff(block.before[rare], prepend=-1) != 0) - 1
    follow[rare] = np.concatenate([unpack(b, float) for b in told["b"]]).reshape(
        -1, DISCOUNTED + 2)[answer]
    common = new & block.frequent
    follow[common] = often[1][np.searchsorted(often[0], block.numbers[block.before[common]])]
    used = (follow[:, :DISCOUNTED] @ (kept * np.arange(1, DISCOUNTED + 1)) + follow[:, -2]) / n
    left = (1 - used) / np.maximum(1 - follow[:, -1], 1e-12)
    alone = np.where(block.counts > 0, totals.share(block.counts), totals.unseen)
    gain = np.log10(np.where(new, left * alone[block.word], discounted(seen, kept) / n))
    base = np.log10((block.counts + 0.1) / (totals.tokens + 0.1 * (totals.words + 1)))
    starts = np.cumsum(block.sizes) - block.sizes
    return pd.DataFrame({
        "doc_id": pd.array(block.ids, "Int64").copy(), "held_out": block.held,
        "n_tokens": block.sizes,
        "n_known": np.add.reduceat((block.counts > 0).astype(np.int64)[block.line], starts),
        "train_tokens": totals.tokens, "base_score": np.add.reduceat(base[block.line], starts),
        "score": np.add.reduceat(gain[block.pair_of], starts),
    }).assign(doc_id=lambda rows: rows["doc_id"].where(block.named))


def katz_scores(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under the model and under smoothed word counts.

    The model learns from documents that are not ``held_out``.  Null and empty texts consist of
    their end alone; repeated rows count and are scored each; other columns are ignored.
    """
    spark, docs = docs.sparkSession, whole_texts(docs)
    folder = new_run_root(spark, "katz")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(3 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BLOCK_BYTES)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    blocks = stored(text_blocks(docs, buckets), "blocks")
    words = stored(blocks.where("bucket is not null").groupBy("bucket").applyInPandas(
        lambda asked: count_words(asked, buckets), MESSAGES), "words")
    tokens, distinct, *n = np.sum(
        [np.zeros(DISCOUNTED + 3, np.int64),
         *(unpack(bytes(r["a"])) for r in words.where(F.col("block") == TOTALS).collect())], axis=0)
    totals = Totals(int(tokens), int(distinct), np.array(n))
    texts = (blocks.where("bucket is null").unionByName(words.where("block >= 0"))
             .groupBy("block"))
    pairs = stored(
        texts.applyInPandas(lambda rows: Block(rows, totals, buckets).asked(
            int(rows["block"].iloc[0]), buckets), MESSAGES)
        .groupBy("bucket").applyInPandas(lambda asked: count_pairs(asked, totals), COUNTED),
        "pairs")
    sums = [F.coalesce(F.sum(c.split()[0]), F.lit(0.0)) for c in SUMS.split(", ")]
    n = pairs.where(F.col("block") == TOTALS).agg(*sums).first()
    kept = np.array(kept_shares({r: int(x) for r, x in enumerate(n[:DISCOUNTED + 1], 1)}))
    parts = sorted(map(tuple, pairs.where(F.col("block") == PARTS).groupBy("before").agg(*sums)
                       .collect()))                    # at most FREQUENT words
    often = (np.array([p[0] for p in parts], np.int64),
             np.array([p[1:] for p in parts], float).reshape(-1, DISCOUNTED + 2))
    return texts.cogroup(pairs.where("block >= 0").select("block", "bucket", "a", "b")
                         .groupBy("block")).applyInPandas(
        lambda rows, told: block_scores(Block(rows, totals, buckets), told, totals, kept, often),
        SCORED)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return katz_scores(read_texts(spark, folder))
