"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so token labels come first: a word or word beginning that
stands in toxic texts far more often than chance allows, in ever different surroundings, is
labelled toxic there.  (Copies of one text repeat its surroundings and so count once.)  The field
learns from these tokens; its forward-backward marginals, found for every token of every text,
give the offending spans and, through two sums calibrated on the document labels, the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import UnitMemory, bare_units, encoded, read_texts, whole_texts

BUCKETS = 1 << 18
FEATURES = 6                # the word, its first 4 to 7 letters, and a constant
THRESHOLD = 0.7
CORE, MARGIN = 64, 16       # tokens more than MARGIN away no longer change a marginal
SCORED = ("doc_id long, held_out boolean, score double, predicted int, toxic_tokens long,"
          " spans string")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[int]:
    """Hashed features of a token; marks around it and case do not count."""
    word = _EDGES.sub("", word).lower()
    return [1 + crc32(f"{n}{word[:n]}".encode()) % (BUCKETS - 1) if len(word) >= n else 0
            for n in (4, 5, 6, 7)] + [1 + crc32(f"={word}".encode()) % (BUCKETS - 1), 0]


def token_labels(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """1 for tokens of toxic texts that hold a feature typical of toxic texts, else 0.

    ``found``: features of all tokens, one text after another; ``toxic``: their texts' labels.
    """
    word = found[:, 4].astype(np.int64)
    around = np.roll(word, 1) * BUCKETS + np.roll(word, -1)
    context = (around * 2 + toxic).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    bad, every = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for own in found[:, :5].T:
        _, first = np.unique(own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ context,
                             return_index=True)
        every += np.bincount(own[first], minlength=BUCKETS)
        bad += np.bincount(own[first], toxic[first], BUCKETS).astype(np.int64)
    every = np.maximum(every, 1)
    share = max(toxic.mean(), 1e-3)
    rate = np.clip(bad / every, 1e-9, 1 - 1e-9)
    evidence = every * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate)
                                                                          / (1 - share + 1e-9)))
    typical = (rate > 0.9) & (evidence > np.log(np.count_nonzero(bad) + 1) + 3)
    typical[0] = False
    return (typical[found].any(axis=1) & (toxic == 1)).astype(np.int8)


def marginals(emission: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each column's tokens (rows in text order).

    ``emission``: log-odds of the toxic state from each token alone; ``moves``: log weights of
    the steps clean-clean, clean-toxic, toxic-clean, toxic-toxic.  Everything is kept as the ratio
    of the two states, so no step needs rescaling.
    """
    stay, enter, leave, keep = np.exp(moves)
    odds = np.exp(np.clip(emission, -30, 30))
    ahead, behind = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (enter + ahead[t - 1] * keep) / (stay + ahead[t - 1] * leave)
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * behind[t + 1]
        behind[t] = (leave + after * keep) / (stay + after * enter)
    both = ahead * behind
    return both / (1 + both)


def fit_field(found: np.ndarray, labels: np.ndarray, steps: int = 80,
              most_windows: int = 6000) -> tuple[np.ndarray, ...]:
    """Weights of the features and of the steps between states, by gradient ascent.

    Learns from windows around toxic tokens, ``most_windows`` of them at most, and from three
    times as many others.
    """
    length = 15
    rng = np.random.default_rng(7)
    room = max(1, len(labels) - length)
    near = np.clip(np.flatnonzero(labels) - rng.integers(0, length, int(labels.sum())), 0, room - 1)
    near = rng.permutation(near)[:most_windows]
    starts = np.concatenate([near, rng.integers(0, room, 3 * len(near) + 100)])
    at = np.minimum(starts + np.arange(length)[:, None], len(labels) - 1)
    rows, truth = found[at], labels[at].astype(float)
    weights, moves = np.zeros(BUCKETS), np.zeros(4)
    grown, grown_moves = np.full(BUCKETS, 1e-2), np.full(4, 1e-2)
    pairs = np.array([((1 - truth[:-1]) * (1 - truth[1:])).mean(), ((1 - truth[:-1])
                     * truth[1:]).mean(), (truth[:-1] * (1 - truth[1:])).mean(),
                      (truth[:-1] * truth[1:]).mean()])
    for _ in range(steps):
        guess = marginals(weights[rows].sum(axis=2), moves)
        slope = np.bincount(rows.ravel(), np.repeat((truth - guess).ravel(), FEATURES), BUCKETS)
        slope -= 0.05 * weights
        grown += slope ** 2
        weights += 0.5 * slope / np.sqrt(grown)
        a, b = guess[:-1], guess[1:]
        slope = pairs - np.array([((1 - a) * (1 - b)).mean(), ((1 - a) * b).mean(),
                                  (a * (1 - b)).mean(), (a * b).mean()])
        grown_moves += slope ** 2
        moves += 0.1 * slope / np.sqrt(grown_moves)
    return weights, moves


def token_chances(emissions: list[np.ndarray], moves: np.ndarray) -> list[np.ndarray]:
    """Marginals for whole texts at once: all are cut into overlapping windows side by side."""
    gap = np.full(1, -30.0)                     # a surely clean token parts the texts
    line = np.concatenate([x for e in emissions for x in (gap, e)] + [gap])
    windows = -(-len(line) // CORE)
    padded = np.full(windows * CORE + 2 * MARGIN, -30.0)
    padded[MARGIN:MARGIN + len(line)] = line
    cut = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)[::CORE].T
    chances = marginals(np.ascontiguousarray(cut), moves)[MARGIN:MARGIN + CORE].T.ravel()
    ends = np.cumsum([len(e) + 1 for e in emissions])
    return [chances[end - len(e):end] for e, end in zip(emissions, ends, strict=True)]


def totals(chances: Iterable[np.ndarray]) -> np.ndarray:
    """What a document's score rests on: expected toxic tokens (damped), the surest token, 1."""
    return np.array([(np.log1p(p.sum()), p.max(), 1.0) if len(p) else (0.0, 0.0, 1.0)
                     for p in chances]).reshape(-1, 3)


def fit(rows: list[tuple[str, int]], known: dict[int, int]) -> dict | None:
    """The model for whole texts with labels 0 or 1; None when either label is missing.

    ``known``: how many labelled texts there are of each label, so that scores are not biased by
    how many of them were picked.
    """
    if len({label for _, label in rows}) < 2:
        return None
    memory = UnitMemory(lambda units: [features(u) for u in units], max_units=1 << 40)
    texts = [text for text, _ in rows]
    parts: list[list[list[int]]] = [[] for _ in rows]
    for i, values in encoded(texts, bare_units, memory):
        parts[i].extend(values)
    found = [np.array(p, np.int32).reshape(-1, FEATURES) for p in parts]
    sizes = [len(f) for f in found]
    truth = np.array([label for _, label in rows])
    line = np.concatenate(found)
    if not len(line):
        return None
    weights, moves = fit_field(line, token_labels(line, np.repeat(truth, sizes)))
    sums = totals(token_chances([weights[f].sum(axis=1) for f in found], moves))
    shown = np.bincount(truth, minlength=2)
    weight = np.array([known[0] / shown[0], known[1] / shown[1]])[truth]
    weight /= weight.mean()
    beta = np.zeros(3)
    for _ in range(50):                        # Newton steps for a lightly damped logistic fit
        p = 1 / (1 + np.exp(-sums @ beta))
        slope = sums.T @ (weight * (truth - p)) - 0.1 * beta
        bend = (sums * (weight * p * (1 - p))[:, None]).T @ sums + 0.1 * np.eye(3)
        beta += np.linalg.solve(bend, slope)
    return {"weights": weights.astype(np.float32), "moves": moves, "beta": beta}


@lru_cache(maxsize=2)
def _emissions(weights: bytes) -> UnitMemory:
    table = np.frombuffer(weights, np.float32)
    return UnitMemory(lambda units: (float(table[features(u)].sum()) for u in units))


def held_out() -> Column:
    """Whether a document's labels are kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most_toxic: int = 600,
          most_clean: int = 900) -> dict | None:
    """Fit on at most so many different labelled texts, picked by a hash of the text.

    Labels of held-out documents and null labels teach nothing.
    """
    known = (whole_texts(docs).where(~held_out()).withColumn("hash", F.xxhash64("text"))
             .join(labels.where("toxic is not null")
                   .select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rows = []
    for label, most in ((1, most_toxic), (0, most_clean)):
        own = known.where(F.col("toxic") == label)
        # Copies share a hash, so hashes alone tell how far so many different texts reach.
        hashes = own.select("hash").distinct().orderBy("hash").limit(most).collect()
        if hashes:
            near = own.where(F.col("hash") <= hashes[-1]["hash"]).select("hash", "text").distinct()
            rows += [(r["text"], label) for r in near.orderBy("hash", "text").limit(most).collect()]
    return fit(sorted(rows), counts)


def score_texts(texts: list[str], model: dict | None) -> tuple[np.ndarray, list[int], list[str]]:
    """Score, number of toxic tokens and their spans (code points, end exclusive) of each text."""
    scores, counts, spans = np.zeros(len(texts)), [0] * len(texts), [""] * len(texts)
    if not model:
        return scores, counts, spans
    memory = _emissions(model["weights"].tobytes())
    for first in range(0, len(texts), 500):
        part = texts[first:first + 500]
        values: list[list[float]] = [[] for _ in part]
        for i, found in encoded(part, bare_units, memory):
            values[i].extend(found)
        chances = token_chances([np.array(v) for v in values], model["moves"])
        scores[first:first + 500] = 1 / (1 + np.exp(-totals(chances) @ model["beta"]))
        for i, p in enumerate(chances, first):
            if len(p) and p.max() >= 0.5:
                marked = set(np.flatnonzero(p >= 0.5).tolist())
                counts[i], spans[i] = len(marked), toxic_spans(texts[i], marked)
    return scores, counts, spans


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text, 0 to 1, and name its toxic spans.

    Null texts are empty and score as texts without toxic tokens do; without texts of both labels
    every score is 0.  Repeated rows are scored each; ``lang``, ``source`` and ``doc_id`` play no
    part in a score.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts, spans = score_texts(batch.column("text").to_pylist(), shipped.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("held_out"),
                 pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                 pa.array(counts, pa.int64()), pa.array(spans, pa.string())],
                names=["doc_id", "held_out", "score", "predicted", "toxic_tokens", "spans"])

    return whole_texts(docs).withColumn("held_out", held_out()).mapInArrow(score, SCORED)


def toxic_spans(text: str, marked: set[int]) -> str:
    """``start:end`` of the marked tokens, comma-joined."""
    out, at = [], 0
    for i, unit in enumerate(bare_units(text)):
        at = text.index(unit, at)
        if i in marked:
            out.append(f"{at}:{at + len(unit)}")
        at += len(unit)
    return ",".join(out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity_scores(read_texts(spark, folder), labels)


def clean_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``threshold``."""
    shipped = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [text or "" for text in part.column("text").to_pylist()]
                scores, _, _ = score_texts(texts, shipped.value)
                yield part.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)
