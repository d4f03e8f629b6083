"""Spelling variants: words of a corpus that differ by one letter, grouped under the commonest.

The vocabulary is indexed in both directions.  One edit between two words leaves either the front
or the back half of a word as it was, so a search first matches one half exactly and then extends
the match across the other half, allowing one edit.  Searches move through ranges of suffix ranks
(an FM-index) and never compare words one by one.  The index of one direction is dealt over tasks
by the two letters where its searches start, and large parts are cut into blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import read_texts, whole_texts

_RUN = re.compile("[a-zÀ-ÿ]+")
_GAP = re.compile("[^a-zÀ-ÿ]")
SHORTEST = 5


class SuffixRanks:
    """All suffixes of some different words, each word between delimiters, in sorted order.

    ``search`` extends matches to the left, from a delimiter towards the one before the word.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        letters = sorted(set().union(*self.words))
        self.code = {c: i + 1 for i, c in enumerate(letters)}    # 0 is the delimiter
        suffixes = sorted((w[i:], k, i) for k, w in enumerate(self.words)
                          for i in range(len(w) + 1))
        before = np.array([self.code[self.words[k][i - 1]] if i else 0 for _, k, i in suffixes])
        self.size = len(suffixes) + 1
        # Sorted (letter, rank) pairs: the place of a pair is the rank after a step to the left.
        self.steps = np.sort(before * self.size + np.arange(len(suffixes)))

    def _extend(self, low, high, letter):
        """Ranges of ranks after one more letter on the left."""
        base = letter * self.size
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def search(self, asked: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``asked``, place in ``self.words``) that are one edit apart.

        The last ``exact`` letters of a word must stay as they are.
        """
        longest = max(map(len, asked))
        letters = np.full((len(asked), longest + 1), -1)
        for i, word in enumerate(asked):       # column 0: the delimiter before the word
            letters[i, 0] = 0
            letters[i, 1:len(word) + 1] = [self.code.get(c, -1) for c in word]
        of = np.arange(len(asked))
        left = np.array([len(w) for w in asked])                 # letters still to match
        edge = left - np.array(exact)
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(self.words))
        found, edited = [], (of[:0], left[:0], low[:0], high[:0])
        while len(of) or len(edited[0]):
            # Matches with their one edit behind them go on exactly, up to the delimiter.
            e_of, e_left, e_low, e_high = edited
            e_low, e_high = self._extend(e_low, e_high, letters[e_of, e_left])
            alive = e_low < e_high
            done = alive & (e_left == 0)
            found.append((e_of[done], e_low[done]))
            alive &= ~done
            edited = [(e_of[alive], e_left[alive] - 1, e_low[alive], e_high[alive])]
            # Matches without an edit may take one in the other half, then go on exactly too.
            free = left <= edge[of]
            if free.any():
                edited += self._edits(of[free], left[free], low[free], high[free], letters)
            edited = tuple(np.concatenate(part) for part in zip(*edited, strict=True))
            low, high = self._extend(low, high, letters[of, left])
            alive = (low < high) & (left > 0)
            of, left, low, high = of[alive], left[alive] - 1, low[alive], high[alive]
        pairs = np.unique(np.concatenate([np.stack(f, axis=1) for f in found]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _edits(self, of, left, low, high, letters) -> list[tuple]:
        """The matches after one edit at their next letter."""
        n = len(self.code)
        each = np.repeat(np.arange(len(of)), n)
        letter = np.tile(np.arange(1, n + 1), len(of))
        new_low, new_high = self._extend(low[each], high[each], letter)
        alive = new_low < new_high
        each, letter, new_low, new_high = each[alive], letter[alive], new_low[alive], new_high[alive]
        replaced = (left[each] > 0) & (letter != letters[of[each], left[each]])
        some = left > 0
        return [(of[each], left[each], new_low, new_high),                        # one letter more
                (of[each][replaced], left[each][replaced] - 1, new_low[replaced], new_high[replaced]),
                (of[some], left[some] - 1, low[some], high[some])]                # one letter less


def _flipped(words: list[str]) -> list[str]:
    return [w[::-1] for w in words]


def near_words(words: DataFrame, block_words: int = 20_000) -> DataFrame:
    """Each word's near words: ``word, n_near`` and ``best``, the commonest (ties: the smallest).

    ``words`` has different ``word`` of at least 4 letters, and ``n``.  Words without a near word
    are left out.  Two words are near if one inserted, deleted or replaced letter turns one into
    the other.
    """
    ends = F.array(F.struct(F.lit(False).alias("flipped"), F.right("word", F.lit(2)).alias("part")),
                   F.struct(F.lit(True).alias("flipped"), F.left("word", F.lit(2)).alias("part")))
    placed = words.select("word", "n", F.inline(ends))
    # A part has few keys beside its words; its blocks are searched for all words of the part.
    blocks = (placed.groupBy("flipped", "part")
              .agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks")))
    placed = placed.join(blocks, ["flipped", "part"])
    keys = ["flipped", "part", "block", "share"]
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    indexed = placed.withColumn("block", own).select("*", every.alias("share"))
    asked = placed.withColumn("share", own).select("*", every.alias("block"))
    asked = asked.toDF(*asked.columns)     # columns of its own, beside those of the index

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"word": [], "n_near": [], "n": [], "near": []}
        if len(index) and len(queries):
            flipped = bool(index["flipped"].iloc[0])
            turn = _flipped if flipped else list
            ranks = SuffixRanks(turn(index["word"].tolist()))
            names, counts = turn(ranks.words), dict(zip(index["word"], index["n"], strict=True))
            queries = queries["word"].tolist()
            for start in range(0, len(queries), 2_000):
                some = queries[start:start + 2_000]
                exact = [len(w) // 2 if flipped else len(w) - len(w) // 2 for w in some]
                best: dict[str, list] = {}
                for i, k in zip(*ranks.search(turn(some), exact), strict=True):
                    word, near = some[i], names[k]
                    # A near word with the same back half was already found from the back.
                    if near != word and not (flipped and near.endswith(word[len(word) // 2:])):
                        best.setdefault(word, []).append((-counts[near], near))
                for word, others in best.items():
                    n, near = min(others)
                    for column, value in zip(out, (word, len(others), -n, near), strict=True):
                        out[column].append(value)
        return pd.DataFrame(out, dtype=object)

    found = (indexed.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(search, "word string, n_near long, n long, near string"))
    best = F.min(F.struct((-F.col("n")).alias("minus_n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Each word with the form it is a variant of, and the root of that chain.

    ``words`` has different words with their count ``n``.  A word's form is its commonest near word
    if that is at least ``times`` as common (2 or more), else null; its root is where the forms
    lead.  An empty vocabulary gives no rows.
    """
    words = words.select("word", "n").checkpoint()
    common = -F.col("best.minus_n")
    linked = (words.join(near_words(words), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(common >= times * F.col("n"), F.col("best.word")).alias("form"),
                      F.when(common >= times * F.col("n"), common).alias("form_n")).checkpoint())
    # Every turn doubles the steps taken; counts double at each step, so few turns are needed.
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            break
    return (linked.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))


def _runs(text: str, most: int = 4_000_000) -> Iterator[str]:
    """The letter runs of a text in lower case, a piece of a long text at a time."""
    start = 0
    while len(text) - start > most and (gap := _GAP.search(text, start + most)):
        yield from _RUN.findall(text, start, gap.start())
        start = gap.start()
    yield from _RUN.findall(text, start)


def vocabulary(docs: DataFrame, least: int = 3, slip_every: int = 97) -> DataFrame:
    """Words of at least 5 letters with their count ``n`` in all texts, if it is ``least`` or more.

    Only A to Z are put in lower case.  Where ``slip_every`` divides the checksum of
    ``<doc_id>:<word>``, one letter is left out of that document's word, at the place the checksum
    names: such slips give a corpus without typing errors some to find.  A null text has no words,
    a null id counts as an empty one, and repeated rows count again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            lower = pc.ascii_lower(batch.column("text"))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), lower, strict=True):
                seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(_runs(text.as_py())).items():
                    if len(word) >= SHORTEST:
                        slip = crc32(word.encode(), seed)
                        if slip % slip_every == 0:
                            at = slip % len(word)
                            word = word[:at] + word[at + 1:]
                            if len(word) < SHORTEST:
                                continue
                        total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()),
                                              pa.array(total.values(), pa.int64())], ["word", "n"])

    return (whole_texts(docs).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return variants(vocabulary(read_texts(spark, folder)))
