"""What the text operators share: reading tables, whole-text batches and repeated words.

Every tokenizer used here cuts a text at white space before it merges anything, so a text's
tokens are those of its *units*: a word with the one space before it, the marks that follow a
word of plain Latin letters, or a run of spaces.
Natural text repeats its units constantly; each Python worker therefore encodes a unit once and
remembers the answer, in a memory of bounded size that lives as long as the worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode White_Space, which the tokenizers' patterns mean by \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters followed by white space, the end, or a mark that never joins them (an apostrophe can).
_PLAIN = rf"[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^{SPACE}.,;:!?*&%$#@=+/()\"-])"
_UNITS = re.compile(rf" ?{_PLAIN}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
_WORDS = re.compile(rf"{_PLAIN}|[^{SPACE}]+")
# Special tokens, which may stand inside a text, hold no white space but do hold marks.
_WHOLE_UNITS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
_WHOLE_WORDS = re.compile(rf"[^{SPACE}]+")
_SAFE_CUT = re.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """``doc_id`` and the whole ``text`` of a table; a null text reads as empty."""
    return whole_texts(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))


def whole_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def spaced_units(text: str) -> list[str]:
    """Units that keep their leading space, for tokenizers that encode it."""
    return (_WHOLE_UNITS if "<|" in text else _UNITS).findall(text)


def bare_units(text: str) -> list[str]:
    """Units without white space, for tokenizers that drop it."""
    return (_WHOLE_WORDS if "<|" in text else _WORDS).findall(text)


def safe_pieces(text: str, max_chars: int) -> Iterator[str]:
    """Cut a long text before a single space between two words, where no token can span.

    A stretch without such a place stays whole, whatever its length.
    """
    start = 0
    while len(text) - start > max_chars:
        cut = _SAFE_CUT.search(text, start + max_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class UnitMemory(dict):
    """Unit -> encoded value; misses are encoded together, about ``max_units`` are kept.

    Units met early are kept, as they tend to be the common ones.  A batch that finds few of its
    units here, as when the language changes, starts the memory anew.  A worker serves one operator
    after another, so only the memory used last keeps its units.
    """

    used: UnitMemory | None = None

    def __init__(self, encode: Callable[[list[str]], Iterable], max_units: int = 250_000,
                 max_chars: int = 64):
        super().__init__()
        self.encode, self.max_units, self.max_chars = encode, max_units, max_chars

    def learn(self, units: Iterable[str]) -> None:
        """Make every unit of the batch available."""
        if UnitMemory.used is not self:
            if UnitMemory.used is not None:
                UnitMemory.used.clear()
            UnitMemory.used = self
        wanted = set(units)
        new = [u for u in wanted if u not in self]
        if len(self) >= self.max_units and len(new) > 0.8 * len(wanted):
            self.clear()
            new = list(wanted)
        self.update(zip(new, self.encode(new), strict=True))

    def forget(self, units: Iterable[str]) -> None:
        """After their batch, drop long units, which hardly ever return, and all above the bound."""
        for unit in units:
            if len(unit) > self.max_chars:
                self.pop(unit, None)
        while len(self) > self.max_units:
            self.popitem()                # the unit learnt last
        pa.default_memory_pool().release_unused()


def byte_batches(texts: Iterable[str], max_chars: int) -> Iterator[list[tuple[int, str]]]:
    """Pieces of whole texts, as (text index, piece), in batches of about equal size."""
    batch, held = [], 0
    for i, text in enumerate(texts):
        for piece in safe_pieces(text, max_chars):
            if held and held + len(piece) > max_chars:
                yield batch
                batch, held = [], 0
            batch.append((i, piece))
            held += len(piece)
    if batch:
        yield batch


def encoded(texts: list[str], split: Callable[[str], list[str]], memory: UnitMemory,
            max_chars: int = 1_000_000) -> Iterator[tuple[int, Iterator]]:
    """For each piece in turn: the index of its text, and its units' values in order."""
    for batch in byte_batches(texts, max_chars):
        pieces = [(i, split(piece)) for i, piece in batch]
        memory.learn(unit for _, units in pieces for unit in units)
        for i, units in pieces:
            yield i, map(memory.__getitem__, units)
        memory.forget({u for _, units in pieces for u in units if len(u) > memory.max_chars})
