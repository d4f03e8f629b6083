"""Byte-level BPE encoding and decoding in two tiers.

Most pre-tokens of a text are themselves in the vocabulary: a minimal perfect hash finds their
id in one probe.  The others are merged from single bytes, lowest rank first, with a heap over a
linked list of byte ranges.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import SPACE, UnitMemory, encoded, read_texts, spaced_units, whole_texts

# The split pattern published with the vocabulary, \s written out as Unicode White_Space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
           rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
_MASK = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys fill exactly n slots.

    Keys are dealt into small buckets; each bucket, largest first, looks for a displacement that
    sends all its keys to free slots.  A bucket of one key simply names the slot it gets.
    """

    def __init__(self, keys: list[bytes]):
        self.size = max(1, len(keys))
        self.buckets = self.size // 4 + 1
        dealt: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            dealt[h % self.buckets].append((h, i))
        self.displacement = [0] * self.buckets
        self.index = [-1] * self.size
        by_size = sorted(range(self.buckets), key=lambda b: -len(dealt[b]))
        free = None
        for b in by_size:
            if not dealt[b]:
                break
            if len(dealt[b]) == 1:
                free = free or iter([s for s, i in enumerate(self.index) if i < 0])
                slot = next(free)
                self.displacement[b] = -slot - 1
                self.index[slot] = dealt[b][0][1]
                continue
            d = 0
            while True:
                slots = [self._slot(h, d) for h, _ in dealt[b]]
                if len(set(slots)) == len(slots) and all(self.index[s] < 0 for s in slots):
                    break
                d += 1
            self.displacement[b] = d
            for slot, (_, i) in zip(slots, dealt[b], strict=True):
                self.index[slot] = i

    def _slot(self, h: int, d: int) -> int:
        return (((h ^ (d * 0x9E3779B97F4A7C15)) * 0xD6E8FEB86659FD93 & _MASK) >> 20) % self.size

    def find(self, key: bytes) -> int:
        """The index ``key`` has if it is one of the keys; any index or -1 if it is not."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displacement[h % self.buckets]
        return self.index[-d - 1 if d < 0 else self._slot(h, d)]


class ByteBPE:
    """Encoder and decoder for a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.whole = PerfectHash(self.tokens)
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.split = regex.compile(PATTERN).findall

    @classmethod
    def from_text(cls, text: str) -> ByteBPE:
        """``text``: one token a line, base64 and rank."""
        pairs = (line.split() for line in text.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        i = self.whole.find(piece)
        if i >= 0 and self.tokens[i] == piece:
            return [self.ids[i]]
        return self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent ranges whose joint bytes rank lowest, leftmost first, to the end."""
        n, rank = len(piece), self.ranks.get
        after = list(range(1, n + 2))    # start of the following range
        before = list(range(-1, n))      # start of the preceding one
        alive = [True] * n
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            if not alive[i] or (j := after[i]) >= n or after[j] != end:
                continue
            alive[j] = False
            after[i] = end
            if end < n:
                before[end] = i
                far = after[end]
                if (r := rank(piece[i:far])) is not None:
                    heappush(heap, (r, i, far))
            if (p := before[i]) >= 0 and (r := rank(piece[p:end])) is not None:
                heappush(heap, (r, p, end))
        return [self.ranks[piece[i:after[i]]] for i in range(n) if alive[i]]

    def encode_units(self, units: list[str]) -> Iterator[bytes]:
        """Ids of each unit as little-endian unsigned 32-bit integers."""
        seen: dict[str, list[int]] = {}
        for unit in units:
            ids: list[int] = []
            for piece in self.split(unit):
                if piece not in seen:
                    seen[piece] = self.encode_piece(piece.encode())
                ids += seen[piece]
            yield pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> tuple[ByteBPE, UnitMemory]:
    codec = ByteBPE.from_text(vocabulary)
    return codec, UnitMemory(codec.encode_units, max_units=1_000_000)


def encode_documents(docs: DataFrame, ranks_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    With ``keep_ids`` the ids come too, as the binary column ``ids`` (little-endian unsigned
    32-bit).  Repeated rows are encoded each; null and empty texts have no tokens and the digests
    of no bytes; other columns than ``doc_id`` and ``text`` are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text("ascii"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, memory = _codec(shipped.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first in range(0, len(texts), 500):
                part = texts[first:first + 500]
                ids: list[list[bytes]] = [[] for _ in part]
                for i, values in encoded(part, spaced_units, memory):
                    ids[i].append(b"".join(values))
                joined = [b"".join(x) for x in ids]
                columns = [
                    batch.column("doc_id").slice(first, len(part)).cast(pa.int64()),
                    pa.array([len(x) // 4 for x in joined], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in joined]),
                    pa.array([hashlib.sha256(codec.decode(x)).hexdigest() for x in joined]),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array(joined, pa.binary()))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return whole_texts(docs).mapInArrow(encode, DIGESTS + (", ids binary" if keep_ids else ""))


def document_ids_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' ids and of the text decoded from them."""
    return encode_documents(read_texts(spark, folder),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
