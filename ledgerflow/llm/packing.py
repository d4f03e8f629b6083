"""Pack documents into as few fixed-size training sequences as possible.

Bulk-synchronous best fit.  Open sequences (by their free room) and pieces (by the room each is
to look for first) are sorted together into ranges; pieces for which no sequence anywhere has room
open new ones, only as many as their total length needs, and each range places its other pieces,
longest first, into the tightest sequence that still holds them.  Sequences return to the next
round with the room they have left, and pieces that lost to others look again.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from math import ceil
from pathlib import Path
from struct import pack
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.text import SPACE, UnitMemory, byte_batches, read_texts, whole_texts
from ledgerflow.session import new_run_root

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_STATE = f"{PIECES.replace('doc_id long', 'doc_id string')}, kind string, free long, sequence_id long, offset long"
_ROW = ["doc_id", "piece", "start", "length", "ids_crc32"]
_NO_PIECE = {"doc_id": None, "piece": 0, "start": 0, "length": 0, "ids_crc32": 0}


@lru_cache(maxsize=2)
def _ids(tokenizer_json: str) -> UnitMemory:
    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(units: list[str]) -> Iterator[bytes]:
        for x in tokenizer.encode_batch_fast(units, add_special_tokens=False):
            yield pack(f"<{len(x)}I", *x.ids)

    return UnitMemory(encode)


# A mark after a letter always starts a new token; white space is what the tokenizer drops.
_MARK = r'([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?*&%$#@=+/()"-])'
_BLANKS = f"[{SPACE.encode().decode('unicode_escape')}]+"


def text_ids(pieces: pa.Array, memory: UnitMemory) -> list[bytes]:
    """The ids of each piece of text, as 32-bit integers.

    Arrow cuts the pieces into units and finds the different ones, so only these are looked up.
    """
    # Special tokens, known by their first two marks, stay as they are written.
    cut = pc.replace_substring_regex(pc.ascii_lower(pieces), _MARK, r"\1 \2")
    cut = pc.if_else(pc.match_substring(pieces, "<|"), pieces, cut)
    # Arrow also takes four control characters for white space, unlike the tokenizer.
    controls = pc.any(pc.match_substring_regex(pieces, "[\x1c-\x1f]")).as_py()
    parts = pc.split_pattern_regex(cut, _BLANKS) if controls else pc.utf8_split_whitespace(cut)
    units = parts.flatten().dictionary_encode()
    names = units.dictionary.to_pylist()
    memory.learn(names)
    values = [memory[name] for name in names]
    memory.forget(names)
    size = np.fromiter(map(len, values), np.int64, len(values)) // 4
    start = np.cumsum(size) - size
    of = units.indices.to_numpy()
    ends = np.cumsum(size[of])
    at = np.repeat(start[of] - ends + size[of], size[of]) + np.arange(ends[-1] if len(ends) else 0)
    ids = np.frombuffer(b"".join(values), np.uint32)[at]
    cuts = np.concatenate([[0], ends])[parts.offsets.to_numpy()]
    return [ids[a:b].tobytes() for a, b in pairwise(cuts.tolist())]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Every document's ids and one ``end_id``, cut into pieces of at most ``capacity`` tokens."""
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    end = pack("<I", end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memory = _ids(shipped.value)
        for batch in (whole.slice(first, 1_000) for whole in batches
                      for first in range(0, whole.num_rows, 1_000)):
            rows: list[tuple] = []
            ids: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
            for held in byte_batches(batch.column("text").to_pylist(), 2_000_000):
                found = text_ids(pa.array([piece for _, piece in held], pa.string()), memory)
                for (i, _), part in zip(held, found, strict=True):
                    ids[i].append(part)
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                whole = b"".join([*parts, end])
                for k, at in enumerate(range(0, len(whole), 4 * capacity)):
                    piece = whole[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, crc32(piece)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=_ROW)

    return whole_texts(docs).mapInArrow(cut, PIECES)


class Gaps:
    """Open sequences by free room, with the tightest fit found by bisection on a bit mask."""

    def __init__(self, capacity: int):
        self.by_room: list[list] = [[] for _ in range(capacity + 1)]
        self.mask = 0

    def add(self, room: int, sequence: int | tuple[int, int]) -> None:
        self.by_room[room].append(sequence)
        self.mask |= 1 << room

    def take(self, least: int) -> tuple | None:
        """The sequence with the least room that is at least ``least``."""
        above = self.mask >> least
        if not above:
            return None
        room = least + (above & -above).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.mask &= ~(1 << room)
        return room, sequence


def fill_range(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place one range's pieces into its open sequences, longest first, tightest fit."""
    gaps = Gaps(capacity)
    is_gap = (rows["kind"] == "gap").to_numpy()
    for room, sequence in zip(rows["free"][is_gap], rows["sequence_id"][is_gap], strict=True):
        gaps.add(int(room), int(sequence))
    pieces = rows[~is_gap].sort_values(["length", *_ROW], ascending=False, kind="stable")
    sequences, offsets = np.full(len(pieces), -1), np.full(len(pieces), -1)
    for i, length in enumerate(pieces["length"].tolist()):
        found = gaps.take(length)
        if found is not None:
            room, sequences[i] = found
            offsets[i] = capacity - room
            if room > length:
                gaps.add(room - length, sequences[i])
    pieces = pieces.assign(kind=np.where(sequences >= 0, "placed", "piece"),
                           sequence_id=sequences, offset=offsets)
    left = [(room, s) for room, held in enumerate(gaps.by_room) for s in held]
    return pd.concat([pieces, pd.DataFrame(
        {"free": [r for r, _ in left], "sequence_id": [s for _, s in left]},
        dtype="int64").assign(kind="gap", offset=-1, **_NO_PIECE)], ignore_index=True)


def aims(lengths: dict[int, int], rooms: dict[int, int], capacity: int) -> list[tuple]:
    """Which share of each length goes where: ``(length, low, high, key, opens)``.

    Best fit played through on counts alone, from the longest pieces down.  The longest pieces open
    sequences, as many as those too long for any room, or all beyond the total room, need by their
    total length.  The others take the tightest rooms, several pieces to a room where they fit, and what is left of a
    room serves shorter ones.  ``key`` names the room as it was at first (``capacity + length`` for
    one beside a piece that opens), so all pieces that share it meet.  Those that find none wait
    (key -1).
    """
    gaps = Gaps(capacity)
    for room, n in rooms.items():
        gaps.add(room, (room, n))
    largest = max(rooms, default=0)
    too_long = sum(length * n for length, n in lengths.items() if length > largest)
    too_much = sum(length * n for length, n in lengths.items()) - sum(r * n for r, n in rooms.items())
    need = ceil(max(too_long, too_much) / capacity)
    out = []
    for length in sorted(lengths, reverse=True):
        n, done = lengths[length], 0
        if need:
            done = min(need, n)
            need -= done
            out.append((length, 0.0, done / n, capacity + length, True))
            gaps.add(capacity - length, (capacity + length, done))
        while done < n and (found := gaps.take(length)):
            room, (key, many) = found
            each = room // length
            placed = min(n - done, many * each)
            full, rest = divmod(placed, each)
            out.append((length, done / n, (done + placed) / n, key, False))
            done += placed
            for left, count in ((room - each * length, full), (room - rest * length, min(rest, 1)),
                                (room, many - full - min(rest, 1))):
                if left and count:
                    gaps.add(left, (key, count))
        if done < n:
            out.append((length, done / n, 1.0, -1, False))
    return out


def pack_pieces(pieces: DataFrame, capacity: int, rows_per_range: int = 50_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0.

    Each round is written to the shared checkpoint folder, so a lost executor costs one round at
    most and the numbers given to sequences stay fixed.  No piece is longer than ``capacity``.
    The driver sees counts per length and per room only, at most ``capacity`` of each.
    """
    spark = pieces.sparkSession
    root = new_run_root(spark, "packing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def sweep(frames: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
        held = list(frames)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        rows = rows.sort_values([*_ROW, "sequence_id"], kind="stable", ignore_index=True)
        opens = rows["opens"].to_numpy(bool)
        first = (turn << 44) + (TaskContext.get().partitionId() << 26)
        opened = rows[opens].assign(kind="placed", offset=0,
                                    sequence_id=first + np.arange(opens.sum()))
        gaps = opened.assign(kind="gap", free=capacity - opened["length"], **_NO_PIECE)
        others = pd.concat([gaps[gaps["free"] > 0], rows[~opens]], ignore_index=True)
        out = pd.concat([opened, fill_range(others, capacity)],
                        ignore_index=True).drop(columns=["key", "opens"])
        yield out.astype({c: "int64" for c in ("start", "length", "ids_crc32", "free",
                                               "sequence_id", "offset")} | {"piece": "int32"})

    # As text, a null id passes through pandas and a long one keeps its digits.
    state = stored(token_state(pieces), "pieces")
    placed = []
    for turn in range(1_000_000):
        counts = (state.where("kind <> 'placed'")
                  .groupBy("kind", F.when(F.col("kind") == "gap", F.col("free"))
                           .otherwise(F.col("length")).alias("size")).count().collect())
        lengths = {r["size"]: r["count"] for r in counts if r["kind"] == "piece"}
        rooms = {r["size"]: r["count"] for r in counts if r["kind"] == "gap"}
        if not lengths:
            break
        aimed_at = aims(lengths, rooms, capacity)
        plan = spark.createDataFrame(
            aimed_at, "length long, low double, high double, key long, opens boolean")
        # A room and the pieces aimed at it meet in one task, unless there are too many of them.
        crowd = Counter(rooms)
        for length, low, high, key, _ in aimed_at:
            crowd[key] += round((high - low) * lengths[length])
        parts = spark.createDataFrame([(key, ceil(n / rows_per_range)) for key, n in crowd.items()],
                                      "key long, parts long")
        share = F.pmod(F.xxhash64(*_ROW, F.lit(turn)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        aimed = (state.where("kind = 'piece'").withColumn("share", share)
                 .join(F.broadcast(plan), "length")
                 .where("share >= low and share < high").select(*state.columns, "key", "opens"))
        gaps = (state.where((F.col("kind") == "gap") & (F.col("free") >= min(lengths)))
                .withColumn("key", F.col("free")).withColumn("opens", F.lit(False)))
        ranges = ceil(sum([*lengths.values(), *rooms.values()]) / rows_per_range)
        part = F.pmod(F.xxhash64(*_ROW, "sequence_id", F.lit(turn)), F.col("parts"))
        dealt = (aimed.union(gaps).join(F.broadcast(parts), "key").withColumn("part", part)
                 .select(*state.columns, "key", "opens", "part"))
        # The last few rows of a large job, and all of a small one, are a single range.
        dealt = dealt.repartitionByRange(ranges, "key", "part") if ranges > 1 else dealt.repartition(1)
        state = stored(dealt.drop("part").mapInPandas(partial(sweep, turn=turn), _STATE),
                       f"round-{turn}")
        placed.append(f"{root}/round-{turn}")
    done = spark.read.schema(state.schema).parquet(*placed) if placed else state
    return done.where("kind = 'placed'").select(
        F.col("doc_id").cast("long").alias("doc_id"), *_ROW[1:], "sequence_id", "offset")


def token_state(pieces: DataFrame) -> DataFrame:
    """Pieces as rows of the packing state, none of them placed."""
    nothing = F.lit(-1).cast("long")
    return pieces.select(
        F.col("doc_id").cast("string").alias("doc_id"), *_ROW[1:], F.lit("piece").alias("kind"),
        nothing.alias("free"), nothing.alias("sequence_id"), nothing.alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return pack_documents(read_texts(spark, folder))


def pack_documents(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Tokenise and pack documents; returns one row per piece.

    Only documents longer than ``capacity`` are cut.  Null and empty texts are their end token
    alone; repeated rows are packed each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)
