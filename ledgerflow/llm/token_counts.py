"""Token counts of whole texts, without keeping ids.

Texts reach the tokenizer in Arrow functions, as batches of about equal size in characters; a
text longer than a batch is cut between two words, where no token can span.  Only lengths leave
the function.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ledgerflow.llm.text import UnitMemory, encoded, read_texts, spaced_units, whole_texts

COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@lru_cache(maxsize=2)
def _lengths(tokenizer_json: str) -> tuple[UnitMemory, Callable[[str], list[str]]]:
    """The memory of unit lengths, and how texts are cut: first at special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    around = re.compile(f"({'|'.join(map(re.escape, special))})")

    def units(text: str) -> list[str]:
        parts = around.split(text) if any(token in text for token in special) else [text]
        return [unit for part in parts for unit in spaced_units(part)]

    return UnitMemory(lambda units: map(len, tokenizer.encode_batch_fast(
        units, add_special_tokens=False)), max_units=1_000_000), units


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of ``tokenizers``; the driver reads
    it and ships its text, whose size is that of the vocabulary.  Repeated rows are counted each,
    null and empty texts have 0 tokens, other columns than ``doc_id`` and ``text`` are ignored,
    and a null ``doc_id`` stays null.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        memory, units = _lengths(shipped.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            totals = [0] * len(texts)
            for i, lengths in encoded(texts, units, memory):
                totals[i] += sum(lengths)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(totals, pa.int64()),
                pa.array([n > limit for n in totals], pa.bool_()),
            ], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return whole_texts(docs).mapInArrow(count, COUNTS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents by the byte-level BPE vocabulary of 50,257 ids."""
    return token_counts(read_texts(spark, folder),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
