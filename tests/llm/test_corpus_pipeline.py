"""The whole path from documents to packed sequences, and the ids that packing counts."""

import os
import random
from zlib import crc32

import corpus_pipeline
from tokenizers import Tokenizer

from ledgerflow.llm import packing

WORDS = "river stone cloud paper light window garden silver morning winter letter music".split()
FOUL = "zorgish zorgful".split()         # made up for the test: words that only toxic texts hold


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))


def test_every_document_is_dropped_for_a_reason_or_packed(spark, root):
    rng = random.Random(4)
    clean = [(i, prose(rng, 60 if i % 10 else 3000)) for i in range(300)]
    toxic = [(1000 + i, " ".join([prose(rng, 20), *FOUL, prose(rng, 20), *FOUL])) for i in range(150)]
    copies = [(2000 + i, clean[i][1] + " more") for i in range(40)]
    other = [(3000, None), (3001, "write to ann.lee@mail.example.org " + prose(rng, 3000))]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in clean + toxic + copies + other]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(1000 <= i < 2000)) for i, *_ in rows],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert set(packed.doc_id) == {i for i, _ in clean + other}
    assert not packed.duplicated(["doc_id", "piece"]).any()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 2048


def test_pieces_hold_the_ids_of_the_library(spark):
    rng = random.Random(6)
    marks = [*"aB'sTé.,;:<|>1 \t\n\x1c\x85\xa0漢", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", " "]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", prose(rng, 4000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = set()
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for k, start in enumerate(range(0, len(ids), 1000)):
            part = ids[start:start + 1000]
            checksum = crc32(b"".join(x.to_bytes(4, "little") for x in part))
            want.add((i, k, start, len(part), checksum))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    assert {tuple(r) for r in packing.token_pieces(docs, path, 1000).collect()} == want
