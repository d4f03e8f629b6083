"""Whole-text operators against their libraries, brute force and round trips, on small rows."""

import base64
import hashlib
import math
import os
import random
import re

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import (byte_bpe, katz, packing, private_data, similar, syncmers, token_counts,
                            toxicity)

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORDS = "river stone cloud paper light window garden silver morning winter letter music".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "ly"]) for _ in range(n))


# Made up for the tests: nulls, blanks, odd spaces, marks, a special token, a very long text.
TEXTS = [None, "", " ", "It's  fine.\n\nreally\t", "don't***stop", "a<|endoftext|>b <|endoftext|>",

         "naïve Ünïcode 漢字 🙂 x", "x" * 5000, prose(1, 30_000), prose(2, 300), prose(2, 300),
         "a\n\n<|endoftext|> \n b  <|endoftex|>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 0) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, key long")


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids)
                   for i, t in [*enumerate(TEXTS), (None, "no id")]}


def test_ids_equal_the_library_and_decode_to_the_text(docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_documents(docs.where("doc_id is not null"), path,
                                         keep_ids=True).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = [int.from_bytes(row["ids"][i:i + 4], "little") for i in range(0, len(row["ids"]), 4)]
        assert ids == library.encode_ordinary(text)
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_packing_is_gapless_and_close_to_the_bound(docs, spark, tokenizers_dir):
    many = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(100 + i, prose(i, 20 + 37 * i % 900)) for i in range(300)], "doc_id long, text string"))
    pieces = packing.token_pieces(many, f"{tokenizers_dir}/word_bpe_49k.json", 512)
    got = packing.pack_pieces(pieces, 512, rows_per_range=100).toPandas()
    assert len(got) == pieces.count() and got["length"].max() <= 512
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 512
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 512 + 1


def test_fingerprints(docs):
    got = {r["doc_id"]: r for r in syncmers.fingerprints(docs).collect()}
    assert got[9]["fingerprint"] == got[10]["fingerprint"] != got[8]["fingerprint"]
    assert got[10]["near_next"] == 1.0 and got[1]["fingerprint"] == ""
    edited = TEXTS[10][:len(TEXTS[10]) - len(TEXTS[10]) // 2] + TEXTS[9][:len(TEXTS[10]) // 2]
    assert got[10]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_short_texts_differ_though_they_may_hold_no_anchor():
    texts = [f"{a} {b} {c}" for a in WORDS for b in WORDS for c in ("", "x", "small", "large")]
    prints = {syncmers.fingerprint(syncmers.sketch(text)) for text in texts}
    assert len(prints) == len(texts) and "" not in prints
    small, large = map(syncmers.sketch, ("green blue small", "green blue large"))
    assert syncmers.likeness(small, large) == 0 and syncmers.likeness(small, small) == 1


def test_a_paragraph_put_in_or_moved_keeps_the_anchors_around_it():
    words = [str(random.Random(seed).getrandbits(40)) for seed in range(1700)]
    text, more = " ".join(words[:1600]), " ".join(words[1600:])
    middle = len(text) // 2
    longer = f"{text[:middle]} {more} {text[middle:]}"
    assert min(syncmers.likeness(*map(syncmers.sketch, pair))
               for pair in ((text, longer), (longer, text))) > 0.85
    swapped = text[middle:] + text[:middle]
    assert 0.3 < syncmers.likeness(syncmers.sketch(text), syncmers.sketch(swapped)) < 0.8


def test_long_texts_keep_anchors_of_a_shared_passage():
    rng = random.Random(3)
    one, other, passage = (" ".join(str(rng.getrandbits(40)) for _ in range(n))
                           for n in (40_000, 40_000, 400))
    a, b = (syncmers.sketch(f"{text} {passage} {text[::-1]}") for text in (one, other))
    assert len(set(a[0].tolist()) & set(b[0].tolist())) >= 8
    changed = one.replace(" 7", " 8 7", 100)
    assert 0.9 < syncmers.likeness(syncmers.sketch(one), syncmers.sketch(changed)) < 1


def test_every_anchor_of_a_long_text_counts():
    words = [str(random.Random(seed).getrandbits(40)) for seed in range(4000)]
    whole = syncmers.sketch(" ".join(words))
    for place in range(100, 4000, 400):
        other = syncmers.sketch(" ".join([*words[:place], "other", *words[place + 1:]]))
        assert syncmers.fingerprint(other) != syncmers.fingerprint(whole)
        assert 0.99 < syncmers.likeness(whole, other) < 1


def test_near_duplicates_equal_brute_force(spark):
    texts = [None, "", "one two", "one two"]
    for seed in range(12):
        words = prose(seed, 120).split()
        texts.append(" ".join(words))
        for change in range(1, 1 + seed % 6):
            words = [*words]
            words[7 * change] = f"other{seed}{change}"
            texts.append(" ".join(words))

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in texts]
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b)
                 for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for limits in ({}, {"small": 1, "block": 2}):       # also with buckets compared in blocks
        got = {r["doc_id"]: r["n_links"] for r in
               similar.near_duplicates(docs, recall=0.999999, **limits).collect()}
        assert [got[i] for i in range(len(texts))] == links
    kept = {r["doc_id"] for r in similar.one_of_each(docs.union(docs.where("doc_id = 4"))).collect()}
    assert {0, 1, 2, 4} <= kept and 3 not in kept


def test_contexts_find_what_patterns_miss(spark):
    # Phone numbers and cards made up for the test.
    texts = [f"please call me at +1 (212) 555-{1000 + i} today" for i in range(8)]
    texts += ["just call me at 5550199 please", "order number 5550199x is late",
              "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", None]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r for r in private_data.private_data(docs).collect()}
    assert got[8]["spans"] == "phone:16:23" and got[8]["n_phone"] == 0
    assert got[9]["spans"] == "" and got[10]["spans"] == "card:4:23" and got[11]["spans"] == ""
    clean = {r["doc_id"]: r["text"] for r in private_data.redacted(docs).collect()}
    assert clean[0] == "please call me at <phone> today" and clean[11] is None


def test_continuations_of_a_word_add_up_to_one(spark, root):
    docs = spark.createDataFrame([(i, prose(i, 60)) for i in range(60)],
                                 "doc_id long, text string")
    model = katz.fit(docs, root)
    words = {r["key"]: r for r in spark.read.parquet(f"{root}/words").collect()}
    pairs = spark.read.parquet(f"{root}/pairs").collect()
    for before in list(words)[:5]:
        known = {r["word"]: r["gain"] for r in pairs if r["before"] == before}
        # gain(word) holds log p(word) + log alpha(word); alpha(before) follows from its own gain.
        own = spark.read.parquet(f"{root}/word-counts")
        p = {r["word"]: r["p"] for r in own.withColumn(
            "p", katz.discounts(own) * F.col("c") / model["tokens"]).collect()}
        alpha = 10 ** words[before]["gain"] / p[before]
        total = sum(alpha * p[w] * 10 ** known.get(w, 0) for w in p) + alpha * (1 - sum(p.values()))
        assert total == pytest.approx(1)


def test_pairs_seen_once_are_in_the_model(spark, root):
    # Each word of the last text follows its neighbour once; "a", "b" and ends all follow "a".
    texts = ["a b b a a"] * 10 + ["north east south west"]
    model = katz.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), root)
    seen = {p for t in texts for p in zip(["", *t.split()], [*t.split(), ""], strict=True)}
    pairs = spark.read.parquet(f"{root}/pairs").collect()
    words = spark.read.parquet(f"{root}/words").collect()
    assert len(pairs) == len(seen) and model["words"] == len(words) == 7
    assert all(math.isfinite(r["gain"]) for r in pairs + words)


def test_scores_follow_from_the_tables_of_the_model(spark, root):
    # Words both frequent and rare, in texts learnt from and in others.
    rng = random.Random(3)
    texts = [" ".join(w if rng.random() < 0.8 else f"Rare{rng.randrange(900)}"
                      for w in prose(i, 200).split()) for i in range(150)]
    rows = [*enumerate([*TEXTS, *texts]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = katz.fit(docs.where(~katz.held_out()).fillna(""), root)
    words = {r["key"]: r for r in spark.read.parquet(f"{root}/words").collect()}
    pairs = {(r["before"], r["word"]): r["gain"]
             for r in spark.read.parquet(f"{root}/pairs").collect()}
    got = {r["doc_id"]: r for r in katz.katz_scores(docs).collect()}
    assert len(got) == len(rows) and sum(r["held_out"] for r in got.values()) > 5
    for doc_id, text in rows:
        line, _ = katz.token_hashes(pa.array([text or ""]))
        line = [katz.END, *line.view("int64").tolist()]
        gains = [words[w]["gain"] if w in words else model["unseen"] for w in line[1:]]
        gains += [pairs.get(pair, 0) for pair in zip(line, line[1:])]
        counts = [words[w]["c"] if w in words else 0 for w in line[1:]]
        base = [math.log10((c + 0.1) / (model["tokens"] + 0.1 * (model["words"] + 1)))
                for c in counts]
        row = got[doc_id]
        assert row["score"] == pytest.approx(sum(gains))
        assert row["base_score"] == pytest.approx(sum(base))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(counts), sum(c > 0 for c in counts), model["tokens"])


def test_tokens_are_those_of_a_plain_split():
    texts = [*TEXTS, "A\x0bb\x1cc\x85d", "Y" * 3_000_000 + " end", " ab" * 700_000, "É é ab AB Ab"]
    texts = [t or "" for t in texts]
    lower = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in texts]
    words = [w for t in lower for w in (*re.findall(r"[^\x20\x09-\x0D]+", t), None)]
    line, sizes = katz.token_hashes(pa.array(["cut off", *texts])[1:])
    assert sizes.sum() == len(line) == len(words)
    assert len(set(zip(words, line.tolist()))) == len(set(words)) == len(set(line.tolist()))


def test_toxic_texts_are_told_apart(spark):
    # Insults made up for the test.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = prose(i, 80).split()
        if i % 4 == 0:
            for _ in range(4):
                words[rng.randrange(80)] = rng.choice(["numbskull", "dimwit", "blockhead"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert all(got[i]["predicted"] == t for i, _, t in rows) and got[999]["predicted"] == 0
    start, end = map(int, got[0]["spans"].split(",")[0].split(":"))
    assert re.search("numbskull|dimwit|blockhead", rows[0][1][start:end])
    assert toxicity.clean_documents(docs, labels).count() == 301
    none = toxicity.toxicity_scores(docs.limit(0), labels.limit(0))
    assert none.count() == 0


def test_copies_take_no_room_among_the_texts_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda rows, known: (rows, known))
    rows = [(40 * copy + i, prose(i, 20), i % 2) for copy in range(30) for i in range(40)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    learnt, known = toxicity.learn(docs, labels, most_toxic=15, most_clean=50)
    assert len(learnt) == len(set(learnt)) == 15 + 20
    assert set(learnt) <= {r[1:] for r in rows} and sum(toxic for _, toxic in learnt) == 15
    assert known[0] + known[1] == docs.where(~toxicity.held_out()).count()


def test_empty_tables(spark, tokenizers_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert syncmers.fingerprints(none).count() == 0
    assert similar.near_duplicates(none).count() == 0
    assert private_data.private_data(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert katz.katz_scores(none).count() == 0
