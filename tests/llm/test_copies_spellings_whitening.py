"""Equal texts, spelling variants and whitened vectors against plain versions, on small built rows."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import exact_copies, spelling, whitening

DOCS = "doc_id long, text string, digest string, n long"      # the last two clash with own columns


def plain_copies(rows):
    """Every row's decision, from a dictionary of whole texts."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids))
                  for ids in groups.values() for i in ids)


def decisions(result):
    return sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in result)


def test_equal_texts_are_found_across_runs_and_digests(spark, root):
    # Made up for the test: nulls, blanks, odd spaces, a large group, a long text, repeated rows.
    first = [(i, "one text  of many") for i in range(100, 400)] + [
        (1, None), (2, ""), (3, " "), (4, "\t\n"), (5, "a b"), (6, "a\x0b b"), (7, "a\xa0b"),
        (8, "y" * 200_000), (9, "y" * 200_000), (9, "y" * 200_000), (None, "a b"), (None, "alone")]
    later = [(0, "one text of many"), (10, "alone"), (11, "new")]
    path = f"{root}/docs"
    spark.createDataFrame([(i, t, "x", 0) for i, t in first], DOCS).repartition(3).write.parquet(path)
    got = exact_copies.exact_copies(spark, path, root).collect()
    assert decisions(got) == plain_copies(first)
    assert sum(r["kept"] for r in got) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
                                               for _, t in first})
    # More files arrive: the stream reads only those and still knows the texts before them.
    spark.createDataFrame([(i, t, "x", 0) for i, t in later], DOCS).write.mode("append").parquet(path)
    both = first + later
    assert decisions(exact_copies.exact_copies(spark, path, root).collect()) == plain_copies(both)
    # Even where different texts share a digest, whole texts decide.
    weak = exact_copies.exact_copies(spark, path, f"{root}/weak", lambda t: F.substring(t, 1, 1))
    assert decisions(weak.collect()) == plain_copies(both)


def test_no_texts_give_no_decisions(spark, root):
    spark.createDataFrame([], DOCS).write.parquet(f"{root}/docs")
    assert exact_copies.exact_copies(spark, f"{root}/docs", root).collect() == []


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 7))) for _ in range(400)}
    counts = {w: rng.choice([3, 3, 6, 7, 20, 200]) for w in words}
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()],
                                  "word string, n long, near string, part int")
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root_of(w):
        return root_of(form[w]) if form[w] else w

    got = {r["word"]: (r["n"], r["n_near"], r["form"], r["root"], r["form_n"])
           for r in spelling.variants(table).collect()}
    assert got == {w: (n, len(near[w]), form[w], root_of(w), counts.get(form[w]))
                   for w, n in counts.items()}
    # Small blocks, each searched for the words of all blocks, find the same.
    small = {r["word"]: r["n_near"] for r in spelling.near_words(table, block_words=30).collect()}
    assert small == {w: len(v) for w, v in near.items() if v}


def test_vocabulary_equals_counting_in_one_place(spark):
    # Made up for the test: capitals, accents, marks inside runs, short words, repeated rows.
    rows = [(i, "Garden ÉCOLES garden's Straße four stone-WALLS Übermut " * (i % 3)) for i in range(300)]
    rows += [(7, rows[7][1]), (301, None), (302, ""), (303, "garden" * 10 + " "), (None, "garden")]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            run = run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run
            want[run] += len(run) >= 5
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long")
    got = {r["word"]: r["n"] for r in spelling.vocabulary(docs).collect()}
    assert got == {w: n for w, n in want.items() if n >= 3}
    assert list(spelling._runs("two words " * 50, most=30)) == ["two", "words"] * 50
    assert spelling.variants(spelling.vocabulary(docs.where("false"))).collect() == []


def test_whitened_vectors_equal_a_full_decomposition(spark, root):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 1, .5])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 6, "x"), (902, [float("nan")] * 6, "x"), (903, [], "x"),
           (904, [float("inf")] + [0.0] * 5, "x")]
    copies = [(1000 + i, rows[0][1], "x") for i in range(50)] + [(0, rows[0][1], "x"), (None, [1.0], "x")]
    table = spark.createDataFrame(rows + odd + copies, "vec_id long, embedding array<double>, x string")
    got = whitening.whitened(table, root, components=4).toPandas()
    used = [(i, v + [0.0] * (6 - len(v))) for i, v, _ in rows + copies]
    x = np.floor(64 * np.array([v for _, v in used])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((len(fit) * x - fit.sum(0)) ** 2).sum(1)
    for component in range(4):
        part = got[got.component == component + 1]
        signed = np.sort(part.whitened)
        assert min(np.abs(signed - np.sort(s * want[:, component])).max() for s in (1, -1)) < 1e-9
        assert sorted(part.deviation) == sorted(deviation) and set(part.n) == {len(fit)}
        assert np.allclose(part.explained, values[::-1][component] / values.sum())
    assert got.identity_error.max() < 1e-9


def test_vectors_without_variance_give_no_components(spark, root):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(9)], "vec_id long, embedding array<float>")
    assert whitening.whitened(table, f"{root}/same").collect() == []
    assert whitening.whitened(table.limit(0), f"{root}/none").collect() == []


def test_close_eigenvalues_are_told_apart():
    q = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    values = np.array([5.0] * 10 + [1 + 1e-9 * i for i in range(20)] + [.1] * 10)
    matrix = q @ np.diag(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-12
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14
