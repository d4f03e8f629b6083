"""Archives by round trip, vector search by brute force, on small built rows."""

import hashlib
import random
from base64 import b32encode
from math import floor

from ledgerflow.llm import topk, warc


def test_archives_round_trip(spark, root):
    pages = [(1, "http://a/", "<p>same</p>"), (2, None, "<p>other</p>"), (3, "http://b/ x", None),
             (4, "http://c/", "<p>same</p>"), (4, "http://c/", "<p>same</p>"), (5, "", ""),
             (None, "http://d/", "<p>same</p>"), (9000, "http://e/", "é" * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_archives(table, root, roll_bytes=300)
    assert manifest.where("records > 1").count() < manifest.count()      # archives were rolled
    got = warc.read_archives(manifest, root).collect()
    want = [(i, len((h or "").encode()), b32encode(hashlib.sha1((h or "").encode()).digest())
             .decode(), {4: 1, None: 1, 5: 3}.get(i)) for i, _, h in pages]
    key = lambda row: tuple(map(str, row))
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"])
                   for r in got), key=key) == sorted(want, key=key)
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") for r in got)


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(400)]
    rows += [(400, rows[50][1]), (401, None), (402, [None] * 8), (403, [float("nan")] * 8)]
    vectors = topk.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    exact = {r["vec_id"]: r["v"] for r in vectors.collect()}
    assert len(exact) == 401 and exact[0][0] in (floor(256 * rows[0][1][0]),
                                                 floor(256 * rows[0][1][0]) + 1)
    got = topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), block_rows=100, query_rows=3)
    want = []
    for q in range(0, 401, 50):
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i)
                        for i, v in exact.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got.collect())) == want
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
