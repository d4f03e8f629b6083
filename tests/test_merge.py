import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import merge as M


def test_latest_and_first_per_key_use_explicit_order(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("k", 3, "c"), ("j", 1, "x")],
                               "key string, seq int, v string")
    last = {r["key"]: r["v"] for r in M.latest_per_key(df, "key", ["seq"]).collect()}
    first = {r["key"]: r["v"] for r in M.first_per_key(df, "key", ["seq"]).collect()}
    assert last == {"k": "c", "j": "x"} and first == {"k": "a", "j": "x"}


def test_upsert_latest_keeps_stored_id(spark):
    target = spark.createDataFrame([("u1", "old", 7), ("u2", "keep", 8)],
                                   "key string, name string, id bigint")
    batch = spark.createDataFrame([("u1", "mid", 1, None), ("u1", "new", 2, None),
                                   ("u3", "fresh", 1, None)],
                                  "key string, name string, seq int, id bigint")
    out = M.upsert_latest(target, batch.drop("seq").withColumn("seq", F.lit(0))
                          .drop("seq"), "key", ["name"], keep_from_target=["id"])
    got = {r["key"]: (r["name"], r["id"]) for r in out.collect()}
    assert got["u2"] == ("keep", 8)
    assert got["u1"][1] == 7
    assert got["u3"] == ("fresh", None)


def test_insert_ignore_first_row_wins_and_replay_adds_nothing(spark):
    target = spark.createDataFrame([], "key string, courier string, seq int")
    batch = spark.createDataFrame([("d1", "c1", 1), ("d1", "c2", 2)],
                                  "key string, courier string, seq int")
    once = M.insert_ignore(target, batch, "key", ["seq"])
    twice = M.insert_ignore(once, batch, "key", ["seq"])
    assert [tuple(r) for r in twice.collect()] == [("d1", "c1", 1)]


def test_upsert_columns_null_overwrites_and_others_keep_first(spark):
    target = spark.createDataFrame([], "key string, name string, first_seen int")
    batch = spark.createDataFrame([("p", "a", 1, 1), ("p", None, 2, 2)],
                                  "key string, name string, first_seen int, seq int")
    out = M.upsert_columns(target, batch, "key", ["seq"], listed=["name"]).collect()
    assert [tuple(r) for r in out] == [("p", None, 1)]


def test_update_from_lookup_sets_null_and_never_inserts(spark):
    target = spark.createDataFrame([("o1", "x"), ("o2", "y")], "k string, c string")
    lookup = spark.createDataFrame([("o1", None), ("o9", "z")], "k string, c string")
    out = M.update_from_lookup(target, lookup, "k", "c", F.col("c"))
    assert sorted(tuple(r) for r in out.collect()) == [("o1", None), ("o2", "y")]


def test_append_rows_keyed_fails_and_keyless_keeps_repeats(spark):
    target = spark.createDataFrame([], "k string")
    batch = spark.createDataFrame([("a",), ("a",)], "k string")
    assert M.append_rows(target, batch).count() == 2
    with pytest.raises(M.KeyViolation):
        M.append_rows(target, batch, keys=["k"])


def test_surrogate_ids_are_distinct_stable_and_above_start(spark):
    keys = spark.range(0, 500).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"))
    a = {r["k"]: r["id"] for r in M.assign_surrogate_ids(keys, "k", 100, 7).collect()}
    b = {r["k"]: r["id"] for r in M.assign_surrogate_ids(keys, "k", 100, 7).collect()}
    assert a == b
    assert len(set(a.values())) == 500 and min(a.values()) == 101 and max(a.values()) == 600


def test_merge_dimension_keeps_ids_and_numbers_new_keys(spark):
    target = spark.createDataFrame([(1, "a", "A"), (2, "b", "B")], "id bigint, k string, v string")
    rows = spark.createDataFrame([("b", "B2"), ("c", "C")], "k string, v string")
    out = {r["k"]: (r["id"], r["v"]) for r in M.merge_dimension(target, rows, "k", 4).collect()}
    assert out == {"a": (1, "A"), "b": (2, "B2"), "c": (3, "C")}
