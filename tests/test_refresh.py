"""Refreshes of touched groups, on a few built rows."""

from pyspark.sql import functions as F

from ledgerflow.plans.refresh import refresh_touched
from ledgerflow.storage import Warehouse


def test_only_touched_groups_are_summed_anew_from_all_their_facts(spark, root):
    facts = spark.createDataFrame([("a", 12, 1), ("a", 12, 2), ("b", 12, 4)], "k string, m int, x int")
    wh = Warehouse(spark, root)
    # A stored value that no sum gives shows which groups were left alone.
    wh.replace("mart", spark.createDataFrame([("a", 12, 1), ("b", 12, 99)], "k string, m int, x long"))
    got = refresh_touched(wh, "mart", facts, facts.where("x = 2"), ["k", "m"],
                          lambda rows: rows.groupBy("k", "m").agg(F.sum("x").alias("x")))
    assert sorted(map(tuple, got.collect())) == [("a", 12, 3), ("b", 12, 99)]
