from pyspark.sql import functions as F

from ledgerflow.storage import Warehouse


def test_state_round_trips_awkward_text(spark, root):
    wh = Warehouse(spark, root)
    value = {"path": "a'b\\c\"d", "ts": "2024-01-01 00:00:00.5"}
    wh.commit(cursors={"w": value})
    again = Warehouse(spark, root)
    assert again.cursor("w") == value and again.version == 1


def test_uncommitted_folder_is_invisible(spark, root):
    wh = Warehouse(spark, root)
    wh.replace("t", spark.range(3))
    wh.write_folder("t", spark.range(100))  # written, never committed
    assert Warehouse(spark, root).read("t").count() == 3


def test_append_adds_a_folder_and_replace_swaps_content(spark, root):
    wh = Warehouse(spark, root)
    wh.append("t", spark.range(2))
    wh.append("t", spark.range(2, 5))
    assert sorted(r[0] for r in wh.read("t").collect()) == [0, 1, 2, 3, 4]
    wh.replace("t", spark.range(1).select(F.lit(7).cast("bigint").alias("id")))
    assert [r[0] for r in Warehouse(spark, root).read("t").collect()] == [7]


def test_partitioned_merge_rewrites_only_touched_months(spark, root):
    import datetime as dt
    import json

    from ledgerflow.plans.pipeline import WarehouseLoads
    from ledgerflow.schemas import SOURCES

    def doc(oid, date, status):
        # Made-up order documents for this test.
        return json.dumps({"_id": oid, "date": date, "update_ts": date, "final_status": status})

    t1, t2 = dt.datetime(2023, 3, 2), dt.datetime(2023, 3, 3)
    first = spark.createDataFrame([("o1", t1, doc("o1", "2023-01-05 10:00:00", "OPEN")),
                                   ("o2", t1, doc("o2", "2023-02-10 10:00:00", "OPEN"))],
                                  SOURCES["order_docs"])
    # The second version of o1 carries another placing date; it must not leave a copy behind.
    second = spark.createDataFrame([("o1", t2, doc("o1", "2023-03-01 10:00:00", "CLOSED"))],
                                   SOURCES["order_docs"])
    loads = WarehouseLoads(spark, Warehouse(spark, root), "/nonexistent")
    loads.stage_documents("orders", source=first)
    february = loads.wh.parts("stg_orders")["2023-02"]
    loads.stage_documents("orders", source=first.unionByName(second))
    rows = {r["object_id"]: (r["order_month"], json.loads(r["object_value"])["final_status"])
            for r in loads.read("stg_orders").collect()}
    assert rows == {"o1": ("2023-03", "CLOSED"), "o2": ("2023-02", "OPEN")}
    assert loads.wh.parts("stg_orders")["2023-02"] == february
    assert loads.wh.parts("stg_orders")["2023-01"] == []


def test_written_rows_take_the_shape_of_the_table_they_create(spark, root):
    from ledgerflow.plans.merge_views import write_conformed

    rows = spark.createDataFrame([(1, "gold", None)], "id int, name string, bonus_percent double")
    got = write_conformed(spark, root, "stg_ranks", {"a": rows, "b": rows.drop("bonus_percent")})
    assert {(r["source"], r["bonus_percent"], r["min_payment_threshold"]) for r in got.collect()} \
        == {("a", None, 0), ("b", 0, 0)}
    assert Warehouse(spark, root).read("stg_ranks").count() == 2
