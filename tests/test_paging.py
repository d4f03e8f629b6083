import datetime as dt
import json

import pytest
from ledgerflow.plans.staging import stage_api_records
from ledgerflow.sources.paged_api import PageNotArray, page_records

SCHEMA = "fetch_id string, run_date date, load_ts timestamp_ntz, page_offset int, body string"


def _series(fetch_id, n_records, start=0, extra_pages=()):
    """Made-up API answers: pages of 50 records, then an empty page."""
    recs = [{"delivery_id": f"{fetch_id}-{i}", "rate": 5} for i in range(start, start + n_records)]
    pages, t0 = [], dt.datetime(2024, 1, 1)
    for k, off in enumerate(range(0, max(n_records, 1), 50)):
        chunk = recs[off:off + 50]
        if chunk:
            pages.append((fetch_id, t0.date(), t0 + dt.timedelta(seconds=k), off, json.dumps(chunk)))
    end = len(pages) * 50
    pages.append((fetch_id, t0.date(), t0 + dt.timedelta(seconds=len(pages)), end, "[]"))
    for off, body in extra_pages:
        pages.append((fetch_id, t0.date(), t0 + dt.timedelta(seconds=100), off, body))
    return pages


@pytest.mark.parametrize("n", [0, 50, 51, 120])
def test_every_record_read_once(spark, n):
    pages = spark.createDataFrame(_series("f", n), SCHEMA)
    recs = page_records(pages).collect()
    assert len(recs) == n


def test_short_page_does_not_stop_and_pages_after_empty_are_not_read(spark):
    rows = [("f", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, i), off, body)
            for i, (off, body) in enumerate([
                (0, json.dumps([{"delivery_id": "a"}] * 3)),    # short page
                (50, json.dumps([{"delivery_id": "b"}])),
                (100, "[]"),
                (150, json.dumps([{"delivery_id": "never"}])),  # after the empty page
                (200, "not json")])]                            # never read, so no failure
    recs = page_records(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(recs) == 4


def test_a_read_page_that_is_not_an_array_fails(spark):
    rows = [("f", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), 0, '{"oops": 1}'),
            ("f", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 1), 50, "[]")]
    with pytest.raises(PageNotArray):
        page_records(spark.createDataFrame(rows, SCHEMA)).collect()


def test_record_repeated_across_page_edge_is_staged_once_newest_series_wins(spark):
    t = dt.datetime(2024, 1, 1)
    rec = {"delivery_id": "d1", "rate": 4}
    newer = {"delivery_id": "d1", "rate": 5}
    rows = [("s1", t.date(), t, 0, json.dumps([rec])),
            ("s1", t.date(), t + dt.timedelta(seconds=1), 50, json.dumps([rec])),
            ("s1", t.date(), t + dt.timedelta(seconds=2), 100, "[]"),
            ("s2", t.date(), t + dt.timedelta(days=1), 0, json.dumps([newer, {"_id": "", "delivery_id": "d2"}])),
            ("s2", t.date(), t + dt.timedelta(days=1, seconds=1), 50, "[]")]
    staged, rejects = stage_api_records(spark.createDataFrame(rows, SCHEMA), "stg_deliveries")
    got = {r["object_id"]: json.loads(r["object_value"]) for r in staged.collect()}
    assert got == {"d1": newer, "d2": {"_id": "", "delivery_id": "d2"}}
    assert rejects.count() == 0


def test_live_pages_read_in_parallel_strides(spark):
    from pyspark.sql import functions as F

    from ledgerflow.sources.paged_api import ApiPagesDataSource

    # A made-up endpoint holding 120 records; any offset past the end answers [].
    records = [{"_id": f"c{i}", "name": f"Courier {i}"} for i in range(120)]

    def fetch(offset, limit, params):
        return json.dumps(records[offset:offset + limit])

    ApiPagesDataSource.register_fetch("couriers", fetch)
    spark.dataSource.register(ApiPagesDataSource)
    pages = (spark.read.format("api_pages").option("endpoint", "couriers")
             .option("partitions", "3").load()
             .withColumn("fetch_id", F.lit("live")).withColumn("run_date", F.current_date())
             .withColumn("load_ts", F.col("page_offset").cast("timestamp").cast("timestamp_ntz")))
    got = sorted(r["record"] for r in page_records(pages).select(
        F.to_json("record").alias("record")).collect())
    assert got == sorted(json.dumps(r, separators=(",", ":")) for r in records)


def test_bodies_are_parsed_once_for_their_records(spark, tmp_path, capsys):
    spark.createDataFrame(_series("f", 120), SCHEMA).write.parquet(f"{tmp_path}/pages")
    page_records(spark.read.parquet(f"{tmp_path}/pages")).explain()
    parsing = [line for line in capsys.readouterr().out.splitlines() if "parsejson" in line.lower()]
    assert len(parsing) == 1 and "Filter" not in parsing[0]
