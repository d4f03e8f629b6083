"""Fetch runs against the live courier API, logged page by page and staged only when complete.

A run asks an endpoint for pages by offset until the first empty answer.  Runs are independent, so
they are spread over executors; the order in which their records count is that of their start
times, whichever is fetched first.  Every answer is stored with its run's id and date, its offset
and its time, so a run can be looked into later and is never fetched twice.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.pipeline import RunResult, WarehouseLoads
from ledgerflow.sources.paged_api import PAGE_SIZE

# Requests are made by Python workers; shipped by value, they run where this package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOGGED = ("fetch_id string, run_date date, load_ts timestamp_ntz, page_offset int, body string,"
          " error string")
LOOKBACK_DAYS = 7
# (run, offset, limit) -> the text of the answer; ``run`` is the row of the run as a dictionary.
Ask = Callable[[dict, int, int], str]


def with_parameters(runs: DataFrame, table: str) -> DataFrame:
    """Add the query parameters of each run, a map ``params``, for the endpoint of ``table``."""
    if table == "stg_couriers":
        params = F.create_map(F.lit("sort_field"), F.lit("id"))
    else:
        since = F.date_format(F.date_sub("run_date", LOOKBACK_DAYS), "yyyy-MM-dd HH:mm:ss")
        params = F.create_map(F.lit("from"), since)
    return runs.withColumn("params", params)


def http_api(url: str, headers: dict[str, str], timeout: float = 60) -> Ask:
    """Ask a live endpoint; a refused or broken request raises, which fails its run."""
    def ask(run: dict, offset: int, limit: int) -> str:
        query = urlencode({**dict(run["params"]), "offset": offset, "limit": limit})
        with urlopen(Request(f"{url}?{query}", headers=headers), timeout=timeout) as answer:
            return answer.read().decode("utf-8")

    return ask


def fetch_pages(run: dict, ask: Ask) -> Iterator[dict]:
    """All answers of one run, up to the first that is empty or wrong."""
    first, offset = datetime.now(), 0
    while True:
        page = {"fetch_id": run["fetch_id"], "run_date": run["run_date"], "page_offset": offset,
                "load_ts": run["started"] + (datetime.now() - first if offset else timedelta(0)),
                "body": None, "error": None}
        try:
            page["body"] = ask(run, offset, PAGE_SIZE)
            items = json.loads(page["body"])
            if not isinstance(items, list):
                page["error"] = "the answer is not a JSON array"
        except Exception as error:          # whatever went wrong belongs to this run alone
            page["error"] = f"{type(error).__name__}: {error}"
        yield page
        if page["error"] or not items:
            return
        offset += PAGE_SIZE


def fetch_runs(runs: DataFrame, ask: Ask, at_once: int = 8) -> DataFrame:
    """Every page of every run: ``fetch_id, run_date, load_ts, page_offset, body, error``.

    ``runs`` has ``fetch_id, run_date, started`` and whatever ``ask`` needs; at most ``at_once``
    runs are fetched at the same time.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("fetch_id", pa.string()), ("run_date", pa.date32()),
                           ("load_ts", pa.timestamp("us")), ("page_offset", pa.int32()),
                           ("body", pa.string()), ("error", pa.string())])
        for batch in batches:
            for run in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(fetch_pages(run, ask)), kinds)

    return runs.repartition(at_once, "fetch_id").mapInArrow(fetch, LOGGED)


def stage_live(loads: WarehouseLoads, table: str, runs: DataFrame, ask: Ask) -> RunResult:
    """Fetch the runs not logged yet, log their pages, and stage the runs without an error.

    Runs are logged before they are staged, so a stop in between costs no request: the next call
    stages what is logged.  A failed run stages nothing; give it a new id to fetch it again.
    """
    log = f"fetched_{table}"
    schema = fetch_runs(runs.limit(0), ask).schema
    known = loads.wh.read(log, schema).select("fetch_id").distinct()
    missing = runs.join(known, "fetch_id", "left_anti")
    if not missing.isEmpty():
        loads.wh.append(log, fetch_runs(with_parameters(missing, table), ask))
    logged = loads.wh.read(log, schema)
    failed = logged.where("error is not null").select("fetch_id")
    return loads.stage_api(table, logged.join(failed, "fetch_id", "left_anti").drop("error"))


def staged_objects(loads: WarehouseLoads, tables=("stg_couriers", "stg_deliveries")) -> DataFrame:
    """Each staged record with the date of the run that fetched it last."""
    parts = []
    for table in tables:
        dates = loads.wh.read(f"fetched_{table}").groupBy("fetch_id").agg(
            F.first("run_date").alias("run_date"))
        parts.append(loads.read(table).join(dates, "fetch_id").select(
            F.lit(table).alias("table_name"), "object_id", "object_value", "run_date"))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
