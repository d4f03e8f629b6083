"""Paged HTTP API answers turned into records.

The courier API answers ``GET /endpoint?offset=k&limit=50`` with a JSON array.
A client reads pages by offset until the first empty page; a short page does
not end the read.  ``page_records`` applies that rule to stored answers (one
row per page of a fetch series), and ``ApiPagesDataSource`` fetches live pages
on executors, partition ``i`` of ``P`` reading pages ``i, i + P, ...``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import parse_strict
from ledgerflow.session import checkpoint_root

# Functions of this module run in Python workers (mapInPandas, data source
# readers).  Shipping them by value lets workers run them even where this
# package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 50


class PageNotArray(ValueError):
    """A page that a series reads is not a JSON array; the fetch fails."""


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every page read, in fetch, page and array order.

    ``pages`` has ``fetch_id, run_date, load_ts, page_offset, body``.  Pages at or
    after a series' first empty page are not read.  A read page whose body is
    not a JSON array fails the job.  Output columns: ``fetch_id, run_date,
    load_ts, page_offset, pos, record`` (a variant), plus ``series_ts``, the time
    the series started, which orders series.
    """
    checkpoint_root(pages.sparkSession)  # the shared folder checkpoint() writes to
    items = F.try_variant_get(parse_strict("body"), "$", "array<variant>")
    # One row per series, kept: bodies are parsed once for it and once for the records.
    per_fetch = (pages.select("fetch_id", "page_offset", "load_ts", F.array_size(items).alias("_n"))
                 .groupBy("fetch_id")
                 .agg(F.min(F.when(F.col("_n") == 0, F.col("page_offset"))).alias("_stop"),
                      F.min(F.when(F.col("_n").isNull(), F.col("page_offset"))).alias("_bad"),
                      F.min("load_ts").alias("series_ts"))
                 .checkpoint(eager=True))
    # A series fails when a page it reads (before its first empty page) is not an
    # array.  This is checked before any record is produced.
    bad = F.col("_bad").isNotNull() & (F.col("_stop").isNull() | (F.col("_bad") < F.col("_stop")))
    broken = per_fetch.where(bad).select("fetch_id", "_bad").limit(1).collect()
    if broken:
        raise PageNotArray(f"page is not a JSON array: fetch {broken[0]['fetch_id']} "
                           f"offset {broken[0]['_bad']}")
    read = (pages.join(per_fetch.drop("_bad"), "fetch_id")
            .where(F.col("_stop").isNull() | (F.col("page_offset") < F.col("_stop"))))
    # Every page read holds records.  The outer form spares a filter that would parse bodies again.
    return read.select("fetch_id", "run_date", "load_ts", "series_ts", "page_offset",
                       F.posexplode_outer(items).alias("pos", "record"))


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
except ImportError:  # older Spark without Python data sources
    DataSource = None


if DataSource is not None:
    class _Stride(InputPartition):
        def __init__(self, index: int, stride: int):
            self.index, self.stride = index, stride

    class ApiPagesDataSource(DataSource):
        """``spark.read.format("api_pages")``: read a paged endpoint in parallel.

        A fetch function ``fetch(offset, limit, params) -> str`` (the page's JSON
        text) is registered per endpoint with ``register_fetch`` on the driver;
        it travels to executors inside the reader.  Options: ``endpoint``,
        ``partitions`` (concurrent readers, also the request concurrency) and
        ``params`` (JSON text of query parameters such as ``from``).  Each row is
        one page: ``page_offset int, body string``; ``page_records`` then applies
        the stop rule and explodes records.
        """

        _fetchers: dict = {}

        @classmethod
        def name(cls):
            return "api_pages"

        @classmethod
        def register_fetch(cls, endpoint: str, fetch) -> None:
            cls._fetchers[endpoint] = fetch

        def schema(self):
            return "page_offset int, body string"

        def reader(self, schema):
            endpoint = self.options["endpoint"]
            return _PagesReader(self._fetchers[endpoint],
                                int(self.options.get("partitions", "4")),
                                self.options.get("params", "{}"))

    class _PagesReader(DataSourceReader):
        def __init__(self, fetch, readers: int, params: str):
            self.fetch, self.readers, self.params = fetch, readers, params

        def partitions(self):
            return [_Stride(i, self.readers) for i in range(self.readers)]

        def read(self, partition):
            import json as _json
            params = _json.loads(self.params)
            page = partition.index
            while True:
                offset = page * PAGE_SIZE
                body = self.fetch(offset, PAGE_SIZE, params)
                yield (offset, body)
                if _json.loads(body) == []:
                    return
                page += partition.stride
