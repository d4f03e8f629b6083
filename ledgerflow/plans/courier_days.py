"""The courier API staged day by day: what each run date's fetches changed.

A daily run merges that date's series into staging.  Replaying years of dates one merge at a time
would rewrite the tables once a day; here one pass over all records finds, for every key and date,
the record that staging held after that date, and stores the changes as a history.  The staging
table of any date can be read from it (``as_of``), and its end must equal one merge of all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.plans import staging as stg
from ledgerflow.plans.pipeline import SERIES_ORDER
from ledgerflow.session import new_run_root
from ledgerflow.sources.tables import SourceFolder
from ledgerflow.storage import Warehouse

API_TABLES = {"stg_couriers": "courier_pages", "stg_deliveries": "delivery_pages"}


class StagingDiffers(RuntimeError):
    """The staging state after the last date is not that of one merge of all dates."""


def staging_history(records: DataFrame) -> DataFrame:
    """One row per key and run date with records of that key, in date order.

    ``object_value`` and ``update_ts`` are what staging holds after the date, ``before`` the value
    it held until then (null for a new key) and ``next_date`` the next date with a row of the key.
    """
    place = F.struct(*SERIES_ORDER, "object_value", F.col("load_ts").alias("update_ts"))
    daily = (records.where("object_id is not null").groupBy("object_id", "run_date")
             .agg(F.max(place).alias("best")))
    dates = Window.partitionBy("object_id").orderBy("run_date")
    held = F.max("best").over(dates.rowsBetween(Window.unboundedPreceding, 0))
    return (daily.withColumn("held", held)
            .select("object_id", "run_date", "held.object_value", "held.update_ts",
                    F.lag("held.object_value").over(dates).alias("before"),
                    F.lead("run_date").over(dates).alias("next_date")))


def as_of(history: DataFrame, run_date) -> DataFrame:
    """The staging table after ``run_date``."""
    day = F.lit(run_date).cast("date")
    return (history.where((F.col("run_date") <= day)
                          & (F.col("next_date").isNull() | (F.col("next_date") > day)))
            .select("object_id", "object_value", "update_ts"))


def day_report(table: str, pages: DataFrame, records: DataFrame, history: DataFrame,
               caught_up: DataFrame) -> DataFrame:
    """What each run date read and changed, and how much of its state is already final."""
    final = caught_up.select("object_id", F.col("object_value").alias("final"))
    same = F.col("object_value").eqNullSafe(F.col("final")).cast("long")
    same_before = (F.col("before").isNotNull() & (F.col("before") == F.col("final"))).cast("long")
    changes = (history.join(final, "object_id", "left").groupBy("run_date").agg(
        F.count_if(F.col("before").isNull()).alias("new_keys"),
        F.count_if(F.col("before") != F.col("object_value")).alias("changed_keys"),
        F.sum(same - same_before).alias("more_same")))
    read = records.groupBy("run_date").agg(F.count("*").alias("records_read"))
    # One row per run date, so the running sums are over a small table.
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return (pages.select("run_date").distinct().join(read, "run_date", "left")
            .join(changes, "run_date", "left").na.fill(0)
            .select("run_date", F.lit(table).alias("table_name"), "records_read", "new_keys",
                    "changed_keys", F.sum("new_keys").over(so_far).alias("row_count"),
                    F.sum("more_same").over(so_far).alias("same_as_catch_up")))


def courier_day_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run date and staging table: records read, keys added and changed, rows then staged.

    ``same_as_catch_up`` counts the keys that already hold what one merge of all dates gives; on
    the last date that must be all of them.
    """
    source = SourceFolder(spark, source_dir)
    warehouse = Warehouse(spark, new_run_root(spark, "courier_days"))
    reports = []
    for table, name in API_TABLES.items():
        pages = getattr(source, name)
        parsed = stg.api_records(pages).select(
            "run_date", "load_ts", "object_id", "object_value", *SERIES_ORDER)
        records = warehouse.replace(f"records_{table}", parsed)
        history = warehouse.replace(f"history_{table}", staging_history(records))
        caught_up, _ = stg.stage_api_records(pages, table)
        report = warehouse.replace(f"days_{table}",
                                   day_report(table, pages, records, history, caught_up))
        last = report.orderBy(F.desc("run_date")).first()
        if last and last["row_count"] != last["same_as_catch_up"]:
            raise StagingDiffers(f"{table}: {last['same_as_catch_up']} of {last['row_count']} rows")
        reports.append(report)
    return reports[0].unionByName(reports[1])
