"""Relational source tables (the loyalty database), read in parallel id ranges.

On a live database ``read_jdbc_ranges`` issues one query per id range on the
executors (``spark.read.jdbc`` with ``column/lowerBound/upperBound/
numPartitions``), each with the cursor condition pushed into its ``WHERE``.
Stored extracts read as Parquet go through the same ``past_threshold`` filter,
which Spark pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELATIONAL_COLUMNS = ["id", "event_ts", "event_type", "event_value", "order_user_id", "name",
                      "bonus_percent", "min_payment_threshold"]


def past_threshold(rows: DataFrame, threshold: int, limit: int | None = None) -> DataFrame:
    """Rows with ``id > threshold``; with ``limit``, only the ``limit`` smallest such ids."""
    rows = rows.where(F.col("id") > F.lit(threshold))
    if limit:
        edge = rows.select("id").orderBy("id").limit(limit).agg(F.max("id")).first()[0]
        rows = rows.where(F.col("id") <= F.lit(edge if edge is not None else threshold))
    return rows


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, columns: list[str],
                     threshold: int, upper: int, partitions: int,
                     properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``id > threshold`` as ``partitions`` parallel range queries."""
    query = f"(SELECT {', '.join(columns)} FROM {table} WHERE id > {int(threshold)}) AS src"
    return spark.read.jdbc(url, query, column="id", lowerBound=int(threshold) + 1,
                           upperBound=int(upper) + 1, numPartitions=partitions,
                           properties=properties or {})


def tagged_union(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of several tables in one frame: ``source`` plus every column, null where absent."""
    out = None
    for name, df in frames.items():
        cols = [F.lit(name).alias("source")] + [
            (F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in RELATIONAL_COLUMNS]
        shaped = df.select(*cols)
        out = shaped if out is None else out.unionByName(shaped, allowMissingColumns=True)
    return out
