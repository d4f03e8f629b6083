"""Global positions in a sort order, without a single-partition window.

``row_number()`` over the whole table runs in one task.  Instead, rows are cut
into key ranges by ``repartitionByRange`` (whose bounds come from a sample, so
ranges hold similar numbers of rows whatever the key distribution), the
partitioning is materialised with ``checkpoint()`` so that counting and
numbering see the same ranges, each range is counted (one row per range), a
running sum over those counts gives each range its offset, and
``row_number()`` runs within each range in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def global_position(df: DataFrame, key: str, buckets: int, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ascending ``key`` order.

    ``key`` holds distinct values.  The offsets table has one row per range, so
    its size is bounded by ``buckets`` and it is broadcast.
    """
    checkpoint_root(df.sparkSession)  # the shared folder checkpoint() writes to
    ranged = (df.repartitionByRange(buckets, key)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_range").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(key)))
    return (numbered.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_range", "_offset", "_rn"))
