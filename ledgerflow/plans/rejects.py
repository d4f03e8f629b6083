"""Rows set aside by a load, with the rule or reason they failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.schemas import REJECTS


def rejects_of(df: DataFrame, target: str, reason: Column | str, row_key: Column,
               event_id: Column | None = None, item_pos: Column | None = None,
               missing: Column | None = None) -> DataFrame:
    """Shape rejected rows as ``target, reason, row_key, event_id, item_pos, missing``.

    ``missing`` is the key of the parent that the row waits for; null if none can help it.
    """
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        F.lit(target).alias("target"), reason.cast("string").alias("reason"),
        row_key.cast("string").alias("row_key"),
        (event_id if event_id is not None else F.lit(None)).cast("bigint").alias("event_id"),
        (item_pos if item_pos is not None else F.lit(None)).cast("int").alias("item_pos"),
        (missing if missing is not None else F.lit(None)).cast("string").alias("missing"))


def empty_rejects(spark) -> DataFrame:
    return spark.createDataFrame([], REJECTS)
