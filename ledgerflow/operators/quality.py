"""Data-quality operators: each returns the offending rows instead of failing a write.

Parquet tables accept nulls in required columns and have no CHECK constraints,
so the rules of the warehouse's schema are evaluated as DataFrames: required
fields, value ranges, unique keys and references.  ``gate`` turns a set of
rule counts into an all-or-nothing decision for a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BatchRejected(RuntimeError):
    """A batch broke at least one rule; nothing of it was written."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"batch rejected: {counts}")
        self.counts = counts


def failing(df: DataFrame, table: str, row_key: Column, checks: dict[str, Column],
            rule: str | None = None, value: dict[str, Column] | None = None) -> DataFrame:
    """One row per (row, field) whose check is false.

    ``checks`` maps a field name to a boolean that holds for good rows.  A null
    check result passes, as in SQL.  Output: ``table_name, row_key, field`` and
    ``rule`` or (with ``value``) the failing value as text.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("field"),
                                 F.coalesce(~cond, F.lit(False)).alias("bad"),
                                 (value or {}).get(name, F.lit(None)).cast("string")
                                 .alias("value"))
                        for name, cond in checks.items()])
    out = (df.select(row_key.cast("string").alias("row_key"), F.explode(entries).alias("_c"))
           .where("_c.bad")
           .select(F.lit(table).alias("table_name"), "row_key", F.col("_c.field").alias("field"),
                   F.col("_c.value").alias("value")))
    if rule is not None:
        out = out.drop("value").withColumn("rule", F.lit(rule))
    return out


def duplicates(df: DataFrame, keys: Sequence[str], table: str,
               key_text: Column | None = None) -> DataFrame:
    """Keys occurring more than once: ``table_name, key, n``.

    The count is a grouped aggregate with map-side partial counts, so a key
    repeated across a third of all rows is still summed in parallel.
    """
    keys = list(keys)
    key_text = key_text if key_text is not None else F.concat_ws("|", *[F.col(k).cast("string")
                                                                      for k in keys])
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select(F.lit(table).alias("table_name"), key_text.alias("key"), "n"))


def orphans(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """Child keys matching no parent (null keys pass): ``relation, key, n``."""
    keys = parents.select(F.col(parent_key).alias("_pk")).distinct()
    missing = (children.where(F.col(child_key).isNotNull())
               .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))
    return (missing.groupBy(child_key).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(relation).alias("relation"), F.col(child_key).alias("key"), "n"))


def gate(counts: dict[str, int]) -> None:
    """Raise ``BatchRejected`` when any rule has violations."""
    if any(v > 0 for v in counts.values()):
        raise BatchRejected(counts)
