"""Keyed merges on immutable tables, computed as DataFrames.

Parquet folders cannot be updated in place, so each merge returns the table's
new content and the caller writes it to a new folder.  Conflicts inside a batch
are settled by an explicit total order (``order_by``), never by arrival order:

* ``latest_per_key`` / ``first_per_key`` keep one row per key with a grouped
  ``max``/``min`` of a struct, which Spark pre-aggregates map-side, so a key
  holding a third of all rows never lands whole in one task;
* ``upsert_latest`` (insert or overwrite), ``upsert_columns`` (overwrite listed
  columns only), ``insert_ignore`` (first row wins) and ``update_from_lookup``
  touch only keys present in the batch: the untouched part of the target is
  kept by an anti-join with the batch keys, which is broadcast when small;
* ``assign_surrogate_ids`` numbers new keys after the largest id in use, by
  hash bucket plus a running offset, so no single task numbers all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _pick_per_key(df: DataFrame, keys, order_by, pick) -> DataFrame:
    keys = _cols(keys)
    order_by = [c for c in _cols(order_by) if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    return (df.groupBy(*keys).agg(pick(packed).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_by + rest])
            .select(*df.columns))


def latest_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (remaining columns break ties)."""
    return _pick_per_key(df, keys, order_by, F.max)


def first_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the least by ``order_by`` (remaining columns break ties)."""
    return _pick_per_key(df, keys, order_by, F.min)


def _split_target(target: DataFrame, batch_keys: DataFrame, keys: list[str]):
    untouched = target.join(batch_keys, keys, "left_anti")
    touched = target.join(batch_keys, keys, "left_semi")
    return untouched, touched


def upsert_latest(target: DataFrame, batch: DataFrame, keys, order_by,
                  keep_from_target: Sequence[str] = ()) -> DataFrame:
    """Insert new keys, overwrite existing ones with the batch's last row.

    Columns in ``keep_from_target`` (a stored surrogate id) keep their stored
    value for existing keys; new keys get null there.
    """
    keys, keep = _cols(keys), list(keep_from_target)
    last = latest_per_key(batch, keys, order_by)
    batch_keys = last.select(*keys)
    untouched, touched = _split_target(target, batch_keys, keys)
    if keep:
        last = last.drop(*keep).join(touched.select(*keys, *keep), keys, "left")
    return untouched.unionByName(last.select(*target.columns))


def merge_newer(target: DataFrame, batch: DataFrame, keys, order_by) -> DataFrame:
    """Keep per key the greatest row of target and batch together by ``order_by``.

    A late or repeated row never replaces a newer stored one.
    """
    keys = _cols(keys)
    batch_keys = batch.select(*keys).distinct()
    untouched, touched = _split_target(target, batch_keys, keys)
    merged = latest_per_key(touched.unionByName(batch.select(*target.columns)), keys, order_by)
    return untouched.unionByName(merged)


def insert_ignore(target: DataFrame, batch: DataFrame, keys, order_by) -> DataFrame:
    """Insert only keys the target lacks; within the batch the first row wins."""
    keys = _cols(keys)
    first = first_per_key(batch, keys, order_by)
    fresh = first.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_columns(target: DataFrame, batch: DataFrame, keys, order_by,
                   listed: Sequence[str]) -> DataFrame:
    """Overwrite only ``listed`` columns from the key's last row.

    Other columns keep the value of the first row the key ever had: the stored
    row for a known key, else the batch's first row.  A null in a listed column
    overwrites (it is not skipped).
    """
    keys, listed = _cols(keys), list(listed)
    others = [c for c in target.columns if c not in keys and c not in listed]
    last = latest_per_key(batch, keys, order_by).select(*keys, *listed)
    first = first_per_key(batch, keys, order_by).select(*keys, *others)
    batch_keys = last.select(*keys)
    untouched, touched = _split_target(target, batch_keys, keys)
    kept = (first.join(touched.select(*keys), keys, "left_anti")
            .unionByName(touched.select(*keys, *others)))
    merged = kept.join(last, keys, "inner")
    return untouched.unionByName(merged.select(*target.columns))


def update_from_lookup(target: DataFrame, lookup: DataFrame, keys, column: str,
                       value: Column) -> DataFrame:
    """Set ``column`` on target rows that have a lookup row; never insert.

    ``lookup`` holds at most one row per key; ``value`` is evaluated on it and may
    be null (which then sets null).  Target rows without a lookup row keep their
    value; lookup rows naming no target row are ignored.
    """
    keys = _cols(keys)
    lk = lookup.select(*keys, value.alias("_new"), F.lit(True).alias("_hit"))
    joined = target.join(lk, keys, "left")
    return joined.withColumn(column, F.when(F.col("_hit"), F.col("_new"))
                             .otherwise(F.col(column))).select(*target.columns)


def append_rows(target: DataFrame, batch: DataFrame, keys=None) -> DataFrame:
    """Plain append.  With ``keys``, a key seen twice (in the batch or the target) fails.

    The check runs before anything is returned, so a failing append writes nothing.
    """
    result = target.unionByName(batch.select(*target.columns))
    if keys:
        dupes = result.groupBy(*_cols(keys)).count().where("count > 1").limit(1).collect()
        if dupes:
            raise KeyViolation(f"duplicate key {dupes[0].asDict()} on {keys}")
    return result


class KeyViolation(ValueError):
    """A write would store two rows with one key."""


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """Largest surrogate id in use (0 for an empty table)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_surrogate_ids(rows: DataFrame, keys, start_after: int, buckets: int,
                         id_col: str = "id") -> DataFrame:
    """Give each row (one per key) an id above ``start_after``, deterministically.

    Rows are hashed on their key into ``buckets`` groups; a running sum over the
    per-bucket counts (``buckets`` rows, broadcast) gives each bucket its offset,
    and ``row_number`` within the bucket, ordered by key, gives the rest.  The
    same keys and start always get the same ids.
    """
    keys = _cols(keys)
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = (bucketed.join(F.broadcast(offsets), "_bucket")
                .withColumn("_rn", F.row_number().over(
                    Window.partitionBy("_bucket").orderBy(*keys))))
    return (numbered.withColumn(id_col, (F.lit(start_after) + F.col("_offset")
                                         + F.col("_rn")).cast(T.LongType()))
            .drop("_bucket", "_offset", "_rn"))


def merge_dimension(target: DataFrame, rows: DataFrame, keys, buckets: int,
                    id_col: str = "id", keep_from_target: Sequence[str] = (),
                    start_after: int | None = None) -> DataFrame:
    """Upsert one row per key into a dimension, keeping stored ids and numbering new keys.

    ``rows`` already holds one row per key with every column but ``id_col``.
    Columns in ``keep_from_target`` keep their stored value for known keys.
    New ids start after ``start_after`` (by default the largest id of ``target``;
    pass the whole table's largest id when ``target`` is one partition of it).
    """
    keys, keep = _cols(keys), list(keep_from_target)
    batch_keys = rows.select(*keys)
    untouched, touched = _split_target(target, batch_keys, keys)
    if keep:
        rows = rows.drop(*keep).join(touched.select(*keys, *keep), keys, "left")
    with_ids = rows.join(touched.select(*keys, id_col), keys, "left")
    known = with_ids.where(F.col(id_col).isNotNull())
    fresh = assign_surrogate_ids(with_ids.where(F.col(id_col).isNull()).drop(id_col),
                                 keys, max_id(target, id_col) if start_after is None
                                 else start_after, buckets, id_col)
    return (untouched.unionByName(known.select(*target.columns))
            .unionByName(fresh.select(*target.columns)))
