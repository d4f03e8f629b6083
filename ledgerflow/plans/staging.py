"""Staging loads: copy the three source systems into the raw layer.

* loyalty database (ranks, loyalty users, outbox): typed rows by id cursor;
* document store (restaurants, users, orders): ``(object_id, canonical JSON,
  store time)`` envelopes by time cursor, latest version winning;
* courier API (couriers, deliveries): records of paged answers, keyed by
  ``_id`` (or ``delivery_id``), the newest series winning.

Each ``stage_*`` function is a pure DataFrame transform returning the staged
rows and the rejects; ``ledgerflow.plans.pipeline`` persists them with cursors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import canonical_json, parse_strict
from ledgerflow.functions.keys import object_key
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.plans.rejects import rejects_of
from ledgerflow.sources.paged_api import page_records

# The document loaders start after this store time (exclusive) by default.
DOCUMENT_START = "2022-01-01 00:00:00"
MAX_OBJECT_ID = 255

# Members of each document kind that hold date-times, written without fraction.
TIME_MEMBERS = {
    "restaurants": ("update_ts",),
    "users": ("update_ts", "registration_ts"),
    "orders": ("date", "update_ts", "dttm"),
}


def start_ts() -> F.Column:
    return F.lit(DOCUMENT_START).cast("timestamp_ntz")


# --- loyalty database -----------------------------------------------------------
def stage_ranks(ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranks with every column present and non-negative percent and threshold."""
    reason = (F.when(F.col("id").isNull() | F.col("name").isNull()
                     | F.col("bonus_percent").isNull()
                     | F.col("min_payment_threshold").isNull(), F.lit("required"))
              .when((F.col("bonus_percent") < 0) | (F.col("min_payment_threshold") < 0),
                    F.lit("range")))
    tagged = ranks.withColumn("_reason", reason)
    staged = latest_per_key(tagged.where(F.col("_reason").isNull()).drop("_reason"),
                            "id", ["id"])
    rejects = rejects_of(tagged.where(F.col("_reason").isNotNull()), "stg_ranks",
                         F.col("_reason"), F.col("id"))
    return staged.select("id", "name", F.col("bonus_percent").cast("decimal(19,5)"),
                         F.col("min_payment_threshold").cast("decimal(19,5)")), rejects


def stage_bonus_users(users: DataFrame) -> DataFrame:
    """The loyalty-user to order-user map, one row per id."""
    return latest_per_key(users, "id", ["id"]).select("id", "order_user_id")


def stage_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outbox events whose body is one complete JSON value, any type."""
    value = F.col("_v") if "_v" in events.columns else parse_strict("event_value")
    tagged = events.withColumn("_ok", value.isNotNull()).drop("_v")
    staged = latest_per_key(tagged.where("_ok").drop("_ok"), "id", ["id"])
    rejects = rejects_of(tagged.where(~F.col("_ok")), "stg_events", "json", F.col("id"))
    return staged.select("id", "event_ts", "event_type", "event_value"), rejects


# --- document store ---------------------------------------------------------------
def stage_documents(rows: DataFrame, kind: str, target: str,
                    after=None) -> tuple[DataFrame, DataFrame]:
    """Envelopes of documents stored after ``after``, latest store time per object.

    A row whose doc is not JSON (rule ``json``) or whose object_id exceeds 255
    characters (rule ``length``) is rejected.  Exact repeats collapse into one.
    """
    after = start_ts() if after is None else after
    fresh = rows.where(F.col("update_ts") > after)
    if "_v" not in fresh.columns:
        fresh = fresh.withColumn("_v", parse_strict("doc"))
    reason = (F.when(F.length("object_id") > MAX_OBJECT_ID, F.lit("length"))
              .when(F.col("_v").isNull(), F.lit("json")))
    tagged = fresh.withColumn("_reason", reason)
    ok = tagged.where(F.col("_reason").isNull()).select(
        "object_id", "update_ts",
        canonical_json(F.col("_v"), TIME_MEMBERS[kind]).alias("object_value"))
    staged = latest_per_key(ok, "object_id", ["update_ts"])
    rejects = rejects_of(tagged.where(F.col("_reason").isNotNull()).dropDuplicates(
        ["object_id", "update_ts"]), target, F.col("_reason"), F.col("object_id"))
    return staged.select("object_id", "object_value", "update_ts"), rejects


# --- courier API -------------------------------------------------------------------
def api_records(pages: DataFrame) -> DataFrame:
    """Records of the pages read, with their envelope key and ordering."""
    return (page_records(pages)
            .withColumn("object_id", object_key(F.col("record")))
            .withColumn("object_value", F.to_json("record")))


def stage_api_records(pages: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """One envelope per key from every series; the newest series wins.

    Within a series the last record by page offset and array position wins, so a
    record repeated across a page edge counts once.  ``update_ts`` is the load
    time of the page holding the winning record.  Records with neither a
    non-empty ``_id`` nor a ``delivery_id`` are rejected (rule ``key``).
    """
    recs = api_records(pages)
    keyed = recs.where(F.col("object_id").isNotNull()).select(
        "object_id", "series_ts", "fetch_id", "page_offset", "pos", "object_value",
        F.col("load_ts").alias("update_ts"))
    staged = latest_per_key(keyed, "object_id",
                            ["series_ts", "fetch_id", "page_offset", "pos"])
    rejects = rejects_of(recs.where(F.col("object_id").isNull()), target, "key",
                         F.concat_ws(":", "fetch_id", "page_offset", "pos"))
    return staged.select("object_id", "object_value", "update_ts"), rejects
