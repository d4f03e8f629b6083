"""Dimension and fact loads: staging envelopes to the dimensional layer.

Each ``*_rows`` function parses staged JSON once (as a variant), resolves
business keys against the dimensions with equi-joins, and splits the batch into
accepted rows and rejects with a reason.  Dimensions are keyed by business
key; surrogate ids are numbered by ``merge_dimension``.  The orders dimension
and the calendar grow with the facts, so neither is ever forced into a
broadcast; adaptive execution broadcasts the small ones (restaurants,
couriers) on its own size estimate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import calendar_columns, order_month, parse_time, to_whole_second
from ledgerflow.functions.jsonf import array_field, decimal_field, money, text_field, whole_number
from ledgerflow.functions.validity import active_to
from ledgerflow.operators.lookups import found_flag
from ledgerflow.operators.merge import first_per_key, latest_per_key
from ledgerflow.plans.rejects import rejects_of

MIN_YEAR, MAX_YEAR = 2022, 2499
BONUS_TRANSACTION = "bonus_transaction"


def parsed(stg: DataFrame) -> DataFrame:
    """Staged envelopes with their JSON parsed once into ``_v`` (kept if already there)."""
    return stg if "_v" in stg.columns else stg.withColumn("_v", F.parse_json("object_value"))


# --- users, restaurants, couriers ------------------------------------------------
def user_rows(stg_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user_id, user_name, user_login``; a missing or null name or login is rejected."""
    p = parsed(stg_users).select(
        F.col("object_id").alias("user_id"),
        text_field(F.col("_v"), "$.name").alias("user_name"),
        text_field(F.col("_v"), "$.login").alias("user_login"))
    bad = F.col("user_name").isNull() | F.col("user_login").isNull()
    return p.where(~bad), rejects_of(p.where(bad), "dm_users", "required", F.col("user_id"))


def restaurant_rows(stg_restaurants: DataFrame) -> DataFrame:
    """``restaurant_id, restaurant_name, active_from, active_to``; overwritten in place."""
    return parsed(stg_restaurants).select(
        F.col("object_id").alias("restaurant_id"),
        text_field(F.col("_v"), "$.name").alias("restaurant_name"),
        F.col("update_ts").alias("active_from"), active_to().alias("active_to"))


def courier_rows(stg_couriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``courier_id, courier_name``; a record without a name is rejected."""
    p = parsed(stg_couriers).select(
        F.col("object_id").alias("courier_id"),
        text_field(F.col("_v"), "$.name").alias("courier_name"))
    bad = F.col("courier_name").isNull()
    return p.where(~bad), rejects_of(p.where(bad), "dm_couriers", "required", F.col("courier_id"))


# --- orders: calendar, products, the order dimension -------------------------------
def order_fields(stg_orders: DataFrame) -> DataFrame:
    """Fields of staged orders that the dimensional loads use."""
    v = F.col("_v")
    return parsed(stg_orders).select(
        "object_id", "update_ts", "_v",
        text_field(v, "$._id").alias("order_key"),
        text_field(v, "$.final_status").alias("order_status"),
        text_field(v, "$.restaurant.id").alias("restaurant_id"),
        text_field(v, "$.user.id").alias("user_id"),
        to_whole_second(parse_time(text_field(v, "$.date"))).alias("date_ts"),
        to_whole_second(parse_time(text_field(v, "$.update_ts"))).alias("doc_update_ts"))


def calendar_rows(stg_orders: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
                  ) -> tuple[DataFrame, DataFrame]:
    """One calendar row per distinct order date-time; years outside 2022-2499 rejected.

    ``keep`` may hold the distinct times, which both results are made from.
    """
    ts = keep(order_fields(stg_orders).select(F.col("date_ts").alias("ts")).distinct())
    ok = F.year("ts").between(MIN_YEAR, MAX_YEAR)
    rows = ts.where(ok).select("ts", *[c.alias(n) for n, c in calendar_columns(F.col("ts")).items()])
    rejects = rejects_of(ts.where(F.col("ts").isNull() | ~ok), "dm_timestamps",
                         F.when(F.col("ts").isNull(), "required").otherwise("range"),
                         F.col("ts").cast("string"))
    return rows, rejects


def order_items(orders: DataFrame) -> DataFrame:
    """One row per ``order_items`` element of ``order_fields`` rows, in array order."""
    items = orders.select("*", F.posexplode(array_field(F.col("_v"), "$.order_items"))
                          .alias("pos", "_item"))
    it = F.col("_item")
    return items.select(
        "object_id", "update_ts", "order_key", "restaurant_id", "pos",
        text_field(it, "$.id").alias("item_id"), text_field(it, "$.name").alias("item_name"),
        money(it, "$.price").alias("price"), whole_number(it, "$.quantity").alias("quantity"))


def product_sightings(stg_orders: DataFrame, dm_restaurants: DataFrame) -> DataFrame:
    """The last sighting of each product in orders of known restaurants, and where it was.

    Sightings are ordered by the order's store time (``active_from``), then its key (``seen_in``),
    then array position (``seen_pos``).
    """
    orders = order_fields(stg_orders).join(
        dm_restaurants.select("restaurant_id"), "restaurant_id", "left_semi")
    sightings = order_items(orders).select(
        F.col("item_id").alias("product_id"), F.col("update_ts").alias("active_from"),
        F.col("object_id").alias("seen_in"), F.col("pos").alias("seen_pos"),
        F.col("item_name").alias("product_name"), F.col("price").alias("product_price"),
        "restaurant_id")
    return latest_per_key(sightings, "product_id", ["active_from", "seen_in", "seen_pos"]).select(
        "product_id", "product_name", "product_price", "restaurant_id", "active_from",
        active_to().alias("active_to"), "seen_in", "seen_pos")


def product_rows(stg_orders: DataFrame, dm_restaurants: DataFrame) -> DataFrame:
    """Products sighted in orders of known restaurants; the last sighting sets the values."""
    return product_sightings(stg_orders, dm_restaurants).drop("seen_in", "seen_pos")


def order_rows(stg_orders: DataFrame, dm_restaurants: DataFrame, dm_users: DataFrame,
               dm_timestamps: DataFrame, time_field: str = "update_ts"
               ) -> tuple[DataFrame, DataFrame]:
    """Orders whose restaurant, user and calendar time resolve; others rejected.

    ``time_field`` picks the document member looked up in the calendar:
    ``update_ts`` (the warehouse's own rule) or ``date``.  Rejects carry the
    first failing reason among restaurant, user, timestamp.
    """
    o = order_fields(stg_orders).withColumn(
        "_ts", F.col("doc_update_ts") if time_field == "update_ts" else F.col("date_ts"))
    o = found_flag(o, dm_restaurants, "restaurant_id", "restaurant_id", "_r")
    o = found_flag(o, dm_users, "user_id", "user_id", "_u")
    o = found_flag(o, dm_timestamps, "_ts", "ts", "_t")
    reason = (F.when(~F.col("_r"), "restaurant").when(~F.col("_u"), "user")
              .when(~F.col("_t"), "timestamp"))
    o = o.withColumn("_reason", reason)
    accepted = o.where(F.col("_reason").isNull()).select(
        "order_key", "order_status", "restaurant_id", "user_id",
        F.col("_ts").alias("order_ts"), F.lit(None).cast("string").alias("courier_id"),
        order_month(F.col("date_ts")).alias("order_month"))
    rejects = rejects_of(o.where(F.col("_reason").isNotNull()), "dm_orders",
                         F.col("_reason"), F.col("object_id"),
                         missing=F.when(~F.col("_r"), F.col("restaurant_id"))
                         .when(~F.col("_u"), F.col("user_id")).otherwise(F.col("_ts").cast("string")))
    return accepted, rejects


# --- sales facts ---------------------------------------------------------------------
def sales_items(stg_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items of staged ``bonus_transaction`` events with exact measures.

    Returns the items and the events lacking a ``product_payments`` array
    (rejected once each, reason ``malformed``).
    """
    ev = stg_events.where(F.col("event_type") == BONUS_TRANSACTION)
    if "_v" not in ev.columns:
        ev = ev.withColumn("_v", F.parse_json("event_value"))
    ev = ev.select(F.col("id").alias("event_id"), "event_ts", "_v")
    ev = ev.withColumn("_pp", array_field(F.col("_v"), "$.product_payments"))
    malformed = rejects_of(ev.where(F.col("_pp").isNull()), "fct_product_sales",
                           "malformed", F.col("event_id").cast("string"),
                           event_id=F.col("event_id"))
    items = ev.where(F.col("_pp").isNotNull()).select(
        "event_id", "event_ts", text_field(F.col("_v"), "$.order_id").alias("order_key"),
        F.posexplode("_pp").alias("item_pos", "_it"))
    it = F.col("_it")
    items = items.select(
        "event_id", "event_ts", F.col("item_pos").cast("int").alias("item_pos"), "order_key",
        text_field(it, "$.product_id").alias("product_id"),
        whole_number(it, "$.quantity").alias("count"),
        money(it, "$.price").alias("price"),
        money(it, "$.product_cost").alias("total_sum"),
        money(it, "$.bonus_payment").alias("bonus_payment"),
        money(it, "$.bonus_grant").alias("bonus_grant"))
    return items, malformed


def sales_rows(items: DataFrame, dm_orders: DataFrame, dm_products: DataFrame,
               of_order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Accepted sales items and item rejects (reason ``order`` then ``product``).

    ``of_order`` names columns of the order that accepted items carry.
    """
    i = found_flag(items, dm_orders, "order_key", "order_key", "_o", take=of_order)
    i = found_flag(i, dm_products, "product_id", "product_id", "_p")
    reason = F.when(~F.col("_o"), "order").when(~F.col("_p"), "product")
    i = i.withColumn("_reason", reason)
    accepted = i.where(F.col("_reason").isNull()).drop("_o", "_p", "_reason")
    rejects = rejects_of(i.where(F.col("_reason").isNotNull()), "fct_product_sales",
                         F.col("_reason"),
                         F.concat_ws(":", F.col("event_id").cast("string"),
                                     F.col("item_pos").cast("string")),
                         event_id=F.col("event_id"), item_pos=F.col("item_pos"),
                         missing=F.when(~F.col("_o"), F.col("order_key")).otherwise(F.col("product_id")))
    return accepted, rejects


# --- deliveries -------------------------------------------------------------------------
def delivery_fields(stg_deliveries: DataFrame) -> DataFrame:
    v = F.col("_v")
    rate = decimal_field(v, "$.rate")
    return parsed(stg_deliveries).select(
        "object_id", "update_ts",
        text_field(v, "$.delivery_id").alias("delivery_id"),
        text_field(v, "$.order_id").alias("order_key"),
        text_field(v, "$.courier_id").alias("courier_id"),
        parse_time(text_field(v, "$.delivery_ts")).alias("delivery_ts"),
        F.when((rate == F.floor(rate)) & rate.between(1, 5), rate.cast("int")).alias("rate"),
        rate.alias("_rate_raw"),
        money(v, "$.sum").alias("sum"), money(v, "$.tip_sum").alias("tip_sum"))


def latest_delivery_per_order(stg_deliveries: DataFrame) -> DataFrame:
    """Per order named by staged deliveries: the newest delivery (store time, then key)."""
    d = delivery_fields(stg_deliveries).where(F.col("order_key").isNotNull()).select(
        "order_key", "update_ts", "object_id", "courier_id")
    return latest_per_key(d, "order_key", ["update_ts", "object_id"])


def order_courier_lookup(stg_deliveries: DataFrame, dm_couriers: DataFrame) -> DataFrame:
    """``order_key, courier_id``: the newest delivery's courier, null when unknown."""
    last = latest_delivery_per_order(stg_deliveries)
    flagged = found_flag(last, dm_couriers, "courier_id", "courier_id", "_c")
    return flagged.select("order_key", F.when(F.col("_c"), F.col("courier_id"))
                          .alias("courier_id"))


def delivery_rows(stg_deliveries: DataFrame, dm_orders: DataFrame, dm_couriers: DataFrame,
                  of_order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Deliveries with a known order and courier and a rating from 1 to 5.

    One row per ``delivery_id``: the first accepted version by store time.
    Rejects carry the first failing reason among order, courier, range.
    ``of_order`` names columns of the order that accepted deliveries carry.
    """
    d = delivery_fields(stg_deliveries)
    d = found_flag(d, dm_orders, "order_key", "order_key", "_o", take=of_order)
    d = found_flag(d, dm_couriers, "courier_id", "courier_id", "_c")
    reason = (F.when(~F.col("_o"), "order").when(~F.col("_c"), "courier")
              .when(F.col("rate").isNull(), "range"))
    d = d.withColumn("_reason", reason)
    accepted = first_per_key(
        d.where(F.col("_reason").isNull()).select(
            "delivery_id", "update_ts", "object_id", "order_key", "courier_id",
            "delivery_ts", "rate", "sum", "tip_sum", *of_order),
        "delivery_id", ["update_ts", "object_id"])
    rejects = rejects_of(d.where(F.col("_reason").isNotNull()), "fct_deliveries",
                         F.col("_reason"), F.col("object_id"),
                         missing=F.when(~F.col("_o"), F.col("order_key"))
                         .when(~F.col("_c"), F.col("courier_id")))
    return accepted.drop("update_ts", "object_id"), rejects
