"""Jobs over the lazy full-load plan (``Layers``): projections, joins, aggregates, marts.

Each function takes ``(spark, source_dir)`` and returns a DataFrame computed in
one plan from the source files; nothing is persisted on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import calendar_columns, parse_time, to_whole_second
from ledgerflow.functions.jsonf import (
    array_field, canonical_json, decimal_field, field, money, parse_strict, text_field,
    whole_number)
from ledgerflow.functions.validity import stamp_validity as validity_columns
from ledgerflow.functions.money import is_closed
from ledgerflow.operators.lookups import found_flag
from ledgerflow.operators.merge import latest_per_key
from ledgerflow.plans import dimensional as dim
from ledgerflow.plans import marts
from ledgerflow.plans import staging as stg
from ledgerflow.plans.layers import Layers


# --- marts and their parts -------------------------------------------------------------
def settlement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily amount owed to each restaurant for its closed orders."""
    return Layers(spark, source_dir).settlement_report


def settlement_report_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement report over orders resolved in the calendar by the day they were placed."""
    return Layers(spark, source_dir, time_field="date").settlement_report


def courier_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier pay with the monthly floor and the top tier from 4.8."""
    return Layers(spark, source_dir).courier_ledger


def courier_ledger_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier pay with a floor per delivery and the top tier from 4.9."""
    layers = Layers(spark, source_dir)
    return marts.courier_ledger_documented(layers.order_deliveries, layers.dm_couriers)


def join_sales_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).sales_star


def join_delivery_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return Layers(spark, source_dir).delivery_star


def agg_restaurant_day(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return marts.agg_restaurant_day(layers.order_sales, layers.dm_restaurants)


def agg_courier_month(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = Layers(spark, source_dir)
    return marts.agg_courier_month(layers.order_deliveries, layers.dm_couriers)


def tiered_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay percentage and floor of each courier-month under both tier lists."""
    return marts.tiered_payout(agg_courier_month(spark, source_dir))


def fee_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee, restaurant share and courier tip share of every closed staged order."""
    layers = Layers(spark, source_dir)
    v = F.parse_json("object_value")
    orders = layers.stg_orders.select(
        F.col("object_id").alias("order_key"),
        text_field(v, "$.final_status").alias("order_status"),
        decimal_field(v, "$.cost").cast("decimal(30,10)").alias("cost"),
        decimal_field(v, "$.bonus_payment").cast("decimal(30,10)").alias("bonus_payment"))
    d = layers.stg_deliveries.select(
        "object_id", "update_ts",
        text_field(F.parse_json("object_value"), "$.order_id").alias("order_key"),
        decimal_field(F.parse_json("object_value"), "$.tip_sum").cast("decimal(30,10)")
        .alias("tip_sum"))
    last = latest_per_key(d.where(F.col("order_key").isNotNull()), "order_key",
                          ["update_ts", "object_id"])
    return marts.fee_split(orders, last)


def filter_closed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders whose final status is exactly CLOSED."""
    stg_orders = Layers(spark, source_dir).stg_orders
    status = text_field(F.parse_json("object_value"), "$.final_status")
    return stg_orders.where(is_closed(status)).select(
        F.col("object_id").alias("order_key"), "update_ts")


# --- projections -------------------------------------------------------------------------
def json_serialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user document re-written as canonical JSON."""
    users = Layers(spark, source_dir).src.user_docs
    return users.select("object_id", "update_ts",
                        canonical_json(parse_strict("doc"), stg.TIME_MEMBERS["users"])
                        .alias("object_value"))


def json_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fields picked from every outbox body; unparsable bodies flagged, not dropped."""
    events = Layers(spark, source_dir).src.outbox_events
    v = parse_strict("event_value")
    pp = array_field(v, "$.product_payments")
    return events.select(
        "id", v.isNotNull().alias("valid"),
        field(v, "$.user_id", "bigint").alias("user_id"),
        text_field(v, "$.order_id").alias("order_id"),
        field(v, "$.rank_id", "bigint").alias("rank_id"),
        F.size(pp).cast("int").alias("n_payments")).withColumn(
        "n_payments", F.when(F.col("n_payments") >= 0, F.col("n_payments")))


def explode_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order item of staged orders, in array order."""
    orders = dim.order_fields(Layers(spark, source_dir).stg_orders)
    items = dim.order_items(orders)
    return items.select(F.col("object_id").alias("order_key"), F.col("pos").cast("int"),
                        "item_id", "item_name", "price", "quantity")


def object_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope key of every delivery record."""
    recs = stg.api_records(Layers(spark, source_dir).src.delivery_pages)
    return recs.select("fetch_id", "page_offset", F.col("pos").cast("int"), "object_id")


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order date-times (whole seconds) of every order document, with parts."""
    docs = Layers(spark, source_dir).src.order_docs
    ts = (docs.select(to_whole_second(parse_time(
        text_field(parse_strict("doc"), "$.date"))).alias("ts"))
          .where(F.col("ts").isNotNull()).distinct())
    parts = calendar_columns(F.col("ts"))
    return ts.select("ts", *[parts[c].alias(c) for c in ("year", "month", "day", "date", "time")])


def cast_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity and money of every sales item, cast exactly."""
    events = Layers(spark, source_dir).src.outbox_events
    ev = (events.where(F.col("event_type") == dim.BONUS_TRANSACTION)
          .select("id", parse_strict("event_value").alias("_v"))
          .where(F.col("_v").isNotNull()))
    items = ev.select(F.col("id").alias("event_id"),
                      F.posexplode(array_field(F.col("_v"), "$.product_payments"))
                      .alias("item_pos", "_it"))
    it = F.col("_it")
    return items.select("event_id", F.col("item_pos").cast("int"),
                        whole_number(it, "$.quantity").alias("quantity"),
                        money(it, "$.price").alias("price"),
                        money(it, "$.product_cost").alias("product_cost"),
                        money(it, "$.bonus_payment").alias("bonus_payment"),
                        money(it, "$.bonus_grant").alias("bonus_grant"))


def stamp_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity stamps of staged restaurants."""
    r = Layers(spark, source_dir).stg_restaurants
    cols = validity_columns(F.col("update_ts"))
    return r.select(F.col("object_id").alias("restaurant_id"),
                    cols["active_from"].alias("active_from"), cols["active_to"].alias("active_to"))


# --- lookups ---------------------------------------------------------------------------------
def lookup_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each staged order's restaurant, user and calendar time resolve."""
    layers = Layers(spark, source_dir)
    o = dim.order_fields(layers.stg_orders)
    o = found_flag(o, layers.dm_restaurants, "restaurant_id", "restaurant_id", "restaurant_found")
    o = found_flag(o, layers.dm_users, "user_id", "user_id", "user_found")
    o = found_flag(o, layers.dm_timestamps, "doc_update_ts", "ts", "timestamp_found")
    return o.select(F.col("object_id").alias("order_key"), "restaurant_found", "user_found",
                    "timestamp_found")


def split_unresolved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every sales item: accepted, or rejected for its order or product."""
    layers = Layers(spark, source_dir)
    items, malformed = dim.sales_items(layers.stg_events)
    i = found_flag(items, layers.dm_orders_loaded, "order_key", "order_key", "_o")
    i = found_flag(i, layers.dm_products, "product_id", "product_id", "_p")
    outcome = (F.when(~F.col("_o"), "order").when(~F.col("_p"), "product")
               .otherwise("accepted"))
    rows = i.select("event_id", "item_pos", outcome.alias("outcome"))
    bad = malformed.select("event_id", F.lit(None).cast("int").alias("item_pos"),
                           F.lit("malformed").alias("outcome"))
    return rows.unionByName(bad)


def resolve_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each staged delivery's order and courier are known."""
    layers = Layers(spark, source_dir)
    d = dim.delivery_fields(layers.stg_deliveries)
    d = found_flag(d, layers.dm_orders_loaded, "order_key", "order_key", "order_found")
    d = found_flag(d, layers.dm_couriers, "courier_id", "courier_id", "courier_found")
    return d.select("object_id", "delivery_id", "order_found", "courier_found",
                    (F.col("order_found") & F.col("courier_found")).alias("resolved"))


def courier_ledger_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly courier pay over orders resolved in the calendar by the day they were placed."""
    return Layers(spark, source_dir, time_field="date").courier_ledger


def monthly_payout_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whom to pay for each month and how much: every restaurant and courier of both marts."""
    layers = Layers(spark, source_dir)
    return marts.payout_register(layers.settlement_report, layers.courier_ledger)
