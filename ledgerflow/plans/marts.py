"""Marts: the daily restaurant settlement and the monthly courier ledger.

Both are full recomputations over the dimensional layer: facts are joined to their order
only, then summed with map-side partial aggregation, so a restaurant or courier holding a large
share of all rows is pre-summed in every task before the shuffle, and its name is looked up for
the sums.  Money stays
decimal end to end and is rounded once, half away from zero, when cast to its
stored two-place type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import (
    TIERS_DOCUMENTED, TIERS_SQL, courier_tip_share, dec, is_closed, processing_fee,
    restaurant_reward, round_money, tier_index, tier_value)
from ledgerflow.operators.lookups import resolve

SETTLEMENT_COLUMNS = ["restaurant_id", "restaurant_name", "settlement_date", "orders_count",
                      "orders_total_sum", "orders_bonus_payment_sum",
                      "orders_bonus_granted_sum", "order_processing_fee",
                      "restaurant_reward_sum"]
LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]
LEDGER_KEYS = ["courier_id", "settlement_year", "settlement_month"]
SETTLEMENT_KEYS = ["restaurant_id", "settlement_date"]


# --- joins -----------------------------------------------------------------------------
OF_SALES_ORDER = ["order_status", "restaurant_id", "order_ts"]
OF_DELIVERY_ORDER = ["order_ts"]


def dated_sales(sales: DataFrame) -> DataFrame:
    """Sales that carry their order's columns, with the day they are settled."""
    return sales.select("event_id", "item_pos", "order_key", "order_status", "restaurant_id",
                        F.to_date("order_ts").alias("settlement_date"), "total_sum",
                        "bonus_payment", "bonus_grant")


def dated_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that carry their order's time, with the month they are settled."""
    return deliveries.select("delivery_id", "courier_id", "order_key",
                             F.year("order_ts").alias("settlement_year"),
                             F.month("order_ts").alias("settlement_month"),
                             "rate", "sum", "tip_sum")


def order_sales(sales: DataFrame, dm_orders: DataFrame) -> DataFrame:
    """Sales facts with their order's status, restaurant and day."""
    return dated_sales(resolve(sales, dm_orders, "order_key", "order_key",
                               {c: c for c in OF_SALES_ORDER}))


def order_deliveries(deliveries: DataFrame, dm_orders: DataFrame) -> DataFrame:
    """Delivery facts with their order's month."""
    return dated_deliveries(resolve(deliveries, dm_orders, "order_key", "order_key",
                                    {c: c for c in OF_DELIVERY_ORDER}))


def join_sales_star(sales: DataFrame, dm_orders: DataFrame, dm_restaurants: DataFrame
                    ) -> DataFrame:
    """Sales facts with their order's status and day and the restaurant's name."""
    s = resolve(order_sales(sales, dm_orders), dm_restaurants, "restaurant_id", "restaurant_id",
                {"restaurant_name": "restaurant_name"})
    return s.select("event_id", "item_pos", "order_key", "order_status", "restaurant_id",
                    "restaurant_name", "settlement_date", "total_sum", "bonus_payment",
                    "bonus_grant")


def join_delivery_star(deliveries: DataFrame, dm_orders: DataFrame, dm_couriers: DataFrame
                       ) -> DataFrame:
    """Delivery facts with their own courier's name and their order's month."""
    d = resolve(order_deliveries(deliveries, dm_orders), dm_couriers, "courier_id", "courier_id",
                {"courier_name": "courier_name"})
    return d.select("delivery_id", "courier_id", "courier_name", "order_key", "settlement_year",
                    "settlement_month", "rate", "sum", "tip_sum")


# --- aggregations ----------------------------------------------------------------------
def _summed(rows: DataFrame, keys: list[str], name: str, names: DataFrame | None,
            sums: dict) -> DataFrame:
    """Sums per ``keys`` with the ``name`` that ``names`` (or else the rows) gives to the first key.

    A name looked up after summing meets one row per group: all rows of a restaurant or courier
    that has a large share of them never need to come together.
    """
    columns = [value.alias(c) for c, value in sums.items()]
    if names is None:
        return rows.groupBy(*keys, name).agg(*columns)
    return resolve(rows.groupBy(*keys).agg(*columns), names, keys[0], keys[0], {name: name})


def agg_restaurant_day(sales: DataFrame, dm_restaurants: DataFrame | None = None) -> DataFrame:
    """Per restaurant and day over closed orders: distinct orders and exact sums.

    Amounts are summed per order first and then per day, which gives the exact
    distinct count without expanding every row for a distinct aggregate.
    Names come from ``dm_restaurants``, or from the sales if they carry them.
    """
    closed = sales.where(is_closed(F.col("order_status")))
    named = ["restaurant_name"] if dm_restaurants is None else []
    per_order = (closed.groupBy(*SETTLEMENT_KEYS, *named, "order_key")
                 .agg(F.sum("total_sum").alias("t"), F.sum("bonus_payment").alias("bp"),
                      F.sum("bonus_grant").alias("bg")))
    per_day = _summed(per_order, SETTLEMENT_KEYS, "restaurant_name", dm_restaurants, {
        "orders_count": F.count(F.lit(1)),
        "total_sum": F.sum("t").cast("decimal(24,2)"),
        "bonus_payment_sum": F.sum("bp").cast("decimal(24,2)"),
        "bonus_grant_sum": F.sum("bg").cast("decimal(24,2)")})
    return per_day.select("restaurant_id", "settlement_date", "restaurant_name",
                          "orders_count", "total_sum", "bonus_payment_sum", "bonus_grant_sum")


def agg_courier_month(deliveries: DataFrame, dm_couriers: DataFrame | None = None) -> DataFrame:
    """Per courier and order month: deliveries, order sum, rating sum and tips, exact."""
    return _summed(deliveries, LEDGER_KEYS, "courier_name", dm_couriers, {
        "orders_count": F.count(F.lit(1)),
        "orders_total_sum": F.sum("sum").cast("decimal(24,2)"),
        "rate_sum": F.sum("rate").cast("bigint"),
        "tips_sum": F.sum("tip_sum").cast("decimal(24,2)")}).select(
        *LEDGER_KEYS, "courier_name", "orders_count", "orders_total_sum", "rate_sum", "tips_sum")


# --- marts -------------------------------------------------------------------------------
def settlement_report(sales: DataFrame, dm_restaurants: DataFrame | None = None) -> DataFrame:
    """Daily amount owed to each restaurant for its closed orders."""
    a = agg_restaurant_day(sales, dm_restaurants)
    return a.select(
        "restaurant_id", "restaurant_name", "settlement_date",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        round_money(F.col("total_sum")).alias("orders_total_sum"),
        round_money(F.col("bonus_payment_sum")).alias("orders_bonus_payment_sum"),
        round_money(F.col("bonus_grant_sum")).alias("orders_bonus_granted_sum"),
        round_money(processing_fee(F.col("total_sum"))).alias("order_processing_fee"),
        round_money(restaurant_reward(F.col("total_sum"), F.col("bonus_payment_sum")))
        .alias("restaurant_reward_sum"))


def rate_avg(rate_sum, count):
    """Mean rating rounded half away from zero to two places (exact decimal division)."""
    return (rate_sum.cast("decimal(20,0)") / count.cast("decimal(20,0)")).cast("decimal(3,2)")


def tiered_payout(agg: DataFrame) -> DataFrame:
    """Each courier-month's pay percentage and floor under both tier lists."""
    i_sql = tier_index(F.col("rate_sum"), F.col("orders_count"), TIERS_SQL)
    i_doc = tier_index(F.col("rate_sum"), F.col("orders_count"), TIERS_DOCUMENTED)
    return agg.select(
        "courier_id", "settlement_year", "settlement_month", "orders_count", "rate_sum",
        tier_value(i_sql, TIERS_SQL, "pct").cast("decimal(3,2)").alias("pct_sql"),
        tier_value(i_sql, TIERS_SQL, "floor").cast("decimal(14,2)").alias("floor_sql"),
        tier_value(i_doc, TIERS_DOCUMENTED, "pct").cast("decimal(3,2)").alias("pct_doc"),
        tier_value(i_doc, TIERS_DOCUMENTED, "floor").cast("decimal(14,2)").alias("floor_doc"))


def _ledger(agg: DataFrame, order_sum) -> DataFrame:
    total, count, tips = F.col("orders_total_sum"), F.col("orders_count"), F.col("tips_sum")
    return agg.select(
        "courier_id", "courier_name", "settlement_year", "settlement_month",
        count.cast("bigint").alias("orders_count"),
        round_money(total).alias("orders_total_sum"),
        rate_avg(F.col("rate_sum"), count).alias("rate_avg"),
        round_money(processing_fee(total)).alias("order_processing_fee"),
        round_money(order_sum).alias("courier_order_sum"),
        round_money(tips).alias("courier_tips_sum"),
        round_money(order_sum + courier_tip_share(tips)).alias("courier_reward_sum"))


def courier_ledger(deliveries: DataFrame, dm_couriers: DataFrame | None = None,
                   tiers=TIERS_SQL) -> DataFrame:
    """Monthly amount owed to each courier: the floor applies to the month's total."""
    agg = agg_courier_month(deliveries, dm_couriers)
    idx = tier_index(F.col("rate_sum"), F.col("orders_count"), tiers)
    pct, floor = tier_value(idx, tiers, "pct"), tier_value(idx, tiers, "floor")
    order_sum = F.greatest(F.col("orders_total_sum") * pct, F.col("orders_count") * floor)
    return _ledger(agg, order_sum)


def courier_ledger_documented(deliveries: DataFrame, dm_couriers: DataFrame | None = None,
                              tiers=TIERS_DOCUMENTED) -> DataFrame:
    """Monthly amount owed to each courier with a floor per order.

    The tier depends on the month's mean rating, which is only known after the
    month is summed; instead of joining that back to every delivery, each
    delivery's pay is summed under every tier at once and the month then picks
    its tier's sum.  One aggregation, no second pass.
    """
    per_tier = {f"_pay{i}": F.sum(F.greatest(F.col("sum") * dec(t.pct), dec(t.floor)))
                for i, t in enumerate(tiers)}
    agg = _summed(deliveries, LEDGER_KEYS, "courier_name", dm_couriers, {
        "orders_count": F.count(F.lit(1)), "orders_total_sum": F.sum("sum"),
        "rate_sum": F.sum("rate").cast("bigint"), "tips_sum": F.sum("tip_sum"), **per_tier})
    idx = tier_index(F.col("rate_sum"), F.col("orders_count"), tiers)
    order_sum = None
    for i in range(len(tiers)):
        order_sum = (F.when(idx == i, F.col(f"_pay{i}")) if order_sum is None
                     else order_sum.when(idx == i, F.col(f"_pay{i}")))
    return _ledger(agg, order_sum)


def payout_register(report: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per payee and month; amounts are sums of the marts' own rounded values."""
    restaurants = (report.groupBy("restaurant_id", "restaurant_name",
                                  F.year("settlement_date").alias("payout_year"),
                                  F.month("settlement_date").alias("payout_month"))
                   .agg(F.sum("orders_count").alias("orders_count"),
                        F.sum("restaurant_reward_sum").cast("decimal(24,2)").alias("amount_due")))
    months = ["payout_year", "payout_month"]
    return restaurants.select(
        F.lit("restaurant").alias("payee_type"), F.col("restaurant_id").alias("payee_id"), *months,
        F.col("restaurant_name").alias("payee_name"), "orders_count", "amount_due").unionByName(
        ledger.select(
            F.lit("courier").alias("payee_type"), F.col("courier_id").alias("payee_id"),
            F.col("settlement_year").alias("payout_year"),
            F.col("settlement_month").alias("payout_month"),
            F.col("courier_name").alias("payee_name"), "orders_count",
            F.col("courier_reward_sum").cast("decimal(24,2)").alias("amount_due")))


def fee_split(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per closed order: platform fee, restaurant share and courier tip share.

    ``orders`` has ``order_key, order_status, cost, bonus_payment``; ``deliveries``
    one row per order with ``order_key, tip_sum`` (or none).
    """
    closed = orders.where(is_closed(F.col("order_status")))
    joined = closed.join(deliveries.select("order_key", "tip_sum"), "order_key", "left")
    return joined.select(
        "order_key",
        round_money(processing_fee(F.col("cost"))).alias("fee"),
        round_money(restaurant_reward(F.col("cost"), F.col("bonus_payment")))
        .alias("restaurant_share"),
        round_money(courier_tip_share(F.col("tip_sum"))).alias("courier_tip_share"))
