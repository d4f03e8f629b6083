"""Declared schemas: source tables, warehouse tables and their defaults.

Nothing is inferred.  Each warehouse table has a fixed column list with Spark
types; ``conform`` (in ``operators.merge``) shapes written rows to it.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RANK_DECIMAL = T.DecimalType(19, 5)
RATE_AVG = T.DecimalType(3, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# --- source tables, as the loaders receive them -------------------------------
SOURCES: dict[str, T.StructType] = {
    "loyalty_ranks": _struct(("id", T.LongType()), ("name", T.StringType()),
                             ("bonus_percent", RANK_DECIMAL),
                             ("min_payment_threshold", RANK_DECIMAL)),
    "loyalty_users": _struct(("id", T.LongType()), ("order_user_id", T.StringType())),
    "outbox_events": _struct(("id", T.LongType()), ("event_ts", TS),
                             ("event_type", T.StringType()), ("event_value", T.StringType())),
    "restaurant_docs": _struct(("object_id", T.StringType()), ("update_ts", TS),
                               ("doc", T.StringType())),
    "user_docs": _struct(("object_id", T.StringType()), ("update_ts", TS),
                         ("doc", T.StringType())),
    "order_docs": _struct(("object_id", T.StringType()), ("update_ts", TS),
                          ("doc", T.StringType())),
    "order_import_docs": _struct(("object_id", T.StringType()), ("update_ts", TS),
                                 ("doc", T.StringType())),
    "courier_pages": _struct(("fetch_id", T.StringType()), ("run_date", T.DateType()),
                             ("load_ts", TS), ("page_offset", T.IntegerType()),
                             ("body", T.StringType())),
    "delivery_pages": _struct(("fetch_id", T.StringType()), ("run_date", T.DateType()),
                              ("load_ts", TS), ("page_offset", T.IntegerType()),
                              ("body", T.StringType())),
}

# --- staging ------------------------------------------------------------------
ENVELOPE = _struct(("object_id", T.StringType()), ("object_value", T.StringType()),
                   ("update_ts", TS))

STAGING: dict[str, T.StructType] = {
    "stg_ranks": _struct(("id", T.LongType()), ("name", T.StringType()),
                         ("bonus_percent", RANK_DECIMAL),
                         ("min_payment_threshold", RANK_DECIMAL)),
    "stg_bonus_users": _struct(("id", T.LongType()), ("order_user_id", T.StringType())),
    "stg_events": _struct(("id", T.LongType()), ("event_ts", TS),
                          ("event_type", T.StringType()), ("event_value", T.StringType())),
    "stg_restaurants": ENVELOPE,
    "stg_users": ENVELOPE,
    "stg_orders": ENVELOPE,
    "stg_couriers": ENVELOPE,
    "stg_deliveries": ENVELOPE,
}

# Zero defaults for columns a writer may omit (not for explicit nulls).
DEFAULTS: dict[str, dict[str, object]] = {
    "stg_ranks": {"bonus_percent": 0, "min_payment_threshold": 0},
}

# --- dimensional layer --------------------------------------------------------
DIMENSIONAL: dict[str, T.StructType] = {
    "dm_users": _struct(("id", T.LongType()), ("user_id", T.StringType()),
                        ("user_name", T.StringType()), ("user_login", T.StringType())),
    "dm_restaurants": _struct(("id", T.LongType()), ("restaurant_id", T.StringType()),
                              ("restaurant_name", T.StringType()),
                              ("active_from", TS), ("active_to", TS)),
    "dm_timestamps": _struct(("id", T.LongType()), ("ts", TS), ("year", T.ShortType()),
                             ("month", T.ShortType()), ("day", T.ShortType()),
                             ("time", T.StringType()), ("date", T.DateType())),
    "dm_products": _struct(("id", T.LongType()), ("product_id", T.StringType()),
                           ("product_name", T.StringType()), ("product_price", MONEY),
                           ("restaurant_id", T.StringType()),
                           ("active_from", TS), ("active_to", TS)),
    "dm_orders": _struct(("id", T.LongType()), ("order_key", T.StringType()),
                         ("order_status", T.StringType()), ("restaurant_id", T.StringType()),
                         ("user_id", T.StringType()), ("order_ts", TS),
                         ("courier_id", T.StringType())),
    "dm_couriers": _struct(("id", T.LongType()), ("courier_id", T.StringType()),
                           ("courier_name", T.StringType())),
    "fct_product_sales": _struct(("event_id", T.LongType()), ("item_pos", T.IntegerType()),
                                 ("order_key", T.StringType()), ("product_id", T.StringType()),
                                 ("count", T.IntegerType()), ("price", MONEY),
                                 ("total_sum", MONEY), ("bonus_payment", MONEY),
                                 ("bonus_grant", MONEY)),
    "fct_deliveries": _struct(("id", T.LongType()), ("delivery_id", T.StringType()),
                              ("order_key", T.StringType()), ("courier_id", T.StringType()),
                              ("delivery_ts", TS), ("rate", T.IntegerType()),
                              ("sum", MONEY), ("tip_sum", MONEY)),
}

# --- marts --------------------------------------------------------------------
MARTS: dict[str, T.StructType] = {
    "dm_settlement_report": _struct(
        ("restaurant_id", T.StringType()), ("restaurant_name", T.StringType()),
        ("settlement_date", T.DateType()), ("orders_count", T.LongType()),
        ("orders_total_sum", MONEY), ("orders_bonus_payment_sum", MONEY),
        ("orders_bonus_granted_sum", MONEY), ("order_processing_fee", MONEY),
        ("restaurant_reward_sum", MONEY)),
    "dm_courier_ledger": _struct(
        ("courier_id", T.StringType()), ("courier_name", T.StringType()),
        ("settlement_year", T.IntegerType()), ("settlement_month", T.IntegerType()),
        ("orders_count", T.LongType()), ("orders_total_sum", MONEY),
        ("rate_avg", RATE_AVG), ("order_processing_fee", MONEY),
        ("courier_order_sum", MONEY), ("courier_tips_sum", MONEY),
        ("courier_reward_sum", MONEY)),
}

MART_KEYS = {
    "dm_settlement_report": ["restaurant_id", "settlement_date"],
    "dm_courier_ledger": ["courier_id", "settlement_year", "settlement_month"],
}

# Rejected rows of every load share one shape: the target, the rule or reason,
# the row's key as text and the staged row's own ordering (kept for retries).
REJECTS = _struct(("target", T.StringType()), ("reason", T.StringType()),
                  ("row_key", T.StringType()), ("event_id", T.LongType()),
                  ("item_pos", T.IntegerType()), ("missing", T.StringType()))

TABLES: dict[str, T.StructType] = {**STAGING, **DIMENSIONAL, **MARTS, "rejects": REJECTS}
