"""Reports over staged data of several sources: order reconciliation and loyalty accounts.

Each brings the rows of all sources to one shape and groups them by key once, with sums and
latest values combined before the shuffle, instead of joining the sources to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.jsonf import array_field, field, money, text_field
from ledgerflow.functions.money import is_closed
from ledgerflow.plans.dimensional import BONUS_TRANSACTION
from ledgerflow.plans.layers import Layers

TOTAL = "decimal(24,2)"


def _amount(value: Column, path: str) -> Column:
    return F.coalesce(money(value, path), F.lit(0).cast("decimal(14,2)"))


def _item_sum(event: Column, member: str) -> Column:
    """Sum of an amount over the items of a sales event; 0 without items."""
    return F.coalesce(F.aggregate(
        array_field(event, "$.product_payments"), F.lit(0).cast(TOTAL),
        lambda total, item: (total + _amount(item, f"$.{member}")).cast(TOTAL)),
        F.lit(0).cast(TOTAL))


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast(TOTAL).alias(name)


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order that any source names, what each source says of it, and the first mismatch."""
    layers = Layers(spark, source_dir)
    v = F.col("_v")
    documents = layers.stg_orders.select("update_ts", F.parse_json("object_value").alias("_v")).select(
        text_field(v, "$._id").alias("order_key"),
        F.struct("update_ts", text_field(v, "$.final_status").alias("status"),
                 _amount(v, "$.cost").alias("cost")).alias("document"))
    sales = (layers.stg_events.where(F.col("event_type") == BONUS_TRANSACTION)
             .select(F.parse_json("event_value").alias("_v"))
             .select(text_field(v, "$.order_id").alias("order_key"), F.lit(1).alias("sales_events"),
                     _item_sum(v, "product_cost").alias("sales_sum")))
    deliveries = layers.stg_deliveries.select(F.parse_json("object_value").alias("_v")).select(
        text_field(v, "$.order_id").alias("order_key"), F.lit(1).alias("deliveries"),
        _amount(v, "$.sum").alias("delivered_sum"))
    orders = (documents.unionByName(sales, allowMissingColumns=True)
              .unionByName(deliveries, allowMissingColumns=True)
              .where(F.col("order_key").isNotNull()).groupBy("order_key")
              .agg(F.max("document").alias("document"), F.count("sales_events").alias("sales_events"),
                   _total("sales_sum"), F.count("deliveries").alias("deliveries"),
                   _total("delivered_sum")))
    closed = F.coalesce(is_closed(F.col("document.status")), F.lit(False))
    issue = (F.when(F.col("document").isNull(), "no_document")
             .when(~closed & (F.col("sales_events") > 0), "not_closed")
             .when(~closed, "ok")
             .when(F.col("sales_events") == 0, "no_sales")
             .when(F.col("sales_events") > 1, "repeated_sales")
             .when(F.col("sales_sum") != F.col("document.cost"), "amount")
             .when(F.col("deliveries") == 0, "no_delivery").otherwise("ok"))
    return orders.select("order_key", F.col("document.status").alias("order_status"),
                         F.col("document.cost").alias("order_cost"), "sales_events", "sales_sum",
                         "deliveries", "delivered_sum", issue.alias("issue"))


def loyalty_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loyalty account's user, current rank and balance, and bonuses spent and earned."""
    layers = Layers(spark, source_dir)
    v, kind = F.col("_v"), F.col("event_type")
    user_id = field(v, "$.user_id", "variant")
    latest = lambda type_, value: F.when(kind == type_, F.struct("event_ts", "id", value.alias("value")))
    bonuses = lambda member: F.when(kind == BONUS_TRANSACTION, _item_sum(v, member))
    events = (layers.stg_events.where(kind.isin("user_rank", "user_balance", BONUS_TRANSACTION))
              .withColumn("_v", F.parse_json("event_value"))
              .select(F.when(F.schema_of_variant(user_id) == "BIGINT",
                             field(v, "$.user_id", "bigint")).alias("account_id"),
                      latest("user_rank", field(v, "$.rank_id", "bigint")).alias("rank"),
                      latest("user_balance", money(v, "$.balance")).alias("balance"),
                      bonuses("bonus_payment").alias("bonus_spent"),
                      bonuses("bonus_grant").alias("bonus_granted"))
              .where(F.col("account_id").isNotNull()))
    known = layers.src.loyalty_users.select(F.col("id").alias("account_id"), "order_user_id")
    accounts = (known.unionByName(events, allowMissingColumns=True).groupBy("account_id")
                .agg(F.max("order_user_id").alias("order_user_id"),
                     F.max("rank")["value"].alias("rank_id"),
                     F.max("balance")["value"].alias("balance"),
                     _total("bonus_spent"), _total("bonus_granted")))
    users = layers.stg_users.select(
        F.col("object_id").alias("order_user_id"),
        text_field(F.parse_json("object_value"), "$.name").alias("user_name"))
    ranks = layers.src.loyalty_ranks.select(F.col("id").alias("rank_id"),
                                            F.col("name").alias("rank_name"))
    return (accounts.join(users, "order_user_id", "left").join(ranks, "rank_id", "left")
            .select("account_id", "order_user_id", "user_name", "rank_id", "rank_name", "balance",
                    "bonus_spent", "bonus_granted"))
