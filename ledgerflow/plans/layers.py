"""The whole warehouse as one lazy plan over the sources.

``Layers`` exposes every staging, dimension and fact table of a single full
load as a DataFrame, without persisting anything in between: a mart query
becomes one plan from the source files to the result, in which Catalyst prunes
columns and pushes filters into the Parquet scans and adaptive execution reuses
shared shuffles.  Surrogate ids are not part of this view (they need stored
state); the persisted path is ``ledgerflow.plans.pipeline``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.merge import update_from_lookup
from ledgerflow.plans import dimensional as dim
from ledgerflow.plans import marts
from ledgerflow.plans import staging as stg
from ledgerflow.sources.tables import SourceFolder


class Layers:
    """Staging, dimensional and mart tables of one full load, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, source_dir: str, time_field: str = "update_ts"):
        self.spark = spark
        self.src = SourceFolder(spark, source_dir)
        self.time_field = time_field

    # -- staging -----------------------------------------------------------------
    @cached_property
    def _ranks(self):
        return stg.stage_ranks(self.src.loyalty_ranks)

    @cached_property
    def stg_ranks(self) -> DataFrame:
        return self._ranks[0]

    @cached_property
    def stg_bonus_users(self) -> DataFrame:
        return stg.stage_bonus_users(self.src.loyalty_users)

    @cached_property
    def _events(self):
        return stg.stage_events(self.src.outbox_events)

    @cached_property
    def stg_events(self) -> DataFrame:
        return self._events[0]

    def _docs(self, kind: str):
        source = {"restaurants": "restaurant_docs", "users": "user_docs", "orders": "order_docs"}[kind]
        return stg.stage_documents(getattr(self.src, source), kind, f"stg_{kind}")

    @cached_property
    def _restaurants(self):
        return self._docs("restaurants")

    @cached_property
    def _users(self):
        return self._docs("users")

    @cached_property
    def _orders(self):
        return self._docs("orders")

    @cached_property
    def stg_restaurants(self) -> DataFrame:
        return self._restaurants[0]

    @cached_property
    def stg_users(self) -> DataFrame:
        return self._users[0]

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._orders[0]

    @cached_property
    def _couriers(self):
        return stg.stage_api_records(self.src.courier_pages, "stg_couriers")

    @cached_property
    def _deliveries(self):
        return stg.stage_api_records(self.src.delivery_pages, "stg_deliveries")

    @cached_property
    def stg_couriers(self) -> DataFrame:
        return self._couriers[0]

    @cached_property
    def stg_deliveries(self) -> DataFrame:
        return self._deliveries[0]

    def staging_rejects(self, table: str) -> DataFrame:
        return {"stg_ranks": self._ranks, "stg_events": self._events,
                "stg_restaurants": self._restaurants, "stg_users": self._users,
                "stg_orders": self._orders, "stg_couriers": self._couriers,
                "stg_deliveries": self._deliveries}[table][1]

    # -- dimensional layer -----------------------------------------------------------
    @cached_property
    def _dm_users(self):
        return dim.user_rows(self.stg_users)

    @cached_property
    def dm_users(self) -> DataFrame:
        return self._dm_users[0]

    @cached_property
    def dm_restaurants(self) -> DataFrame:
        return dim.restaurant_rows(self.stg_restaurants)

    @cached_property
    def _dm_timestamps(self):
        return dim.calendar_rows(self.stg_orders)

    @cached_property
    def dm_timestamps(self) -> DataFrame:
        return self._dm_timestamps[0]

    @cached_property
    def dm_products(self) -> DataFrame:
        return dim.product_rows(self.stg_orders, self.dm_restaurants)

    @cached_property
    def _dm_orders(self):
        return dim.order_rows(self.stg_orders, self.dm_restaurants, self.dm_users,
                              self.dm_timestamps, self.time_field)

    @cached_property
    def dm_orders_loaded(self) -> DataFrame:
        """Orders as the order load leaves them (no courier yet)."""
        return self._dm_orders[0]

    @cached_property
    def _dm_couriers(self):
        return dim.courier_rows(self.stg_couriers)

    @cached_property
    def dm_couriers(self) -> DataFrame:
        return self._dm_couriers[0]

    @cached_property
    def dm_orders(self) -> DataFrame:
        """Orders with the courier of their newest delivery written on."""
        lookup = dim.order_courier_lookup(self.stg_deliveries, self.dm_couriers)
        return update_from_lookup(self.dm_orders_loaded, lookup, "order_key", "courier_id",
                                  F.col("courier_id"))

    @cached_property
    def _sales(self):
        items, malformed = dim.sales_items(self.stg_events)
        accepted, rejects = dim.sales_rows(items, self.dm_orders_loaded, self.dm_products)
        return accepted, rejects.unionByName(malformed)

    @cached_property
    def fct_product_sales(self) -> DataFrame:
        return self._sales[0]

    @cached_property
    def _deliveries_fct(self):
        return dim.delivery_rows(self.stg_deliveries, self.dm_orders_loaded, self.dm_couriers)

    @cached_property
    def fct_deliveries(self) -> DataFrame:
        return self._deliveries_fct[0]

    def dds_rejects(self, target: str) -> DataFrame:
        return {"dm_users": self._dm_users, "dm_timestamps": self._dm_timestamps,
                "dm_orders": self._dm_orders, "dm_couriers": self._dm_couriers,
                "fct_product_sales": self._sales,
                "fct_deliveries": self._deliveries_fct}[target][1]

    # -- marts ---------------------------------------------------------------------------
    @cached_property
    def sales_star(self) -> DataFrame:
        return marts.join_sales_star(self.fct_product_sales, self.dm_orders_loaded,
                                     self.dm_restaurants)

    @cached_property
    def delivery_star(self) -> DataFrame:
        return marts.join_delivery_star(self.fct_deliveries, self.dm_orders_loaded,
                                        self.dm_couriers)

    @cached_property
    def order_sales(self) -> DataFrame:
        """Sales facts with their order's status, restaurant and day, which the check that the
        order exists brings along."""
        items, _ = dim.sales_items(self.stg_events)
        return marts.dated_sales(dim.sales_rows(items, self.dm_orders_loaded, self.dm_products,
                                                marts.OF_SALES_ORDER)[0])

    @cached_property
    def order_deliveries(self) -> DataFrame:
        """Delivery facts with their order's month, from the same single join."""
        return marts.dated_deliveries(dim.delivery_rows(
            self.stg_deliveries, self.dm_orders_loaded, self.dm_couriers,
            marts.OF_DELIVERY_ORDER)[0])

    @cached_property
    def settlement_report(self) -> DataFrame:
        return marts.settlement_report(self.order_sales, self.dm_restaurants)

    @cached_property
    def courier_ledger(self) -> DataFrame:
        return marts.courier_ledger(self.order_deliveries, self.dm_couriers)
