"""Mart refreshes: validate a recomputed mart and merge it into the stored one.

* ``fail`` - any violated check fails the refresh and nothing is written;
* ``quarantine`` - rows breaking a check are set aside with their rule and
  unchanged values, the rest is stored;
* touched groups - only the mart keys that new facts touch are recomputed;
* ``legacy_merge`` - the warehouse's historical merge: stored keys take every
  column but the listed stale ones, new keys are inserted, none removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.quality import duplicates
from ledgerflow.plans import marts
from ledgerflow.plans.layers import Layers
from ledgerflow.session import new_run_root
from ledgerflow.storage import Warehouse

SETTLEMENT_MEASURES = ["orders_count", "orders_total_sum", "orders_bonus_payment_sum",
                       "orders_bonus_granted_sum", "order_processing_fee",
                       "restaurant_reward_sum"]
LEDGER_NON_NEGATIVE = ["orders_count", "orders_total_sum", "order_processing_fee"]
SPLIT_TS = "2024-01-01 00:00:00"


class RefreshFailed(RuntimeError):
    """A recomputed mart broke a check; the stored mart is unchanged."""


def _rule_column(df: DataFrame, keys: list[str], range_ok) -> DataFrame:
    required_ok = None
    for c in df.columns:
        cond = F.col(c).isNotNull()
        required_ok = cond if required_ok is None else required_ok & cond
    dup_keys = duplicates(df, keys, "t").select(F.col("key").alias("_dupkey"))
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    tagged = df.withColumn("_key", key_text).join(
        dup_keys, F.col("_key") == F.col("_dupkey"), "left")
    rule = (F.when(~required_ok, "required").when(~F.coalesce(range_ok, F.lit(True)), "range")
            .when(F.col("_dupkey").isNotNull(), "unique"))
    return tagged.withColumn("rule", rule).drop("_key", "_dupkey")


def settlement_rules(report: DataFrame) -> DataFrame:
    """The report with ``rule``: the first check the row breaks, or null."""
    ok = None
    for m in SETTLEMENT_MEASURES:
        cond = F.col(m) >= 0
        ok = cond if ok is None else ok & cond
    return _rule_column(report, marts.SETTLEMENT_KEYS, ok)


def ledger_rules(ledger: DataFrame) -> DataFrame:
    ok = F.col("rate_avg").between(0, 5)
    for m in LEDGER_NON_NEGATIVE:
        ok = ok & (F.col(m) >= 0)
    return _rule_column(ledger, marts.LEDGER_KEYS, ok)


def refresh(wh: Warehouse, table: str, new: DataFrame, rules, mode: str = "fail") -> DataFrame:
    """Validate ``new`` and make it the stored ``table`` (keys no longer produced vanish)."""
    checked = rules(new).cache()
    bad = checked.where(F.col("rule").isNotNull())
    if mode == "fail":
        if bad.limit(1).count():
            checked.unpersist()
            raise RefreshFailed(f"{table}: a recomputed row breaks a check")
        stored = wh.replace(table, checked.drop("rule"))
    else:
        wh.write_many({table: checked.where(F.col("rule").isNull()).drop("rule"),
                       f"{table}_quarantine": bad}, appends=[f"{table}_quarantine"])
        stored = wh.read(table)
    checked.unpersist()
    return stored


def refresh_touched(wh: Warehouse, table: str, facts: DataFrame, added: DataFrame,
                    keys: list[str], mart: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace the stored rows of the groups that ``added`` facts touch.

    ``mart`` sums those groups anew, from all ``facts`` of theirs and no others.
    """
    stored = wh.read(table)
    touched = added.select(*keys).distinct()
    kept = stored.join(touched, keys, "left_anti")
    fresh = mart(facts.join(touched, keys, "left_semi"))
    return wh.replace(table, kept.unionByName(fresh.select(*stored.columns)))


def legacy_merge(wh: Warehouse, table: str, new: DataFrame, keys: list[str],
                 stale: list[str]) -> DataFrame:
    """Stored keys take every column of ``new`` but ``stale``; new keys are inserted; none removed."""
    stored = wh.read(table)
    new_keys = new.select(*keys)
    untouched = stored.join(new_keys, keys, "left_anti")
    kept_cols = stored.select(*keys, *stale)
    updated = new.drop(*stale).join(kept_cols, keys, "inner")
    inserted = new.join(stored.select(*keys), keys, "left_anti")
    return wh.replace(table, untouched.unionByName(updated.select(*stored.columns))
                      .unionByName(inserted.select(*stored.columns)))


# --- jobs -------------------------------------------------------------------------------------
def _wh(spark, name):
    return Warehouse(spark, new_run_root(spark, name))


def settlement_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the settlement report and merge it; any check violation fails the refresh."""
    wh = _wh(spark, "settlement_refresh")
    new = Layers(spark, source_dir).settlement_report
    for _ in range(2):  # a second refresh changes nothing
        try:
            refresh(wh, "dm_settlement_report", new, settlement_rules)
        except RefreshFailed:
            pass
    return wh.read("dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS)


def ledger_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute the courier ledger and merge it, updating every column."""
    wh = _wh(spark, "ledger_refresh")
    new = Layers(spark, source_dir).courier_ledger
    try:
        refresh(wh, "dm_courier_ledger", new, ledger_rules)
    except RefreshFailed:
        pass
    return wh.read("dm_courier_ledger").select(*marts.LEDGER_COLUMNS)


def settlement_refresh_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store valid restaurant-days; set aside rows breaking a check, values unchanged."""
    wh = _wh(spark, "settlement_quarantine")
    refresh(wh, "dm_settlement_report", Layers(spark, source_dir).settlement_report,
            settlement_rules, mode="quarantine")
    return wh.read("dm_settlement_report").select(*marts.SETTLEMENT_COLUMNS)


def _before(col: str) -> F.Column:
    return F.col(col) < F.lit(SPLIT_TS).cast("timestamp_ntz")


def settlement_refresh_touched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report from early facts, then only restaurant-days touched by later facts recomputed."""
    layers = Layers(spark, source_dir)
    facts = layers.fct_product_sales
    orders, restaurants = layers.dm_orders_loaded, layers.dm_restaurants
    wh = _wh(spark, "settlement_touched")

    def report(sales: DataFrame) -> DataFrame:
        return marts.settlement_report(sales, restaurants)

    early = marts.order_sales(facts.where(_before("event_ts")), orders)
    wh.replace("dm_settlement_report", report(early))
    added = marts.order_sales(facts.where(~_before("event_ts")), orders)
    return refresh_touched(wh, "dm_settlement_report", marts.order_sales(facts, orders), added,
                           marts.SETTLEMENT_KEYS, report).select(*marts.SETTLEMENT_COLUMNS)


def _ledger_states(spark, source_dir, name):
    """A ledger of early deliveries, then all deliveries, the later ones, and how to sum them."""
    layers = Layers(spark, source_dir)
    facts, orders, couriers = layers.fct_deliveries, layers.dm_orders_loaded, layers.dm_couriers

    def ledger(deliveries: DataFrame) -> DataFrame:
        return marts.courier_ledger(deliveries, couriers)

    wh = _wh(spark, name)
    early = marts.order_deliveries(facts.where(_before("delivery_ts")), orders)
    wh.replace("dm_courier_ledger", ledger(early))
    added = marts.order_deliveries(facts.where(~_before("delivery_ts")), orders)
    return wh, marts.order_deliveries(facts, orders), added, ledger


def ledger_refresh_touched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger from early deliveries, then only courier-months touched by later ones recomputed."""
    wh, facts, added, ledger = _ledger_states(spark, source_dir, "ledger_touched")
    return refresh_touched(wh, "dm_courier_ledger", facts, added, marts.LEDGER_KEYS,
                           ledger).select(*marts.LEDGER_COLUMNS)


def ledger_refresh_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The historical ledger merge: stored months keep courier name and processing fee."""
    wh, facts, _, ledger = _ledger_states(spark, source_dir, "ledger_legacy")
    return legacy_merge(wh, "dm_courier_ledger", ledger(facts), marts.LEDGER_KEYS,
                        ["courier_name", "order_processing_fee"]).select(*marts.LEDGER_COLUMNS)


def ledger_refresh_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store valid courier-months; set aside rows breaking a check, values unchanged."""
    wh = _wh(spark, "ledger_quarantine")
    refresh(wh, "dm_courier_ledger", Layers(spark, source_dir).courier_ledger, ledger_rules,
            mode="quarantine")
    return wh.read("dm_courier_ledger").select(*marts.LEDGER_COLUMNS)
