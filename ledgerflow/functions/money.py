"""Settlement arithmetic: the status filter, the fee split and courier pay tiers.

All money is ``decimal``; literals are ``Decimal`` so no expression falls back
to binary floating point, and every stored value is rounded once, half away
from zero, when cast to its two-place column.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps a quarter of an order's value; the restaurant gets the rest
# less the bonuses the customer spent; the courier keeps 95% of tips.
PLATFORM_FEE = Decimal("0.25")
RESTAURANT_SHARE = Decimal("0.75")
COURIER_TIP_SHARE = Decimal("0.95")
CLOSED = "CLOSED"


def dec(value) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def round_money(value: Column) -> Column:
    return value.cast("decimal(14,2)")


def is_closed(status: Column) -> Column:
    """Exactly ``CLOSED``: case and blanks matter."""
    return status == F.lit(CLOSED)


def processing_fee(total: Column) -> Column:
    return total * dec(PLATFORM_FEE)


def restaurant_reward(total: Column, bonus_payment: Column) -> Column:
    return total * dec(RESTAURANT_SHARE) - bonus_payment


def courier_tip_share(tips: Column) -> Column:
    return tips * dec(COURIER_TIP_SHARE)


@dataclass(frozen=True)
class Tier:
    """Courier pay for a mean rating below ``below`` (None: no upper bound)."""
    below: Decimal | None
    pct: Decimal
    floor: Decimal


# Pay tiers by mean rating: percentage of order value and minimum per order.
# The warehouse SQL starts the top tier at 4.8; the written specification at 4.9.
TIERS_SQL = (
    Tier(Decimal("4"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.8"), Decimal("0.08"), Decimal("175")),
    Tier(None, Decimal("0.10"), Decimal("200")),
)
TIERS_DOCUMENTED = (
    Tier(Decimal("4"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    Tier(None, Decimal("0.10"), Decimal("200")),
)


def mean_below(rate_sum: Column, count: Column, bound: Decimal) -> Column:
    """``rate_sum / count < bound`` in exact integer arithmetic (the mean is never rounded)."""
    scale = 10 ** max(0, -bound.as_tuple().exponent)
    return rate_sum.cast("decimal(38,0)") * F.lit(scale) < count.cast("decimal(38,0)") * dec(bound * scale)


def tier_index(rate_sum: Column, count: Column, tiers=TIERS_SQL) -> Column:
    """0-based index of the tier that the exact mean rating falls in."""
    expr = None
    for i, tier in enumerate(tiers):
        if tier.below is None:
            expr = F.lit(i) if expr is None else expr.otherwise(F.lit(i))
            break
        cond = mean_below(rate_sum, count, tier.below)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def tier_value(index: Column, tiers, attr: str) -> Column:
    """The ``pct`` or ``floor`` of the tier at ``index``."""
    expr = None
    for i, tier in enumerate(tiers):
        value = dec(getattr(tier, attr))
        expr = F.when(index == i, value) if expr is None else expr.when(index == i, value)
    return expr
