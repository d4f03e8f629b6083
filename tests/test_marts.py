import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.plans import marts

LEDGER_CASES = [
    # ratings, order sums, tips, rate_avg, fee, M2 payout, M2 reward, M3 payout, M3 reward
    ([3, 4], ["1000", "5000"], ["10", "0"], "3.50", "1500.00", "300.00", "309.50", "350.00", "359.50"),
    ([4], ["1000"], ["0"], "4.00", "250.00", "150.00", "150.00", "150.00", "150.00"),
    ([4, 5], ["3000", "3000"], ["0.10", "0"], "4.50", "1500.00", "480.00", "480.10", "480.00", "480.10"),
    ([5, 5, 5, 5, 4], ["3000"] * 5, ["0"] * 5, "4.80", "3750.00", "1500.00", "1500.00", "1200.00", "1200.00"),
    ([5] * 50 + [4] * 51, ["3000"] * 101, ["0"] * 101, "4.50", "75750.00", "21210.00", "21210.00", "21210.00", "21210.00"),
    ([5] * 9 + [4], ["1000"] * 10, ["0"] * 10, "4.90", "2500.00", "2000.00", "2000.00", "2000.00", "2000.00"),
]


def _star(spark, rates, sums, tips):
    rows = [(f"d{i}", "c1", "Courier", f"o{i}", 2023, 3, r, D(s), D(t))
            for i, (r, s, t) in enumerate(zip(rates, sums, tips))]
    return spark.createDataFrame(rows, "delivery_id string, courier_id string, courier_name string, "
                                       "order_key string, settlement_year int, settlement_month int, "
                                       "rate int, sum decimal(14,2), tip_sum decimal(14,2)")


@pytest.mark.parametrize("case", LEDGER_CASES)
def test_ledger_golden_cases(spark, case):
    rates, sums, tips, avg, fee, m2_pay, m2_reward, m3_pay, m3_reward = case
    star = _star(spark, rates, sums, tips)
    m2 = marts.courier_ledger(star).first()
    m3 = marts.courier_ledger_documented(star).first()
    assert m2["rate_avg"] == D(avg) and m2["order_processing_fee"] == D(fee)
    assert (m2["courier_order_sum"], m2["courier_reward_sum"]) == (D(m2_pay), D(m2_reward))
    assert (m3["courier_order_sum"], m3["courier_reward_sum"]) == (D(m3_pay), D(m3_reward))


def test_settlement_golden_case(spark):
    day = dt.date(2023, 3, 1)
    rows = [(1, 0, "A", "CLOSED", "r1", "R", day, D("100.10"), D("10.00"), D("5.00")),
            (2, 0, "A", "CLOSED", "r1", "R", day, D("200.00"), D("0.00"), D("10.00")),
            (3, 0, "B", "CLOSED", "r1", "R", day, D("50.00"), D("0.00"), D("2.50")),
            (4, 0, "C", "CANCELLED", "r1", "R", day, D("999.00"), D("0.00"), D("0.00"))]
    star = spark.createDataFrame(rows, "event_id bigint, item_pos int, order_key string, "
                                       "order_status string, restaurant_id string, "
                                       "restaurant_name string, settlement_date date, "
                                       "total_sum decimal(14,2), bonus_payment decimal(14,2), "
                                       "bonus_grant decimal(14,2)")
    r = marts.settlement_report(star).first()
    assert r["orders_count"] == 2
    assert (r["orders_total_sum"], r["orders_bonus_payment_sum"], r["orders_bonus_granted_sum"]) \
        == (D("350.10"), D("10.00"), D("17.50"))
    assert (r["order_processing_fee"], r["restaurant_reward_sum"]) == (D("87.53"), D("252.58"))


def test_status_filter_is_exact(spark):
    day = dt.date(2023, 3, 1)
    rows = [(1, 0, "A", s, "r1", "R", day, D("1"), D("0"), D("0"))
            for s in ("Closed", "CLOSED ", "closed")]
    star = spark.createDataFrame(rows, "event_id bigint, item_pos int, order_key string, "
                                       "order_status string, restaurant_id string, "
                                       "restaurant_name string, settlement_date date, "
                                       "total_sum decimal(14,2), bonus_payment decimal(14,2), "
                                       "bonus_grant decimal(14,2)")
    assert marts.settlement_report(star).count() == 0
