"""Daily bars from trades: copies count once, and finding them leaves few partial bars to shuffle."""

from datetime import date, datetime
from decimal import Decimal

from marketlake.plans import intraday

SCHEMA = "trade_id long, sec_code string, trading_date date, trade_time timestamp_ntz, match_price decimal(20,4), match_volume long"


def _bars(spark, rows):
    trades = [(i, code, day, at, Decimal(price), volume) for i, code, day, at, price, volume in rows]
    return intraday.daily_bars_from_ticks(spark.createDataFrame(trades, SCHEMA).repartition(4))


def test_copies_count_once_also_without_a_code_date_or_time(spark):
    # trades made up for the test; every one comes twice, and trades 1 and 2 are simultaneous
    day, early, late = date(2024, 1, 2), datetime(2024, 1, 2, 9, 59), datetime(2024, 1, 2, 14, 0)
    rows = [
        (2, "A", day, early, 5, 10),
        (1, "A", day, early, 7, 10),
        (3, "A", day, late, 6, 20),
        (4, None, day, early, 3, 1),
        (5, "A", None, late, 4, 2),
        (6, "B", day, None, 8, 0),
    ]
    got = {(r.sec_code, r.trading_date): tuple(r)[2:] for r in _bars(spark, rows * 2).collect()}
    assert got == {
        ("A", day): (7, 7, 5, 6, 40, 3, 6),
        (None, day): (3, 3, 3, 3, 1, 1, 3),
        ("A", None): (4, 4, 4, 4, 2, 1, 4),
        ("B", day): (8, 8, 8, 8, 0, 1, None),
    }
    assert _bars(spark, []).count() == 0


def test_partial_bars_follow_the_hours_traded_not_the_number_of_tasks(spark):
    # trades made up for the test: 40 trades of one security within an hour
    rows = [(i, "A", date(2024, 1, 2), datetime(2024, 1, 2, 9, i), i + 1, 10) for i in range(40)]
    plan = _bars(spark, rows)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(trade_id" not in plan
    assert plan.count("Exchange hashpartitioning(sec_code") == 2
    assert plan.count("Sort [sec_code") == 2, "finding copies and partial bars share one sort"
