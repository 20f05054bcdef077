"""Futures settled, priced, frozen and joined into one series, worked out by hand on made-up contracts."""

from datetime import date
from decimal import Decimal

import pytest

from marketlake.plans import futures as FU
from marketlake.plans.context import RunDay

D, N = date(2024, 12, 19), date(2024, 12, 20)
TERMS = (
    "derivative_code string, derivative_type string, exchange_code string, underlying_asset string, underlying_type string,"
    " issue_price decimal(20,4), first_trading_date date, last_trading_date date, price_range decimal(15,10), price_unit decimal(20,4),"
    " round_lot_status string, effective_date date, expiry_date date"
)
TRADES = (
    "derivative_code string, derivative_type string, trans_date date, close_price decimal(20,4), settlement_price decimal(20,4),"
    " modified_by string, modified_date timestamp"
)


def _terms(spark, *contracts):
    rows = [
        (code, "FU", "HNX", "VN30", "INDEX", None, first, last, Decimal("0.07"), Decimal("0.1"), status, first, None)
        for code, first, last, status in contracts
    ]
    return spark.createDataFrame(rows, TERMS)


def _trades(spark, *trades):
    rows = [(code, "FU", day, Decimal(close), settled and Decimal(settled), "board", None) for code, day, close, settled in trades]
    return spark.createDataFrame(rows, TRADES)


def test_settlement_reaches_only_the_days_trades_with_that_code(spark):
    trades = _trades(spark, ("F1", D, "1300", None), ("F2", D, "1310", "1311"), ("F3", D, "9", "8"), ("F1", date(2024, 12, 18), "1290", None))
    feed = spark.createDataFrame([("F1", Decimal("1300.5")), ("F3", None), ("F9", Decimal(1))], "symbol string, price_dsp decimal(20,4)")
    settled, _ = FU.apply_settlement(trades, feed, RunDay.of(D))
    got = {(r["derivative_code"], r["trans_date"].day): (r["settlement_price"], r["modified_by"]) for r in settled.collect()}
    assert got == {
        ("F1", 19): (Decimal("1300.5"), "settlement"),
        ("F2", 19): (1311, "board"),
        ("F3", 19): (None, "settlement"),
        ("F1", 18): (None, "board"),
    }


def test_sheet_rows_of_live_and_expired_futures(spark):
    start = date(2024, 6, 3)
    terms = _terms(spark, ("LIVE", start, date(2025, 1, 16), "H"), ("ENDED", start, D, "N"), ("LATER", date(2025, 1, 2), date(2025, 3, 20), "N"))
    trades = _trades(spark, ("LIVE", D, "1300", "1300.5"), ("ENDED", D, "1299", "1298.7"))
    live = FU.futures_sheet_rows(terms, trades, RunDay.of(D)).collect()
    assert [(r["sec_code"], r["trans_date"], r["basic_price"], r["ceiling_price"], r["floor_price"]) for r in live] == [
        ("LIVE", N, Decimal("1300.5"), Decimal("1391.5"), Decimal("1209.5"))
    ]
    statuses = ("halt_status", "trading_status", "round_lot_status", "admin_status", "trade_status", "sanction_status", "buyin_status")
    assert [live[0][s] for s in statuses] == ["H", "N", "N", "NRM", "NRM", "NRM", "N"]
    (ended,) = FU.expired_futures_rows(terms, trades, RunDay.of(D)).collect()
    price = Decimal("1298.7")
    assert (ended["sec_code"], ended["basic_price"], ended["ceiling_price"], ended["floor_price"]) == ("ENDED", price, price, price)
    assert [ended[s] for s in statuses] == ["Y", "S", "H", "DLD", "DLD", "DLD", "N"]


def test_continuous_series_is_adjusted_at_each_change_of_contract(spark):
    days = [date(2024, 12, d) for d in (2, 3, 4, 5, 6)]
    terms = _terms(spark, ("A", days[0], days[1], "N"), ("B", days[0], days[3], "N"), ("C", days[4], days[4], "N"))
    trades = _trades(
        spark, ("A", days[0], "100", None), ("A", days[1], "90", "100"), ("B", days[1], "110", None), ("B", days[2], "121", None),
        ("B", days[3], "0", None), ("C", days[4], "50", None),
    )
    got = [tuple(r) for r in FU.continuous_futures(terms, trades).orderBy("trans_date").collect()]
    assert [r[1:5] for r in got] == [(days[0], "A", 100, False), (days[1], "A", 100, False), (days[2], "B", 121, True), (days[4], "C", 50, True)]
    assert [r[5] for r in got] == pytest.approx([110, 110, 121, 50])
