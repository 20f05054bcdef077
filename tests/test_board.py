"""Limits of idle UPCOM securities and the comparison of price sources, worked out by hand on made-up boards."""

from datetime import date
from decimal import Decimal

import pytest

from marketlake.plans import board as B
from marketlake.plans.context import RunDay
from marketlake.plans.pricing import StockPricing

D, N = date(2024, 12, 19), date(2024, 12, 20)
BOARD = (
    "code string, trade_date date, exchange_code string, floor_code string, first_listing_date date, basic_price decimal(20,4),"
    " close_price decimal(20,4), average_price decimal(20,4), ceiling_price decimal(20,4), floor_price decimal(20,4),"
    " matched_volume long, put_through_volume long, next_day_yield decimal(15,10)"
)


def _row(code, day=D, exchange="UPCOM", floor="03", listed=date(2020, 1, 2), basic=0, close=0, average=10040, up=11500, down=8600, volume=0, block=0, rights=None):
    prices = [None if p is None else Decimal(p) for p in (basic, close, average, up, down)]
    return (code, day, exchange, floor, listed, *prices, volume, block, rights if rights is None else Decimal(rights))


def test_idle_upcom_limits(spark):
    before = date(2024, 12, 2)
    rows = [
        _row("NEW", listed=N, up=14000, down=6000),
        _row("DORMANT"), _row("DORMANT", before, volume=60, block=39),
        _row("TENS", floor="10", close=5051, up=580, down=None), _row("TENS", before, volume=None, block=None),
        _row("MOVED", average=200, up=200, down=200), _row("MOVED", before),
        _row("LOW", average=0, basic=100, up=100, down=100), _row("LOW", before),
        _row("BUSY"), _row("BUSY", before, volume=60, block=40),
        _row("TRADED", listed=N, volume=1), _row("UNKNOWN", listed=N, volume=None), _row("RIGHTS", listed=N, rights="0.1"),
        _row("UNSEEN"), _row("OTHER", exchange="HNX", listed=N), _row("UNPRICED", listed=N, average=None),
        _row("NEW", listed=N, up=14000, down=6000),
    ]
    got = {r["code"]: tuple(r)[1:] for r in B.idle_upcom_limits(spark.createDataFrame(rows, BOARD), RunDay.of(D)).collect()}
    assert got == {
        "NEW": ("NWE", 10000, 14000, 6000),
        "DORMANT": ("SNE", 10000, 11500, 8600),
        "TENS": ("SNE", 5100, 5800, None),
        "MOVED": ("SNE", 200, 300, 100),
        "LOW": ("SNE", 100, 200, 100),
    }


def _pricing(spark, quotes, *sanctions):
    """Three dormant UPCOM securities of one listed company; only the first kept its quote's limits."""
    securities = [(i, c, 7, "STOCK", "UPCOM") for i, c in enumerate(("IDLE", "SOLD", "MAIN"), 1)]
    securities = spark.createDataFrame(securities, "sec_id long, sec_code string, company_id long, sec_type string, exchange_code string")
    listing = spark.createDataFrame(
        [(i, 7, kind, date(2020, 1, 2), None, "VN", None) for i, kind in enumerate(("IPO3.6", *sanctions))],
        "status_id long, company_id long, ipo_status_type string, effective_date date, expiration_date date, locale string, base_price decimal(20,4)",
    )
    bars = [(c, "UPCOM", date(2024, 12, 2), 10, 0, Decimal("10.0"), Decimal("10.0")) for c in ("IDLE", "SOLD")]
    bars = spark.createDataFrame(
        bars, "sec_code string, exchange_code string, trans_date date, volume long, put_through_volume long, average_price decimal(20,4), close_price decimal(20,4)"
    )
    actions = spark.createDataFrame(
        [],
        "action_id long, sec_id long, rights_type string, rights_date date, status string, share_ratio decimal(15,10), issue_price decimal(20,4),"
        " dividend_per_share decimal(20,4), dividend_yield decimal(15,10)",
    )
    quotes = spark.createDataFrame(
        quotes,
        "code string, floor_code string, basic_price decimal(20,4), close_price decimal(20,4), average_price decimal(20,4),"
        " ceiling_price decimal(20,4), floor_price decimal(20,4), nm_trading_qtty long, total_volume_traded long",
    )
    return StockPricing(securities, listing, quotes, bars, actions, RunDay.of(D))


def test_untraded_dormant_upcom_securities_keep_their_quotes_limits(spark):
    price = Decimal(10000)
    quotes = [(c, "03", price, price, price, Decimal(11000), None, 0, total) for c, total in (("IDLE", 0), ("SOLD", 5), ("MAIN", 0))]
    got = {r["sec_code"]: (r["basic_price"], r["ceiling_price"], r["floor_price"]) for r in _pricing(spark, quotes).limits().collect()}
    assert got == {"IDLE": (10000, 11000, None), "SOLD": (10000, 14000, 6000), "MAIN": (10000, 11500, 8500)}


def test_sources_never_borrow_from_each_other(spark):
    def prices(**by_code):
        return spark.createDataFrame([(c, None if p is None else Decimal(p)) for c, p in by_code.items()], "code string, price decimal(20,4)")

    codes = spark.createDataFrame([(c,) for c in "ABCDE"], "code string")
    out = B.compare_sources(codes, prices(A=110, B=50, C=None), prices(A=100, D=70), prices(B=40, C=30))
    got = {r["code"]: tuple(r)[1:] for r in out.collect()}
    assert got == {"A": (110, 100, 10), "B": (50, 40, 10), "C": (None, 30, None), "D": (None, 70, None), "E": (None, None, None)}
