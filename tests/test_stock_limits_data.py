"""Published limits on real tables against the tick and band rules written out in plain Python."""

import os
from decimal import ROUND_CEILING, ROUND_FLOOR, ROUND_HALF_UP, Decimal

from marketlake.plans import pricing_jobs
from marketlake.sources.tables import read_table

MARKET = {"HOSTC": "STO", "HNX": "STX", "UPCOM": "UPX"}
BANDS = {"STO": ("0.07", "0.20"), "STX": ("0.10", "0.30"), "UPX": ("0.15", "0.40")}


def tick(market, klass, p):
    if market == "STO":
        if klass == "EF":
            return Decimal(10)
        return Decimal(10) if p < 10000 else Decimal(50) if p < 50000 else Decimal(100)
    if market == "STX":
        return Decimal(1) if klass in ("EF", "MF") else Decimal(100)
    return Decimal(100)


def to_tick(x, t, mode):
    return (x / t).quantize(Decimal(1), rounding=mode) * t


def expected(row):
    m, k, b, wide = row
    band = Decimal(BANDS[m][1 if wide else 0])
    basic = to_tick(b, tick(m, k, b), ROUND_HALF_UP)
    c = b if m == "STO" else to_tick(b, Decimal(100), ROUND_HALF_UP)
    up = c * (1 + band)
    ceiling = to_tick(up, tick(m, k, up), ROUND_FLOOR)
    down = b * (1 - band)
    floor_ = to_tick(down, tick(m, k, down), ROUND_CEILING)
    nudge = Decimal(10) if m == "STO" else Decimal(100)
    if ceiling == c:
        ceiling += nudge
    allowed = b >= 20 if m == "STO" else b > 200 if m == "STX" else b >= 200
    if floor_ == b and allowed:
        floor_ -= nudge
    return basic, ceiling, floor_


def test_limits_follow_the_rules_on_real_tables(spark, data_root):
    for sf in ("sf0.01", "sf0.1"):
        d = os.path.join(data_root, sf)
        sec = {r["sec_code"]: r for r in read_table(spark, d, "securities").collect()}
        raw = {r["sec_code"]: r["raw_price"] for r in pricing_jobs.raw_reference_price_job(spark, d).collect()}
        cur = {r["sec_code"]: r["current_price"] for r in pricing_jobs.current_price_job(spark, d).collect()}
        status = {r["sec_code"]: r["trade_status"] for r in pricing_jobs.trade_status_job(spark, d).collect()}
        cash = {r["sec_code"]: r["cash_dividend"] for r in pricing_jobs.rights_summary_job(spark, d).collect()}
        got = {r["sec_code"]: r for r in pricing_jobs.stock_price_limits_job(spark, d).collect()}
        want_codes = {c for c, b in raw.items() if b is not None and b != 0}
        assert set(got) == want_codes
        for code in want_codes:
            s = sec[code]
            m = MARKET[s["exchange_code"]]
            k = {"ETF": "EF", "IFC": "MF"}.get(s["sec_type"], "ST")
            b = raw[code]
            wide = status[code] in ("NWE", "SNE") or (cash.get(code, 0) > 0 and cur[code] is not None and b == cur[code])
            r = got[code]
            assert r["wide_band"] == wide
            assert (r["basic_price"], r["ceiling_price"], r["floor_price"]) == expected((m, k, b, wide)), code
