"""Approximate trade-size quantiles and daily distinct counts against exact values."""

import bisect
import os
from collections import defaultdict

import duckdb
import pytest

from marketlake.plans import feed_jobs


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_trade_size_quantiles_are_within_one_percent_rank(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT trade_id, sec_code, match_volume FROM read_parquet('{d}/ticks.parquet')"
    ).fetchall()
    sizes = defaultdict(list)
    for _, code, vol in rows:
        sizes[code].append(vol)
    for v in sizes.values():
        v.sort()
    got = {r["sec_code"]: r for r in feed_jobs.trade_size_quantiles_job(spark, d).collect()}
    assert set(got) == set(sizes)
    for code, vols in sizes.items():
        n = len(vols)
        r = got[code]
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo, hi = bisect.bisect_left(vols, v), bisect.bisect_right(vols, v)
            assert hi > lo, (code, col)  # the value is one of the security's trade sizes
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (code, col, lo, hi, target)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_active_securities_within_five_percent(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    exact = dict(
        duckdb.connect()
        .execute(f"SELECT trading_date, count(DISTINCT sec_code) FROM read_parquet('{d}/ticks.parquet') GROUP BY 1")
        .fetchall()
    )
    got = {r["trading_date"]: r["active_securities"] for r in feed_jobs.active_securities_per_day_job(spark, d).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
