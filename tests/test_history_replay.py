"""SCD2 replays of the feeds against a plain Python replay of the same rules."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from marketlake.plans import warehouse_jobs
from marketlake.plans.specs import FINANCIAL_MODELS, FINANCIAL_STATEMENTS, FINANCIAL_STATEMENTS_BY_LINE, STOCK_EVENTS, SYMBOLS
from pyspark.sql.types import DateType, DecimalType, IntegerType

OPEN = date(9999, 1, 1)


def _typed(v, dtype):
    if v is None:
        return None
    if isinstance(dtype, DateType):
        try:
            return date.fromisoformat(str(v))
        except ValueError:
            return None
    if isinstance(dtype, IntegerType):
        return int(v)
    if isinstance(dtype, DecimalType):
        return Decimal(repr(float(v))).quantize(Decimal(1).scaleb(-dtype.scale), rounding=ROUND_HALF_UP)
    return v


def python_replay(sf, spec):
    con = duckdb.connect()
    feed = con.execute(f"SELECT * FROM read_parquet('{sf}/{spec.feed}.parquet')")
    names = [d[0] for d in feed.description]
    rows = feed.fetchall()
    by_date = defaultdict(list)
    for r in rows:
        rec = dict(zip(names, r))
        by_date[rec["fk_date"]].append(tuple(_typed(rec[c.feed], c.dtype) for c in spec.columns))
    wnames = spec.warehouse_names
    kidx = [wnames.index(k) for k in spec.keys]
    tidx = [wnames.index(t) for t in spec.tracked]
    widx = wnames.index(spec.window_column) if spec.window_column else None
    versions = []  # [values, fk, eff, end, valid]
    current = {}
    for fk in sorted(by_date):
        load = datetime.strptime(fk, "%Y%m%d").date()
        batch = set(by_date[fk])
        if widx is not None:
            lo, hi = load - timedelta(days=spec.window_back), load + timedelta(days=spec.window_ahead)
            batch = {r for r in batch if r[widx] is not None and lo <= r[widx] <= hi}
        per_key = defaultdict(list)
        for r in batch:
            key = tuple(r[i] for i in kidx)
            if any(k is None for k in key):
                continue
            per_key[key].append(r)
        for key, rs in per_key.items():
            if len(rs) != 1:
                continue
            r = rs[0]
            cur = current.get(key)
            if cur is None:
                v = [r, fk, load, OPEN, True]
                versions.append(v)
                current[key] = v
            elif any(cur[0][i] != r[i] for i in tidx):
                cur[3], cur[4] = load - timedelta(days=1), False
                v = [r, fk, load, OPEN, True]
                versions.append(v)
                current[key] = v
    return sorted(tuple(map(str, (*v[0], v[1], v[2], v[3], v[4]))) for v in versions)


@pytest.mark.parametrize(
    "job, spec",
    [
        (warehouse_jobs.load_symbol_history_job, SYMBOLS),
        (warehouse_jobs.load_financial_statement_history_job, FINANCIAL_STATEMENTS),
        (warehouse_jobs.load_financial_statement_history_by_line_job, FINANCIAL_STATEMENTS_BY_LINE),
        (warehouse_jobs.load_stock_event_history_job, STOCK_EVENTS),
        (warehouse_jobs.load_financial_model_history_job, FINANCIAL_MODELS),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_replay_matches_python(spark, data_root, job, spec, folder):
    sf = os.path.join(data_root, folder)
    got = sorted(tuple(map(str, r)) for r in job(spark, sf).collect())
    assert got == python_replay(sf, spec)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_symbol_change_labels_match_python(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    con = duckdb.connect()
    feed = con.execute(f"SELECT * FROM read_parquet('{sf}/symbol_feed.parquet') WHERE fk_date IS NOT NULL")
    names = [d[0] for d in feed.description]
    rows = [dict(zip(names, r)) for r in feed.fetchall()]
    latest = max(r["fk_date"] for r in rows)
    spec = SYMBOLS
    typed = lambda r: tuple(_typed(r[c.feed], c.dtype) for c in spec.columns)
    wnames = spec.warehouse_names
    kidx = wnames.index(spec.keys[0])
    tidx = [wnames.index(t) for t in spec.tracked]
    current = {}
    for fk in sorted({r["fk_date"] for r in rows if r["fk_date"] < latest}):
        per_key = defaultdict(set)
        for r in rows:
            if r["fk_date"] == fk and r["code"] is not None:
                per_key[r["code"]].add(typed(r))
        for code, rs in per_key.items():
            if len(rs) == 1:
                (v,) = rs
                if code not in current or any(current[code][i] != v[i] for i in tidx):
                    current[code] = v
    batch = defaultdict(set)
    for r in rows:
        if r["fk_date"] == latest and r["code"] is not None:
            batch[r["code"]].add(typed(r))
    want = {}
    for code, rs in batch.items():
        if len(rs) != 1:
            continue
        (v,) = rs
        if code not in current:
            want[code] = ("new", [])
        else:
            diff = [spec.columns[i].feed for i in tidx if current[code][i] != v[i]]
            want[code] = ("changed", diff) if diff else ("unchanged", [])
    got = {r["code"]: (r["change"], list(r["changed_columns"])) for r in warehouse_jobs.detect_symbol_changes_job(spark, sf).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_point_in_time_symbols_match_python(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    names = [*SYMBOLS.warehouse_names, "fk_date", "eff_date", "end_date", "valid"]
    day = "2024-12-10"
    want = set()
    for v in python_replay(sf, SYMBOLS):
        rec = dict(zip(names, v))
        if rec["eff_date"] <= day <= rec["end_date"]:
            want.add(tuple(rec[c] for c in ("symbol", "company_id", "status", "trading_floor", "company_name", "eff_date")))
    got = {tuple(map(str, r)) for r in warehouse_jobs.point_in_time_symbols_job(spark, sf).collect()}
    assert got == want
