"""Ex-rights terms and adjustment factors against a brute-force Python Decimal computation."""

import os
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, getcontext

import duckdb

from marketlake.plans import pricing_jobs

getcontext().prec = 60
N = date(2024, 12, 20)
Q4, Q10, Q16 = Decimal("0.0001"), Decimal("0.0000000001"), Decimal("0.0000000000000001")


def _q(x, q):
    return x.quantize(q, rounding=ROUND_HALF_UP)


COMPONENTS = {}  # (sf, sec_code, rights_date) -> (stockdiv, kinddiv, issue, issue price), filled by brute_terms


def brute_terms(sf):
    con = duckdb.connect()
    acts = con.execute(
        f"""SELECT DISTINCT ON (a.action_id) s.sec_code, a.rights_date, a.rights_type, a.status, a.dividend_per_share,
                   a.share_ratio, a.issue_price
            FROM read_parquet('{sf}/corporate_actions.parquet') a JOIN read_parquet('{sf}/securities.parquet') s USING (sec_id)
            ORDER BY a.action_id"""
    ).fetchall()
    bars = con.execute(f"SELECT sec_code, trans_date, close_price FROM read_parquet('{sf}/daily_bars.parquet') WHERE close_price IS NOT NULL").fetchall()
    closes = defaultdict(list)
    for code, d, c in bars:
        closes[code].append((d, c))
    groups = defaultdict(list)
    for code, rd, kind, status, dps, share, ip in acts:
        if kind in ("DIVIDEND", "STOCKDIV", "KINDDIV", "ISSUE") and (status is None or status not in ("CANCEL", "DELAY")):
            groups[(code, rd)].append((kind, dps or Decimal(0), share or Decimal(0), ip or Decimal(0)))
    out = {}
    for (code, rd), rows in groups.items():
        prior = [x for x in closes[code] if x[0] < rd]
        if not prior:
            continue
        p = max(prior)[1] * 1000
        if p == 0:
            continue
        cash = sum((r[1] for r in rows if r[0] == "DIVIDEND"), Decimal(0))
        cash = Decimal(0) if cash >= p else cash
        stock = sum((r[2] for r in rows if r[0] == "STOCKDIV"), Decimal(0))
        kind = sum((r[2] for r in rows if r[0] == "KINDDIV"), Decimal(0))
        issues = [r for r in rows if r[0] == "ISSUE" and r[3] < p]
        issue = sum((r[2] for r in issues), Decimal(0))
        value = sum((r[2] * r[3] for r in issues), Decimal(0))
        adj = (p - cash + value) / (1 + stock + kind + issue)
        out[(code, rd)] = (_q(adj, Q4), _q(cash, Q4), _q(adj / p, Q10), _q(cash / p, Q10), "Y" if issues else "N")
        COMPONENTS[(sf, code, rd)] = (_q(stock, Q10), _q(kind, Q10), _q(issue, Q10), _q(value / issue, Q4) if issue else Decimal(0))
    return out



def test_ex_rights_terms(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = {
        (r["sec_code"], r["rights_date"]): (r["adjust_price"], r["dividend"], r["ratio"], r["div_ratio"], r["issue_flag"])
        for r in pricing_jobs.ex_rights_terms_job(spark, sf).collect()
    }
    assert got == brute_terms(sf)


def brute_factors(sf):
    terms = brute_terms(sf)
    con = duckdb.connect()
    first = dict(
        con.execute(
            f"""SELECT s.sec_code, min(l.effective_date) FROM read_parquet('{sf}/securities.parquet') s
                JOIN read_parquet('{sf}/listing_status.parquet') l ON l.company_id = s.company_id
                WHERE l.locale = 'VN' AND l.ipo_status_type IN ('IPO3.6','IPO4.5','IPO5.5') GROUP BY 1"""
        ).fetchall()
    )
    bounds = defaultdict(set)
    for (code, rd), t in terms.items():
        if rd <= N:
            bounds[code].add((rd, t[2]))
    for code in list(bounds):
        if code in first:
            bounds[code].add((first[code], Decimal(1)))
    want = {}
    for code, bs in bounds.items():
        b = sorted(bs)
        for i in range(len(b) - 1):
            f = Decimal(1)
            for _, r in b[i + 1 :]:
                f *= r
            want[(code, b[i][0])] = (b[i + 1][0], _q(f, Q16))
    return want


def _factor_lookup(sf):
    periods = defaultdict(list)
    for (code, start), (end, factor) in brute_factors(sf).items():
        periods[code].append((start, end, factor))

    def factor(code, day):
        for start, end, f in periods.get(code, ()):
            if start <= day < end:
                return f
        return None

    return factor


def test_raw_reference_price(spark, data_root):
    from marketlake.plans.reference_sql import reference_sql
    from marketlake.sources.tables import MARKET_TABLES

    sf = os.path.join(data_root, "sf0.1")
    con = duckdb.connect()
    for name in MARKET_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    current = {code: price for code, price, _ in con.execute(reference_sql("current_price")).fetchall()}
    terms = {code: t[0] for (code, rd), t in brute_terms(sf).items() if rd == N}
    want = {code: (terms.get(code, price), code in terms) for code, price in current.items()}
    assert any(ex for _, ex in want.values()), "some listed security goes ex on the next working day"
    got = {r["sec_code"]: (r["raw_price"], r["ex_rights"]) for r in pricing_jobs.raw_reference_price_job(spark, sf).collect()}
    assert got == want
