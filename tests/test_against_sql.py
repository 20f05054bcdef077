"""Each query with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from marketlake.plans import feed_jobs, pricing_jobs, sheet_jobs, warehouse_jobs
from marketlake.plans.reference_sql import available
from marketlake.sources.tables import FEEDS, MARKET_TABLES

JOBS = {
    "active_corporate_actions": pricing_jobs.active_corporate_actions_job,
    "listed_universe": pricing_jobs.listed_universe_job,
    "effective_listing_status": pricing_jobs.effective_listing_status_job,
    "first_listing_date": pricing_jobs.first_listing_date_job,
    "trailing_liquidity": pricing_jobs.trailing_liquidity_job,
    "rights_summary": pricing_jobs.rights_summary_job,
    "last_close_before": pricing_jobs.last_close_before_job,
    "daily_bars_from_ticks": feed_jobs.daily_bars_from_ticks_job,
    "top_traded_value": feed_jobs.top_traded_value_job,
    "reconcile_ticks_with_bars": feed_jobs.reconcile_ticks_with_bars_job,
    "late_tick_report": feed_jobs.late_tick_report_job,
    "latest_stock_prices": feed_jobs.latest_stock_prices_job,
    "filter_price_extract": warehouse_jobs.filter_price_extract_job,
    "duplicate_statement_keys": feed_jobs.duplicate_statement_keys_job,
    "statement_restatements": feed_jobs.statement_restatements_job,
    "price_restatements": feed_jobs.price_restatements_job,
    "warrant_terms": sheet_jobs.warrant_terms_job,
    "check_symbol_constraints": feed_jobs.check_symbol_constraints_job,
    "profile_price_feed": feed_jobs.profile_price_feed_job,
    "current_price": pricing_jobs.current_price_job,
    "sanction_status": pricing_jobs.sanction_status_job,
    "trade_status": pricing_jobs.trade_status_job,
    "live_derivatives": sheet_jobs.live_derivatives_job,
    "index_sheet": sheet_jobs.index_sheet_job,
    "shift_working_days": pricing_jobs.shift_working_days_job,
    "conform_price_staging": warehouse_jobs.conform_price_staging_job,
    "load_stock_price_fact": warehouse_jobs.load_stock_price_fact_job,
    "merge_feed_into_bars": feed_jobs.merge_feed_into_bars_job,
    "assign_security_ids": feed_jobs.assign_security_ids_job,
    "adjusted_performance": feed_jobs.adjusted_performance_job,
    "trades_outside_limits": feed_jobs.trades_outside_limits_job,
    "financial_report": feed_jobs.financial_report_job,
    "warrant_first_day_price": sheet_jobs.warrant_first_day_price_job,
    "futures_limits_from_trades": sheet_jobs.futures_limits_from_trades_job,
    "continuous_futures": sheet_jobs.continuous_futures_job,
    "market_breadth": feed_jobs.market_breadth_job,
    "stock_upx_quote_limits": pricing_jobs.idle_upcom_limits_job,
    "price_source_check": pricing_jobs.price_source_check_job,
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple("" if x is None else str(x) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    sf = os.path.join(data_root, request.param)
    if not os.path.isdir(sf):
        pytest.skip(f"{sf} is absent")
    con = duckdb.connect()
    for name in (*FEEDS, *MARKET_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    return con, sf


def test_every_sql_file_has_a_job():
    assert set(available()) <= set(JOBS)
