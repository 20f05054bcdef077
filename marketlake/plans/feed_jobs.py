"""Jobs over the raw feeds, the tick table and the security master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.quality import constraint_violations, profile_numeric
from marketlake.plans import feeds as FD
from marketlake.plans import intraday as I
from marketlake.plans import warehouse as W
from marketlake.plans.performance import performance
from marketlake.sources.snapshots import Workspace
from marketlake.sources.tables import MarketData

PRICE_NUMERIC_COLUMNS = (
    "basicPrice",
    "ceilingPrice",
    "floorPrice",
    "open",
    "high",
    "low",
    "close",
    "average",
    "adOpen",
    "adHigh",
    "adLow",
    "adClose",
    "adAverage",
    "nmVolume",
    "nmValue",
    "ptVolume",
    "ptValue",
    "change",
    "adChange",
    "pctChange",
)

# Declared text lengths of the symbol table (characters).
SYMBOL_LENGTHS = {"code": 200, "floor": 5, "status": 100}


def latest_stock_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = FD.latest_stock_prices(MarketData(spark, data_dir).price_feed)
    return out.select("code", "date", "time", "close", "adClose", "fk_date")


def price_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.price_restatements(MarketData(spark, data_dir).price_feed)


def statement_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.statement_restatements(MarketData(spark, data_dir).statement_feed)


def duplicate_statement_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.duplicate_statement_keys(MarketData(spark, data_dir).statement_feed)


def profile_price_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of every numeric price-feed column."""
    return profile_numeric(MarketData(spark, data_dir).price_feed, PRICE_NUMERIC_COLUMNS)


def check_symbol_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the symbol table's rules per batch; an empty feed is an error."""
    m = MarketData(spark, data_dir)
    feed = m.symbol_feed
    dates = W.load_dates(feed)
    if not dates:
        raise ValueError("symbol_feed has no batches")
    return constraint_violations(
        feed, "fk_date", "code", SYMBOL_LENGTHS, parent=m.securities, fk=("companyId", "company_id")
    )


def assign_security_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append codes of the latest symbol batch that the security master lacks; returns the new rows."""
    m = MarketData(spark, data_dir)
    latest = W.load_dates(m.symbol_feed)[-1]
    batch = m.symbol_feed.where(F.col("fk_date") == latest)
    master, added = FD.assign_security_ids(batch, m.securities)
    ws = Workspace.create(spark, "securities")
    written = ws.publish("securities", master)
    new_codes = added.select("sec_code")
    return written.join(new_codes, "sec_code", "left_semi").select(
        "sec_id", "sec_code", "company_id", "exchange_code", "sec_type"
    )


def merge_feed_into_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed version of each security day into daily bars and publish them."""
    m = MarketData(spark, data_dir)
    merged = FD.merge_feed_into_bars(m.price_feed, m.daily_bars)
    ws = Workspace.create(spark, "merge_feed_into_bars")
    written = ws.publish("daily_bars", merged)
    return written.select("sec_code", "trans_date", "close_price", "ad_close_price", "volume", "origin")


def daily_bars_from_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.daily_bars_from_ticks(MarketData(spark, data_dir).ticks)


def top_traded_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.top_traded_value(MarketData(spark, data_dir).ticks)


def reconcile_ticks_with_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MarketData(spark, data_dir)
    return I.reconcile_ticks_with_bars(m.ticks, m.daily_bars)


def late_tick_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.late_tick_report(MarketData(spark, data_dir).ticks)


def trade_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.trade_size_quantiles(MarketData(spark, data_dir).ticks)


def active_securities_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.active_securities_per_day(MarketData(spark, data_dir).ticks)


def trades_outside_limits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Security days on which trades matched outside the published limits."""
    m = MarketData(spark, data_dir)
    return FD.trades_outside_limits(m.ticks, m.price_feed)


def financial_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current financial statements with line names and changes."""
    m = MarketData(spark, data_dir)
    return FD.financial_report(m.statement_feed, m.model_feed)


def adjusted_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and worst drawdown of each security over its adjusted closes."""
    latest = FD.latest_stock_prices(MarketData(spark, data_dir).price_feed.select("code", "date", "fk_date", *FD.PRICE_ORDER))
    return performance(latest.where("adClose > 0").select("code", F.try_to_date("date", "yyyy-MM-dd").alias("day"), F.col("adClose").alias("price")))


def market_breadth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily market report per trading floor."""
    return FD.market_breadth(MarketData(spark, data_dir).price_feed)
