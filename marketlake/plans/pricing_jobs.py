"""End-of-day pricing jobs over a folder of market tables.

Each ``*_job(spark, data_dir, day=None)`` reads the tables it needs, runs one
step of next-day pricing for business date ``day`` (default: the configured
business date) and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.calendar import shift_working_days
from marketlake.plans import board as B
from marketlake.plans import pricing as P
from marketlake.plans.context import RunDay
from marketlake.sources.tables import MarketData


def _pricing(spark: SparkSession, data_dir: str, day=None) -> P.StockPricing:
    m = MarketData(spark, data_dir)
    return P.StockPricing(
        m.securities, m.listing_status, m.quote_snapshot, m.daily_bars, m.corporate_actions, RunDay.of(day)
    )


def active_corporate_actions_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Securities with a priced corporate action going ex on the next working day."""
    m = MarketData(spark, data_dir)
    return P.active_corporate_actions(m.corporate_actions, m.securities, RunDay.of(day))


def last_close_before_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corporate action with the security's latest daily close strictly before its ex-date."""
    m = MarketData(spark, data_dir)
    acts = m.corporate_actions.dropDuplicates(["action_id"]).join(
        m.securities.select("sec_id", "sec_code"), "sec_id"
    )
    last = P.last_close_before(acts.select("sec_code", "rights_date"), m.daily_bars)
    return acts.join(last, ["sec_code", "rights_date"]).select(
        "action_id",
        "sec_code",
        "rights_date",
        F.col("trans_date").alias("prior_date"),
        F.col("close_price").alias("prior_close"),
    )


def shift_working_days_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Working day before and after each corporate-action date."""
    m = MarketData(spark, data_dir)
    return shift_working_days(m.corporate_actions, RunDay.of(day).calendar, "rights_date")


def ex_rights_terms_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Theoretical ex-rights price and ratio for every active action date."""
    m = MarketData(spark, data_dir)
    terms = P.ex_rights_terms(m.corporate_actions, m.securities, m.daily_bars)
    return terms.select(*P.TERMS_COLUMNS)


def rights_summary_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    m = MarketData(spark, data_dir)
    return P.rights_summary(m.corporate_actions, m.securities, RunDay.of(day))


def effective_listing_status_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    m = MarketData(spark, data_dir)
    return P.effective_listing_status(m.listing_status, RunDay.of(day))


def listed_universe_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).universe()


def first_listing_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = MarketData(spark, data_dir)
    return P.first_listing_date(m.securities, m.listing_status, locale="VN")


def trailing_liquidity_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).liquidity()


def trade_status_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).trade_status()


def sanction_status_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).sanction_status()


def current_price_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).current()


def raw_reference_price_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return _pricing(spark, data_dir, day).raw()


def stock_price_limits_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Published basic, ceiling and floor prices of every listed security for the next working day."""
    lim = _pricing(spark, data_dir, day).limits()
    return lim.select("sec_code", "basic_price", "ceiling_price", "floor_price", "wide_band")


def idle_upcom_limits_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Next-day limits of idle UPCOM securities, taken from their own quotes."""
    return B.idle_upcom_limits(MarketData(spark, data_dir).closing_board, RunDay.of(day))


def price_source_check_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Closing prices by quote and by trade history, to choose the source of the next-day run."""
    m = MarketData(spark, data_dir)
    return B.price_source_check(_pricing(spark, data_dir, day), m.derivative_terms, m.closing_board, m.derivative_trades, RunDay.of(day))
