"""Prices from the closing board: limits of idle UPCOM securities, and quotes beside trade history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config as C
from marketlake.functions.prices import PRICE
from marketlake.plans import derivatives as D
from marketlake.plans import pricing as P
from marketlake.plans.context import RunDay


def idle_upcom_limits(board: DataFrame, run: RunDay, lookback: int = C.LIQUIDITY_LOOKBACK_DAYS) -> DataFrame:
    """Next-day limits of new or dormant UPCOM securities without trades or rights, from their own quotes.

    A code is new (NWE) if it is first listed on N, and dormant (SNE) if it was on the board in the
    ``lookback`` working days before D but hardly traded. Codes without a closing price are absent.
    """
    recent = board.where(F.col("trade_date").between(F.lit(run.calendar.shift(run.day, -lookback)), F.lit(run.day)))
    recent = recent.dropDuplicates(["code", "trade_date"])
    volume = F.coalesce("matched_volume", F.lit(0)) + F.coalesce("put_through_volume", F.lit(0))
    traded = recent.where(F.col("trade_date") < F.lit(run.day)).groupBy("code").agg(F.sum(volume).alias("recent_volume"))
    idle = (F.col("matched_volume") == 0) & (F.col("put_through_volume") == 0) & (F.coalesce("next_day_yield", F.lit(0)) == 0)
    today = recent.where((F.col("trade_date") == F.lit(run.day)) & (F.col("exchange_code") == "UPCOM") & idle)
    status = F.when(F.col("first_listing_date") == F.lit(run.next_day), "NWE").when(F.col("recent_volume") < C.DORMANT_VOLUME, "SNE")
    rows = today.join(traded, "code", "left").select(
        "code",
        status.alias("trade_status"),
        P.closing_quote().alias("raw_price"),
        *P.quoted_limits(),
        F.lit("UPX").alias("market"),
        F.lit("ST").alias("klass"),
        F.lit(True).alias("wide_band"),
        F.lit(True).alias("by_quote"),
    )
    limits = P.price_limits(rows.where("trade_status IS NOT NULL AND raw_price <> 0"))
    return limits.select("code", "trade_status", "basic_price", "ceiling_price", "floor_price")


def compare_sources(codes: DataFrame, quoted: DataFrame, traded: DataFrame, first_day: DataFrame) -> DataFrame:
    """Each code's price by quote and by trade history, and the gap between them.

    The frames hold ``code`` and ``price``, one row per code. A row that is found counts even if its
    price is null. A code that a source lacks takes its first-day price there, never the other source's.
    """
    out = codes.select("code")
    for name, prices in (("quote", quoted), ("history", traded), ("first", first_day)):
        out = out.join(prices.select("code", F.col("price").cast(PRICE).alias(name), F.lit(True).alias(f"in_{name}")), "code", "left")
    quote = F.when(F.col("in_quote"), F.col("quote")).otherwise(F.col("first"))
    history = F.when(F.col("in_history"), F.col("history")).otherwise(F.col("first"))
    return out.select(
        "code", quote.alias("quote_price"), history.alias("history_price"), (quote - history).cast(PRICE).alias("price_gap")
    )


def price_source_check(
    pricing: P.StockPricing, terms: DataFrame, board: DataFrame, trades: DataFrame, run: RunDay
) -> DataFrame:
    """Compare both price sources for every listed security and every warrant that trades on N."""
    stocks = compare_sources(
        pricing.universe().withColumnRenamed("sec_code", "code"),
        P.quote_price(pricing.quotes).toDF("code", "price"),
        P.history_price(pricing.bars, run.day).toDF("code", "price"),
        P.new_listing_price(pricing.securities, pricing.listing_status, run).toDF("code", "price"),
    )
    closing = board.where(F.col("trade_date") == F.lit(run.day)).dropDuplicates(["code"])
    traded = trades.where(F.col("trans_date") == F.lit(run.day)).dropDuplicates(["derivative_code"])
    first_day = D.warrant_first_day_price(terms, pricing.bars, run)
    warrants = compare_sources(
        D.live_derivatives(terms, run).where("derivative_type = 'CW'").withColumnRenamed("derivative_code", "code"),
        closing.select("code", P.closing_quote().alias("price")),
        traded.select(F.col("derivative_code").alias("code"), F.col("close_price").alias("price")),
        first_day.select(F.col("derivative_code").alias("code"), F.col("first_day_price").alias("price")),
    )
    return stocks.unionByName(warrants)
