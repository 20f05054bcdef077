"""End-of-day futures: settlement onto the day's trades, next-day limits, expiries.

The settlement feed is applied as a keyed update of the business date's
partition of the futures trades (never an insert), then live contracts get a
band around their settlement price and contracts that ended on D are frozen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.prices import PRICE
from marketlake.operators.maintenance import update_from
from marketlake.operators.relational import latest_per_key
from marketlake.plans import derivatives as D
from marketlake.plans.adjustments import stamp_literal
from marketlake.plans.context import RunDay
from marketlake.plans.sheets import conform_sheet


def apply_settlement(derivative_prices: DataFrame, settlements: DataFrame, run: RunDay) -> tuple[DataFrame, DataFrame]:
    """Write ``price_dsp`` and audit stamps onto D's futures rows; other rows are untouched.

    Returns the new trades table and a one-row count of matched rows.
    """
    day_rows = derivative_prices.where(F.col("trans_date") == F.lit(run.day))
    other = derivative_prices.where(~F.coalesce(F.col("trans_date") == F.lit(run.day), F.lit(False)))
    feed = latest_per_key(settlements.select(F.col("symbol").alias("derivative_code"), "price_dsp"), ["derivative_code"], [F.col("price_dsp")])
    updated, matched = update_from(
        day_rows,
        feed,
        ["derivative_code"],
        {
            "settlement_price": F.col("s_price_dsp"),
            "modified_by": F.lit("settlement"),
            "modified_date": stamp_literal(run),
        },
    )
    return other.unionByName(updated), matched


def settle_price_on(derivative_prices: DataFrame, day) -> DataFrame:
    """Futures history price on ``day``: settlement, else close."""
    rows = derivative_prices.where(F.col("trans_date") == F.lit(day))
    rows = latest_per_key(
        rows.select("derivative_code", "settlement_price", "close_price"), ["derivative_code"], [F.col("settlement_price")]
    )
    return rows.select("derivative_code", F.coalesce("settlement_price", "close_price").cast(PRICE).alias("settle_price"))


def limits_from_terms(terms: DataFrame, trades: DataFrame, run: RunDay) -> DataFrame:
    """Next-day band and halt status of each contract whose terms are in force on N.

    Contracts without a price range or step have no limits. The halt status is the lot status of
    the terms, N or H; any other is null.
    """
    n = F.lit(run.next_day)
    known = D.versions(terms).where((F.col("derivative_type") == "FU") & D.in_force(run.next_day))
    live = latest_per_key(known, ["derivative_code"], [F.col("effective_date")]).where(n.between(F.col("first_trading_date"), F.col("last_trading_date")))
    limits = D.futures_limits(live, settle_price_on(trades, run.day), run)
    banded = F.col("price_range").isNotNull() & F.col("price_unit").isNotNull()
    status = live.select("derivative_code", "exchange_code", "round_lot_status", banded.alias("_banded"))
    return limits.join(status, "derivative_code").select(
        "derivative_code",
        "exchange_code",
        n.alias("trans_date"),
        "basic_price",
        *[F.when(F.col("_banded"), F.col(c)).alias(c) for c in ("ceiling_price", "floor_price")],
        F.when(F.col("round_lot_status").isin("N", "H"), F.col("round_lot_status")).alias("halt_status"),
    )


def futures_sheet_rows(terms: DataFrame, derivative_prices: DataFrame, run: RunDay) -> DataFrame:
    """Sheet rows of live futures; the halt status comes from the terms."""
    return conform_sheet(
        limits_from_terms(terms, derivative_prices, run).select(
            F.col("derivative_code").alias("sec_code"),
            F.lit("FU").alias("sec_type"),
            "exchange_code",
            "trans_date",
            "basic_price",
            "ceiling_price",
            "floor_price",
            F.lit("N").alias("trading_status"),
            F.lit("00:00:00").alias("time"),
            F.lit("N").alias("round_lot_status"),
            F.lit("N").alias("odd_lot_status"),
            "halt_status",
            F.lit("NRM").alias("admin_status"),
            F.lit("NRM").alias("trade_status"),
            F.lit("NRM").alias("sanction_status"),
            F.lit("N").alias("buyin_status"),
        )
    )


def expired_futures_rows(terms: DataFrame, derivative_prices: DataFrame, run: RunDay) -> DataFrame:
    """Futures whose last trading day is D, frozen at D's settlement (history price)."""
    v = D.versions(terms).where((F.col("derivative_type") == "FU") & (F.col("last_trading_date") == F.lit(run.day)))
    v = latest_per_key(v.select("derivative_code", "exchange_code", "effective_date"), ["derivative_code"], [F.col("effective_date")])
    j = v.join(settle_price_on(derivative_prices, run.day), "derivative_code", "left")
    price = F.col("settle_price")
    return conform_sheet(
        j.select(
            F.col("derivative_code").alias("sec_code"),
            F.lit("FU").alias("sec_type"),
            "exchange_code",
            F.lit(run.next_day).alias("trans_date"),
            price.alias("basic_price"),
            price.alias("ceiling_price"),
            price.alias("floor_price"),
            F.lit("S").alias("trading_status"),
            F.lit("00:00:00").alias("time"),
            F.lit("H").alias("round_lot_status"),
            F.lit("H").alias("odd_lot_status"),
            F.lit("Y").alias("halt_status"),
            F.lit("DLD").alias("admin_status"),
            F.lit("DLD").alias("trade_status"),
            F.lit("DLD").alias("sanction_status"),
            F.lit("N").alias("buyin_status"),
        )
    )


def continuous_futures(terms: DataFrame, trades: DataFrame) -> DataFrame:
    """One daily price series per underlying, following the contract that expires first.

    On every trading day the front contract is the live one with the earliest last trading day, then
    the least code; days on which it has no price are absent. At each change of contract all earlier
    prices are multiplied by the new contract's price over the old one's, both on the series' day before
    the change, or by 1 if the new contract has none there. The latest price is thus unadjusted.
    """
    newest = latest_per_key(D.versions(terms.where("derivative_type = 'FU'")), ["derivative_code"], [F.col("effective_date")])
    life = F.explode(F.sequence("first_trading_date", "last_trading_date")).alias("trans_date")
    live = newest.where("first_trading_date <= last_trading_date").select("underlying_asset", "derivative_code", "last_trading_date", life)
    live = live.join(trades.select("trans_date").distinct(), "trans_date", "left_semi")
    front = live.groupBy("underlying_asset", "trans_date").agg(F.min(F.struct("last_trading_date", "derivative_code"))["derivative_code"].alias("front_code"))

    price = F.coalesce("settlement_price", "close_price").cast(PRICE).alias("price")
    prices = trades.dropDuplicates(["derivative_code", "trans_date"]).select(F.col("derivative_code").alias("front_code"), "trans_date", price).where("price > 0")
    by_day = Window.partitionBy("underlying_asset").orderBy("trans_date")
    series = front.join(prices, ["front_code", "trans_date"]).select(
        "*", *[F.lag(c).over(by_day).alias(f"last_{c}") for c in ("front_code", "trans_date", "price")]
    )
    series = series.withColumn("rolled", F.coalesce(F.col("front_code") != F.col("last_front_code"), F.lit(False)))
    overlap = prices.select("front_code", F.col("trans_date").alias("last_trans_date"), F.col("price").alias("overlap_price"))
    ratio = F.when(F.col("rolled") & F.col("overlap_price").isNotNull(), F.col("overlap_price").cast("double") / F.col("last_price").cast("double"))
    series = series.join(overlap, ["front_code", "last_trans_date"], "left").withColumn("ratio", F.coalesce(ratio, F.lit(1.0)))
    later = Window.partitionBy("underlying_asset").orderBy(F.desc("trans_date")).rowsBetween(Window.unboundedPreceding, -1)
    factor = F.coalesce(F.product("ratio").over(later), F.lit(1.0))
    return series.select(
        "underlying_asset", "trans_date", "front_code", "price", "rolled", (F.col("price").cast("double") * factor).alias("adjusted_price")
    )
