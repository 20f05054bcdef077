"""Analytics over the raw feeds: latest versions, restatements, duplicate keys and id assignment.

Feeds repeat history on every load (each price load carries all days since a
fixed start), so most questions are "latest version per key" or "what changed
between consecutive loads". Both are written as combinable aggregates and a
window over one key's handful of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.maintenance import append_with_keys
from marketlake.operators.relational import duplicate_keys, latest_per_key

PRICE_ORDER = ("time", "adClose", "close")
STATEMENT_KEY = ("code", "itemCode", "reportType", "modelType", "fiscalDate")


def latest_stock_prices(feed: DataFrame) -> DataFrame:
    """One row per ``(code, date)``: the greatest load carrying it, then greatest time, adClose, close."""
    return latest_per_key(feed, ["code", "date"], [F.col("fk_date"), *[F.col(c) for c in PRICE_ORDER]])


def price_restatements(feed: DataFrame) -> DataFrame:
    """Security days whose adjusted close differs between consecutive loads carrying them."""
    per_load = latest_per_key(feed, ["code", "date", "fk_date"], [F.col(c) for c in PRICE_ORDER])
    w = Window.partitionBy("code", "date").orderBy("fk_date")
    j = per_load.select(
        "code",
        "date",
        F.lag("fk_date").over(w).alias("old_fk_date"),
        F.col("fk_date").alias("new_fk_date"),
        F.lag("adClose").over(w).alias("old_ad_close"),
        F.col("adClose").alias("new_ad_close"),
    )
    return j.where(F.col("old_fk_date").isNotNull() & ~F.col("old_ad_close").eqNullSafe(F.col("new_ad_close")))


def statement_restatements(feed: DataFrame) -> DataFrame:
    """Reported figures whose value changed between consecutive loads of the same line."""
    vals = feed.where(F.col("numericValue").isNotNull())
    best = vals.groupBy(*STATEMENT_KEY, "fk_date").agg(
        F.max(F.struct(F.col("modifiedDate"), F.col("numericValue"))).alias("_b")
    )
    best = best.select(*STATEMENT_KEY, "fk_date", F.col("_b.numericValue").alias("value"))
    w = Window.partitionBy(*STATEMENT_KEY).orderBy("fk_date")
    j = best.select(
        *STATEMENT_KEY,
        F.lag("fk_date").over(w).alias("old_fk_date"),
        F.col("fk_date").alias("new_fk_date"),
        F.lag("value").over(w).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    return j.where(F.col("old_fk_date").isNotNull() & (F.col("old_value") != F.col("new_value")))


def duplicate_statement_keys(feed: DataFrame) -> DataFrame:
    """Rows after the first of each five-part line key within a load (newest, then largest, first)."""
    dup = duplicate_keys(feed, [*STATEMENT_KEY, "fk_date"], ["modifiedDate", "numericValue"])
    return dup.select(*STATEMENT_KEY, "numericValue", "modifiedDate", "fk_date")


def exchange_of_floor(floor) -> F.Column:
    """Exchange code of a trading floor name: HOSE trades on HOSTC, others keep their name."""
    return F.when(floor == "HOSE", F.lit("HOSTC")).otherwise(floor)


def new_securities(batch: DataFrame, securities: DataFrame) -> DataFrame:
    """Codes of a symbol batch missing from the security master, one row each."""
    codes = batch.where(F.col("code").isNotNull())
    codes = codes.join(securities.select(F.col("sec_code").alias("code")), "code", "left_anti")
    best = codes.groupBy("code").agg(
        F.min("companyId").alias("company_id"),
        F.min(F.struct(F.col("companyId").isNull(), F.col("companyId"), F.col("floor"), F.col("type"))).alias("_r"),
    )
    return best.select(
        F.col("code").alias("sec_code"),
        F.col("company_id").cast("bigint").alias("company_id"),
        exchange_of_floor(F.col("_r.floor")).alias("exchange_code"),
        F.col("_r.type").alias("sec_type"),
    )


def assign_security_ids(batch: DataFrame, securities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append missing codes with ids above the current maximum, in code order.

    Returns ``(new master, appended rows)``.
    """
    new = new_securities(batch, securities)
    rows = new.select(
        F.lit(None).cast("bigint").alias("sec_id"),
        "sec_code",
        "company_id",
        "sec_type",
        "exchange_code",
        F.lit(None).cast("date").alias("last_trading_date"),
    )
    return append_with_keys(securities, rows.select(*securities.columns), "sec_id", ["sec_code"])


BAR_FROM_FEED = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "average_price": "average",
    "ad_open_price": "adOpen",
    "ad_high_price": "adHigh",
    "ad_low_price": "adLow",
    "ad_close_price": "adClose",
    "ad_average_price": "adAverage",
}


def merge_feed_into_bars(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Upsert the latest feed version of each security day into daily bars, with an ``origin`` flag."""
    src = latest_stock_prices(feed).select(
        F.col("code").alias("sec_code"),
        F.to_date("date", "yyyy-MM-dd").alias("trans_date"),
        F.col("floor"),
        F.col("nmVolume"),
        F.col("ptVolume"),
        *[F.col(f).alias(f"s_{f}") for f in BAR_FROM_FEED.values()],
    ).withColumn("_s", F.lit(True))
    tgt = bars.dropDuplicates(["sec_code", "trans_date"]).withColumn("_t", F.lit(True))
    j = tgt.join(src, ["sec_code", "trans_date"], "full_outer")
    both = F.coalesce(F.col("_t"), F.lit(False)) & F.coalesce(F.col("_s"), F.lit(False))
    only_src = F.col("_t").isNull()
    cols = []
    for c in bars.columns:
        dtype = bars.schema[c].dataType
        if c in ("sec_code", "trans_date"):
            v = F.col(c)
        elif c in BAR_FROM_FEED:
            v = F.when(F.col("_s"), F.col(f"s_{BAR_FROM_FEED[c]}")).otherwise(F.col(c))
        elif c == "volume":
            v = F.when(F.col("_s"), F.col("nmVolume").cast("decimal(38,4)")).otherwise(F.col(c))
        elif c == "put_through_volume":
            v = F.when(only_src, F.col("ptVolume").cast("decimal(38,4)")).otherwise(F.col(c))
        elif c == "exchange_code":
            v = F.when(only_src, exchange_of_floor(F.col("floor"))).otherwise(F.col(c))
        elif c == "modified_by":
            v = F.when(F.col("_s"), F.lit("price_feed")).otherwise(F.col(c))
        else:
            v = F.col(c)
        cols.append(v.cast(dtype).alias(c))
    origin = F.when(both, "both").when(only_src, "feed").otherwise("bars")
    return j.select(*cols, origin.alias("origin"))


def trades_outside_limits(ticks: DataFrame, feed: DataFrame) -> DataFrame:
    """Security days with trades above the published ceiling or below the floor.

    Limits come from the latest load's row of the day, rounded half up to 4 places. Trades inside
    are dropped before copies of a trade are, so only the few outside are shuffled by trade.
    """
    order = ["fk_date", *PRICE_ORDER, "ceilingPrice", "floorPrice"]
    latest = latest_per_key(feed.select("code", "date", *order), ["code", "date"], order)
    limits = latest.select(
        F.col("code").alias("sec_code"),
        F.try_to_date("date", "yyyy-MM-dd").alias("trading_date"),
        F.col("ceilingPrice").cast("decimal(20,4)").alias("ceiling_price"),
        F.col("floorPrice").cast("decimal(20,4)").alias("floor_price"),
    )
    above, below = F.col("match_price") > F.col("ceiling_price"), F.col("match_price") < F.col("floor_price")
    trades = ticks.select("trade_id", "sec_code", "trading_date", "match_price", "match_volume")
    outside = trades.join(limits, ["sec_code", "trading_date"]).where(above | below).dropDuplicates(["trade_id"])
    return outside.groupBy("sec_code", "trading_date", "ceiling_price", "floor_price").agg(
        F.count_if(above).alias("trades_above"), F.count_if(below).alias("trades_below"), F.sum("match_volume").alias("outside_volume")
    )


LINE_KEYS = ("code", "reportType", "modelType", "itemCode")


def financial_report(statements: DataFrame, models: DataFrame) -> DataFrame:
    """Each company's current figures with the names of their lines and the change since the fiscal date before."""
    lines = latest_per_key(
        statements.select(*LINE_KEYS, "fiscalDate", "fk_date", "modifiedDate", "numericValue"),
        [*LINE_KEYS, "fiscalDate"],
        ["fk_date", "modifiedDate", "numericValue"],
    )
    names = latest_per_key(
        models.select("modelType", "itemCode", "fk_date", "displayOrder", "formType", "itemVnName"),
        ["modelType", "itemCode"],
        ["fk_date", "displayOrder", "formType", "itemVnName"],
    ).drop("fk_date")
    before = F.lag("numericValue").over(Window.partitionBy(*LINE_KEYS).orderBy("fiscalDate"))
    change = 100 * (F.col("numericValue") - F.col("previous_value")) / F.abs(F.nullif(F.col("previous_value"), F.lit(0.0)))
    return lines.withColumn("previous_value", before).join(names, ["modelType", "itemCode"], "left").select(
        "code",
        F.col("reportType").alias("report_type"),
        F.col("modelType").alias("model_type"),
        F.col("itemCode").alias("item_code"),
        F.try_to_date("fiscalDate", "yyyy-MM-dd").alias("fiscal_date"),
        F.col("formType").alias("form_type"),
        F.col("itemVnName").alias("item_name"),
        F.col("displayOrder").alias("display_order"),
        F.col("numericValue").alias("value"),
        "previous_value",
        change.alias("change_pct"),
    )


def market_breadth(feed: DataFrame) -> DataFrame:
    """Per day and trading floor: rising and falling securities, closes at the limits, new highs and lows, traded value.

    Only securities with matched volume count. A new high or low is an adjusted close beyond every
    earlier one of the security, on whatever floor; its first day is neither.
    """
    order = ["fk_date", *PRICE_ORDER, "basicPrice", "ceilingPrice", "floorPrice", "nmVolume", "nmValue", "ptValue", "floor"]
    days = latest_per_key(feed.select("code", "date", *order), ["code", "date"], order)
    before = Window.partitionBy("code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_high", F.max("adClose").over(before)).withColumn("_low", F.min("adClose").over(before))
    close, basic = F.col("close"), F.col("basicPrice")
    return days.where("nmVolume > 0").groupBy(F.try_to_date("date", "yyyy-MM-dd").alias("trade_date"), F.col("floor").alias("trading_floor")).agg(
        F.count("*").alias("traded"),
        F.count_if(close > basic).alias("advances"),
        F.count_if(close < basic).alias("declines"),
        F.count_if(close == basic).alias("unchanged"),
        F.count_if(close >= F.col("ceilingPrice")).alias("at_ceiling"),
        F.count_if(close <= F.col("floorPrice")).alias("at_floor"),
        F.count_if(F.col("adClose") > F.col("_high")).alias("new_highs"),
        F.count_if(F.col("adClose") < F.col("_low")).alias("new_lows"),
        F.sum(F.col("nmValue") + F.col("ptValue")).alias("traded_value"),
    )
