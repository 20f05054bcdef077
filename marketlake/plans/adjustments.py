"""Corporate-action back-adjustment of price history and the adjustment log.

A price on day t is multiplied by the product of the ratios of all
corporate-action boundaries after t. The factor table is tiny (one row per
period between boundaries of a security); each price table is scanned once and
joined to it by a range join keyed on ``(security, month)``, so the big side
is never shuffled by a bare security code. Adjusted values are always computed
from the raw columns, so a rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from marketlake.config import ADJUST_USER
from marketlake.functions.prices import FACTOR, PRICE, RATIO, dec, exact_product
from marketlake.operators.maintenance import replace_where, upsert
from marketlake.operators.relational import range_join
from marketlake.plans.context import RunDay

ADJUSTMENT_LOG_SCHEMA = StructType(
    [
        StructField("sec_code", StringType()),
        StructField("adjust_date", DateType()),
        StructField("estimated_ratio", DecimalType(15, 10)),
        StructField("adjust_ratio", DecimalType(15, 10)),
        StructField("dividend", DecimalType(20, 4)),
        StructField("div_ratio", DecimalType(15, 10)),
        StructField("stockdiv", DecimalType(15, 10)),
        StructField("kinddiv", DecimalType(15, 10)),
        StructField("issue", DecimalType(15, 10)),
        StructField("issue_price", DecimalType(20, 4)),
        StructField("issue_flag", StringType()),
        StructField("temp_dividend", DecimalType(20, 4)),
        StructField("temp_div_ratio", DecimalType(15, 10)),
        StructField("temp_stockdiv", DecimalType(15, 10)),
        StructField("temp_kinddiv", DecimalType(15, 10)),
        StructField("temp_issue", DecimalType(15, 10)),
        StructField("temp_issue_price", DecimalType(20, 4)),
        StructField("temp_issue_flag", StringType()),
        StructField("created_by", StringType()),
        StructField("modified_by", StringType()),
        StructField("created_date", TimestampNTZType()),
        StructField("modified_date", TimestampNTZType()),
    ]
)


def stamp_literal(run: RunDay):
    return F.lit(run.stamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def empty_adjustment_log(spark) -> DataFrame:
    return spark.createDataFrame([], ADJUSTMENT_LOG_SCHEMA)


# ---- factors --------------------------------------------------------------------------


def adjustment_boundaries(first_listing: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per ``(sec_code, boundary)``: the first listing with ratio 1 and each ex-date.

    Ratios that fall on the same day are kept together in ``ratios``, so an action on the first
    listing day makes no second period.
    """
    listing = first_listing.select(
        "sec_code", F.col("first_listed").alias("boundary"), dec("1.0000000000").cast(RATIO).alias("ratio")
    )
    actions = terms.select(
        "sec_code",
        F.col("rights_date").alias("boundary"),
        F.coalesce(F.col("ratio"), dec("1.0000000000")).cast(RATIO).alias("ratio"),
    )
    return listing.unionByName(actions).distinct().groupBy("sec_code", "boundary").agg(F.collect_list("ratio").alias("ratios"))


def adjustment_periods(boundaries: DataFrame) -> DataFrame:
    """Periods ``[boundary, next boundary)`` with the product of all later ratios.

    The product is exact (over a window of one security's boundaries, which are few) and
    rounded half up to 16 places once.
    """
    w_next = Window.partitionBy("sec_code").orderBy("boundary")
    w_later = Window.partitionBy("sec_code").orderBy(F.col("boundary").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    p = boundaries.withColumn("period_end", F.lead("boundary").over(w_next)).withColumn(
        "_later", F.flatten(F.collect_list("ratios").over(w_later))
    )
    p = p.where(F.col("period_end").isNotNull())
    return p.select(
        "sec_code",
        F.col("boundary").alias("period_start"),
        "period_end",
        exact_product(F.col("_later")).alias("factor"),
    )


def adjustment_factors(first_listing: DataFrame, terms: DataFrame) -> DataFrame:
    return adjustment_periods(adjustment_boundaries(first_listing, terms))


# ---- back-adjustment -------------------------------------------------------------------

BAR_PRICES = ("open_price", "high_price", "low_price", "close_price", "average_price")

# Exploded (security, month) factor rows that may be broadcast to the price scans;
# a few decades of monthly periods for every listed security stays below it.
FACTOR_BROADCAST_ROWS = 2_000_000


def back_adjust_daily(bars: DataFrame, factors: DataFrame, run: RunDay) -> DataFrame:
    """Every bar; those inside a period get ``ad_X = X * factor`` and the run's audit stamps."""
    f = factors.select("sec_code", "period_start", "period_end", F.col("factor").alias("_factor"))
    j = range_join(
        bars, f, "sec_code", "trans_date", "period_start", "period_end", how="left", broadcast_max_rows=FACTOR_BROADCAST_ROWS
    )
    hit = F.col("_factor").isNotNull()
    out = j
    for c in BAR_PRICES:
        out = out.withColumn(f"ad_{c}", F.when(hit, (F.col(c) * F.col("_factor")).cast(PRICE)).otherwise(F.col(f"ad_{c}")))
    out = out.withColumn("modified_by", F.when(hit, F.lit(ADJUST_USER)).otherwise(F.col("modified_by")))
    out = out.withColumn("modified_date", F.when(hit, stamp_literal(run)).otherwise(F.col("modified_date")))
    return out.select(*bars.columns)


def back_adjust_ticks(ticks: DataFrame, factors: DataFrame) -> DataFrame:
    """Every trade, repeats included; those inside a period get ``ad_match_price = match_price * factor``."""
    f = factors.select("sec_code", "period_start", "period_end", F.col("factor").alias("_factor"))
    j = range_join(
        ticks, f, "sec_code", "trading_date", "period_start", "period_end", how="left", broadcast_max_rows=FACTOR_BROADCAST_ROWS
    )
    adj = F.when(F.col("_factor").isNotNull(), (F.col("match_price") * F.col("_factor")).cast(PRICE)).otherwise(
        F.col("ad_match_price")
    )
    return j.withColumn("ad_match_price", adj).select(*ticks.columns)


def rows_in_periods(df: DataFrame, factors: DataFrame, date_col: str, name: str) -> DataFrame:
    """Per security, the number of rows of ``df`` whose date lies inside a period.

    Rows are counted per security and day first (partial aggregation before the
    shuffle), so the range join meets one row per security day instead of
    every trade.
    """
    per_day = df.groupBy("sec_code", date_col).agg(F.count("*").alias("_n"))
    f = factors.select("sec_code", "period_start", "period_end")
    j = range_join(
        per_day, f, "sec_code", date_col, "period_start", "period_end", how="inner",
        broadcast_max_rows=FACTOR_BROADCAST_ROWS,
    )
    return j.groupBy("sec_code").agg(F.sum("_n").alias(name))


# ---- adjustment log -----------------------------------------------------------------------


def _issue_price(terms: DataFrame):
    return F.when(F.col("issue") != 0, F.col("issue_value") / F.col("issue")).otherwise(F.lit(0)).cast(PRICE)


def estimated_rows(terms_on_next: DataFrame, run: RunDay) -> DataFrame:
    t = terms_on_next
    null = F.lit(None)
    cols = {
        "sec_code": F.col("sec_code"),
        "adjust_date": F.lit(run.next_day),
        "estimated_ratio": F.col("ratio"),
        "adjust_ratio": null,
        "dividend": null,
        "div_ratio": null,
        "stockdiv": null,
        "kinddiv": null,
        "issue": null,
        "issue_price": null,
        "issue_flag": null,
        "temp_dividend": F.col("dividend"),
        "temp_div_ratio": F.col("div_ratio"),
        "temp_stockdiv": F.col("stockdiv"),
        "temp_kinddiv": F.col("kinddiv"),
        "temp_issue": F.col("issue"),
        "temp_issue_price": _issue_price(t),
        "temp_issue_flag": F.col("issue_flag"),
        "created_by": F.lit("estimate"),
        "modified_by": null,
        "created_date": stamp_literal(run),
        "modified_date": null,
    }
    return t.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in ADJUSTMENT_LOG_SCHEMA.fields])


def estimate_adjustments(log: DataFrame, terms_on_next: DataFrame, run: RunDay) -> DataFrame:
    """Replace the log row of each ``(sec_code, N)`` with a fresh estimate (final values cleared)."""
    return replace_where(log, estimated_rows(terms_on_next, run), keys=["sec_code", "adjust_date"])


def finalize_adjustments(log: DataFrame, terms_on_next: DataFrame, run: RunDay) -> DataFrame:
    """Upsert final ratios and components; rows never estimated are inserted with neutral estimates."""
    src = terms_on_next.select(
        "sec_code",
        F.lit(run.next_day).alias("adjust_date"),
        "ratio",
        "dividend",
        "div_ratio",
        "stockdiv",
        "kinddiv",
        "issue",
        _issue_price(terms_on_next).alias("issue_price"),
        "issue_flag",
    )
    stamp = stamp_literal(run)
    updates = {
        "adjust_ratio": F.col("s_ratio"),
        "dividend": F.col("s_dividend"),
        "div_ratio": F.col("s_div_ratio"),
        "stockdiv": F.col("s_stockdiv"),
        "kinddiv": F.col("s_kinddiv"),
        "issue": F.col("s_issue"),
        "issue_price": F.col("s_issue_price"),
        "issue_flag": F.col("s_issue_flag"),
        "modified_by": F.lit("finalize"),
        "modified_date": stamp,
    }
    zero10, zero4 = dec("0E-10"), dec("0.0000")
    inserts = {
        "estimated_ratio": dec("1.0000000000"),
        "temp_dividend": zero4,
        "temp_div_ratio": zero10,
        "temp_stockdiv": zero10,
        "temp_kinddiv": zero10,
        "temp_issue": zero10,
        "temp_issue_price": zero4,
        "temp_issue_flag": F.lit("N"),
        "created_by": F.lit("finalize"),
        "created_date": stamp,
        "modified_by": F.lit(None),
        "modified_date": F.lit(None),
    }
    return upsert(log, src, ["sec_code", "adjust_date"], updates, inserts)


def adjustment_drift(log: DataFrame, run: RunDay) -> DataFrame:
    """Log rows dated N with ``coalesce(estimated_ratio, 1) - adjust_ratio``."""
    rows = log.where(F.col("adjust_date") == F.lit(run.next_day))
    drift = (F.coalesce(F.col("estimated_ratio"), dec("1.0000000000")) - F.col("adjust_ratio")).cast(RATIO)
    return rows.select("sec_code", "adjust_date", "estimated_ratio", "adjust_ratio", drift.alias("drift"))


# ---- comparison with a feed's own adjustment --------------------------------------------------


def disagreeing_stretches(prices: DataFrame, factors: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Stretches of days on which published adjusted closes differ from ours.

    ``prices`` has one row per ``code`` and ``day`` with ``close`` and ``ad_close``. A day disagrees if
    ``ad_close`` and ``close`` times the factor of its period (1 outside all periods) differ by more than
    ``tolerance``, in exact decimals of four places. A stretch is a run of successive days of a code that
    all disagree under one factor; days without a price don't end it.
    """
    exact = "decimal(14,4)"
    rows = prices.select(F.col("code").alias("sec_code"), "day", *[F.col(c).cast(exact).alias(c) for c in ("close", "ad_close")])
    rows = range_join(rows, factors, "sec_code", "day", "period_start", "period_end", broadcast_max_rows=FACTOR_BROADCAST_ROWS)
    rows = rows.select("sec_code", "day", "close", "ad_close", F.coalesce("factor", F.lit(1)).cast(FACTOR).alias("factor"))
    off = F.abs(F.col("ad_close") - F.col("close") * F.col("factor")) > F.lit(tolerance).cast("decimal(10,4)")
    by_day = Window.partitionBy("sec_code").orderBy("day")
    mark = F.when(off, F.col("factor"))
    rows = rows.withColumn("_mark", mark).withColumn("_starts", (~F.col("_mark").eqNullSafe(F.lag("_mark").over(by_day))).cast("int"))
    runs = rows.withColumn("_run", F.sum("_starts").over(by_day)).where("_mark IS NOT NULL").groupBy("sec_code", "_run")
    return runs.agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").alias("days"),
        F.max("factor").alias("our_factor"),
        (F.sum("ad_close").cast("double") / F.sum("close").cast("double")).alias("feed_factor"),
    ).drop("_run").withColumnRenamed("sec_code", "code")
