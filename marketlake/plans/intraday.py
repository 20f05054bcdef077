"""Intraday trade analytics over the tick table.

Ticks are the largest table and one security can hold a large share of them,
so every job here is a combinable aggregate: partial aggregation runs before
the shuffle and a busy security never needs a single task. Repeated ticks are
exact copies of one trade, removed by ``trade_id`` (a well-spread key) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.prices import PRICE


def unique_trades(ticks: DataFrame, *shared: str | Column) -> DataFrame:
    """One row per ``trade_id``.

    Trades are shuffled by ``trade_id``, or by ``shared`` if given. Copies are equal in all columns, so they
    also meet there, and an aggregate by some of these columns finds its groups sorted and in few tasks.
    """
    if not shared:
        return ticks.dropDuplicates(["trade_id"])
    copies = Window.partitionBy(*shared, "trade_id").orderBy("trade_time")
    marked = ticks.repartition(*shared).withColumn("_copy", F.lag(F.lit(True)).over(copies))
    return marked.where("_copy is null").drop("_copy")


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, trade count and VWAP per security and day.

    Each hour of a security's day can be in another task, so one very busy day is spread too.
    """
    t = unique_trades(ticks, "sec_code", "trading_date", F.date_trunc("hour", "trade_time"))
    seq = F.struct(F.col("trade_time"), F.col("trade_id"))
    g = t.groupBy("sec_code", "trading_date").agg(
        F.min_by("match_price", seq).alias("open_price"),
        F.max("match_price").alias("high_price"),
        F.min("match_price").alias("low_price"),
        F.max_by("match_price", seq).alias("close_price"),
        F.sum("match_volume").alias("volume"),
        F.count("*").alias("trades"),
        F.sum((F.col("match_price") * F.col("match_volume")).cast("decimal(30,4)")).alias("_pv"),
    )
    vwap = (F.col("_pv").cast("decimal(30,4)") / F.col("volume").cast("decimal(18,0)")).cast(PRICE)
    return g.select(
        "sec_code",
        "trading_date",
        F.col("open_price").cast(PRICE).alias("open_price"),
        F.col("high_price").cast(PRICE).alias("high_price"),
        F.col("low_price").cast(PRICE).alias("low_price"),
        F.col("close_price").cast(PRICE).alias("close_price"),
        F.col("volume").cast("bigint").alias("volume"),
        F.col("trades").cast("bigint").alias("trades"),
        F.when(F.col("volume") != 0, vwap).alias("vwap"),
    )


def top_traded_value(ticks: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` securities with the greatest matched value; ties by code ascending."""
    t = unique_trades(ticks)
    g = t.groupBy("sec_code").agg(
        F.sum((F.col("match_price") * F.col("match_volume")).cast("decimal(38,4)")).cast("decimal(38,4)").alias("traded_value"),
        F.count("*").alias("trades"),
    )
    top = g.orderBy(F.col("traded_value").desc(), F.col("sec_code").asc()).limit(n)
    w = Window.orderBy(F.col("traded_value").desc(), F.col("sec_code").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "sec_code",
        "traded_value",
        F.col("trades").cast("bigint").alias("trades"),
    )


def reconcile_ticks_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Security days where summed trade volume and bar volume disagree or one side is missing."""
    tv = unique_trades(ticks).groupBy("sec_code", F.col("trading_date").alias("day")).agg(
        F.sum("match_volume").cast("bigint").alias("tick_volume")
    )
    bv = bars.dropDuplicates(["sec_code", "trans_date"]).select(
        "sec_code", F.col("trans_date").alias("day"), F.col("volume").cast("bigint").alias("bar_volume")
    )
    j = tv.join(bv, ["sec_code", "day"], "full_outer")
    j = j.where(~F.col("tick_volume").eqNullSafe(F.col("bar_volume")) | F.col("tick_volume").isNull() | F.col("bar_volume").isNull())
    return j.select("sec_code", "day", "tick_volume", "bar_volume", (F.col("tick_volume") - F.col("bar_volume")).alias("diff"))


def late_tick_report(ticks: DataFrame) -> DataFrame:
    """Trades received after their trading day ended, per security and day, with the longest delay."""
    t = unique_trades(ticks).where(F.to_date(F.col("received_at")) > F.col("trading_date"))
    delay = F.expr("timestampdiff(SECOND, trade_time, received_at)")
    return t.groupBy("sec_code", "trading_date").agg(
        F.count("*").cast("bigint").alias("late_trades"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
    )


def trade_size_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trade size per security (rank error about 1/accuracy)."""
    t = unique_trades(ticks)
    g = t.groupBy("sec_code").agg(
        F.count("*").alias("n"),
        F.percentile_approx("match_volume", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "sec_code",
        F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def active_securities_per_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct traded securities per day (HyperLogLog++, relative error ``rsd``)."""
    return ticks.groupBy("trading_date").agg(
        F.approx_count_distinct("sec_code", rsd=rsd).cast("bigint").alias("active_securities")
    )
