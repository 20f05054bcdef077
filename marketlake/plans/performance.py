"""Performance measures over each security's price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def performance(prices: DataFrame, stretch: str = "month") -> DataFrame:
    """Total return, volatility of daily returns and worst drawdown per ``code``.

    ``prices`` has ``code``, ``day`` and ``price`` (above 0), one row per code and day. A history is
    summarised in stretches of one ``stretch`` (a unit of ``date_trunc``), each by first and last price, peak,
    trough, worst fall and moments of its returns. These summaries merge in order of time, so only
    they, not a security's prices, meet in one task. A return is taken from the previous priced day, also across gaps and stretches.
    """
    part = F.date_trunc(stretch, "day").alias("part")
    in_order = Window.partitionBy("code", "part").orderBy("day")
    days = prices.select("code", "day", F.col("price").cast("double").alias("price"), part)
    days = days.withColumn("gain", F.col("price") / F.lag("price").over(in_order) - 1)
    days = days.withColumn("fall", 1 - F.col("price") / F.max("price").over(in_order))
    parts = days.groupBy("code", "part").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count("*").alias("days"),
        F.min_by("price", "day").alias("first"),
        F.max_by("price", "day").alias("last"),
        F.max("price").alias("peak"),
        F.min("price").alias("trough"),
        F.max("fall").alias("fall"),
        F.count("gain").alias("n"),
        F.avg("gain").alias("mean"),
        F.var_pop("gain").alias("variance"),
    )
    earlier = Window.partitionBy("code").orderBy("part")
    peak_before = F.max("peak").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("step", F.col("first") / F.lag("last").over(earlier) - 1)
    parts = parts.withColumn("fall", F.greatest("fall", 1 - F.col("trough") / peak_before))
    own, steps = Window.partitionBy("code"), F.coalesce("step", F.lit(0.0))
    total = F.sum(F.coalesce(F.col("n") * F.col("mean"), F.lit(0.0)) + steps).over(own)
    returns = F.sum(F.col("n") + F.col("step").isNotNull().cast("int")).over(own)
    parts = parts.withColumn("overall", F.try_divide(total, returns))
    inside = F.col("n") * (F.col("variance") + F.pow(F.col("mean") - F.col("overall"), 2))
    squares = F.coalesce(inside, F.lit(0.0)) + F.coalesce(F.pow(F.col("step") - F.col("overall"), 2), F.lit(0.0))
    gains = F.sum("days") - 1
    return parts.groupBy("code").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("days"),
        (F.max_by("last", "part") / F.min_by("first", "part") - 1).alias("total_return"),
        F.when(gains > 1, F.sqrt(F.sum(squares) / (gains - 1))).alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )
