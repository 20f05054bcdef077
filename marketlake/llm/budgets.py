"""Thresholds on a rank column that cut each group's rows at a wanted weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BITS = 60
STEP_BITS = 12


def hash_rank(*columns: Column) -> Column:
    """A uniform rank from 0 to 2**60 - 1 that depends only on ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - RANK_BITS)


def budget_thresholds(rows: DataFrame, needs: dict[str | None, float]) -> dict[str | None, int]:
    """Find per group the rank below which its rows weigh nearest to what the group needs.

    ``rows`` has the columns ``grp`` (string), ``rank`` (0 to 2**60 - 1) and
    ``weight``. A histogram of 4,096 rank ranges finds the range in which a group's
    budget ends; only that range is divided again, down to a single row or a
    single rank. Nothing is sorted, and each pass returns one row per group to the
    driver. Thresholds are nested: a larger need never drops a row that a smaller
    one takes. A group that needs all its weight or more gets 2**60. Rows of equal
    rank are taken together.
    """
    spark = rows.sparkSession
    found: dict[str | None, int] = {}
    open_cuts = {g: (float(n), 0) for g, n in needs.items() if n > 0}
    found.update({g: 0 for g, n in needs.items() if n <= 0})
    for shift in range(RANK_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_cuts:
            break
        cuts = spark.createDataFrame([(g, n, low) for g, (n, low) in open_cuts.items()], "g string, need double, low long")
        inside = (
            rows.join(F.broadcast(cuts), F.col("grp").eqNullSafe(F.col("g")))
            .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + F.lit(1 << (shift + STEP_BITS))))
        )
        bucket = F.shiftright(F.col("rank") - F.col("low"), shift).alias("bucket")
        sums = inside.groupBy("g", "need", "low", bucket).agg(F.sum("weight").alias("w"), F.count("*").alias("n"))
        earlier = Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        edges = (
            sums.withColumn("before", F.coalesce(F.sum("w").over(earlier), F.lit(0)))
            .where((F.col("before") <= F.col("need")) & (F.col("need") < F.col("before") + F.col("w")))
            .collect()
        )
        crossed = set()
        for e in edges:
            crossed.add(e.g)
            low, rest = e.low + (e.bucket << shift), e.need - e.before
            if e.n == 1 or shift == 0:
                found[e.g] = low + (1 << shift) if 2 * rest >= e.w else low
                del open_cuts[e.g]
            else:
                open_cuts[e.g] = (rest, low)
        for g in [g for g in open_cuts if g not in crossed]:
            found[g] = open_cuts.pop(g)[1] + (1 << (shift + STEP_BITS))
    return found
