"""Data-quality operators: numeric profiles with exact quantiles and constraint reports.

Exact quantiles are computed without gathering a column into one task: counting
narrows the search to the few values near the quantiles. These are range
partitioned (with a tie-breaker, so a value repeated a billion times still
spreads over many partitions), sorted within partitions, and each row's
global rank within its group is its position in the partition plus the number
of rows of the group in earlier partitions. Only the rows at the needed ranks
are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.snapshots import Workspace

# Cuts lie this share of a group's rows below and above a quantile, and the size of the sketch that finds them keeps
# their error below it. Other values change the cost, not the result.
CUT_DISTANCE = 0.004
CUT_SKETCH_SIZE = 2000


def rank_within_groups(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``_rank``: 0-based position of each row in ascending ``value`` order within ``group``.

    The sorted rows are written once, so their indexes and the partition sizes agree.
    """
    d = df.select(group, value, F.monotonically_increasing_id().alias("_tb"))
    ordered = d.repartitionByRange(F.col(group), F.col(value), F.col("_tb")).sortWithinPartitions(group, value, "_tb")
    ordered = ordered.withColumn("_p", F.spark_partition_id())
    ordered = ordered.withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_p").cast("long"), 33))
    ordered = Workspace.create(df.sparkSession, "ranks").overwrite("rows", ordered)
    stats = ordered.groupBy("_p", group).agg(F.count("*").alias("_n"), F.min("_idx").alias("_first"))
    w = Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_p", group, "_off", "_first")
    ranked = ordered.join(F.broadcast(offsets), ["_p", group])
    return ranked.select(group, value, (F.col("_off") + F.col("_idx") - F.col("_first")).alias("_rank"))


def _counted_parts(vals: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Cut each group's values just below and above the quantiles ``qs``; rows, least and greatest value of every part.

    The cuts are approximate, the figures of the parts exact. Parts are numbered in order of value,
    and values equal to a cut are a part of their own.
    """
    around = [min(max(q + side, 0.0), 1.0) for q in qs for side in (-CUT_DISTANCE, CUT_DISTANCE)]
    numbers = F.nanvl(value, F.lit(float("inf")))  # the sketch skips NaN
    cuts = vals.groupBy(group).agg(F.kll_sketch_agg_double(numbers, CUT_SKETCH_SIZE).alias("_sketch"))
    cuts = cuts.select(group, *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(f"_cut{i}") for i, q in enumerate(around)])
    passed = " + ".join(f"int(_cut{i} < `{value}`) + int(_cut{i} <= `{value}`)" for i in range(len(around)))
    placed = vals.join(F.broadcast(cuts), group).select(group, value, F.expr(passed).alias("_part"))
    return placed.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min(value).alias("_least"), F.max(value).alias("_most"))


def exact_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles per group (position ``(n - 1) * q`` from 0), ignoring NULLs.

    Values are cut into parts around the quantiles and counted. Only parts that hold a needed position
    are sorted, about a hundredth of the rows; a part of one repeated value needs no sorting.

    Output: ``group``, ``q``, ``quantile`` (double).
    """
    vals = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias(value))
    ws = Workspace.create(df.sparkSession, "quantiles")
    parts = ws.overwrite("parts", _counted_parts(vals, group, value, qs))
    whole = Window.partitionBy(group)
    lower = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"_start": F.coalesce(F.sum("_n").over(lower), F.lit(0)), "_all": F.sum("_n").over(whole)})
    needed = parts.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs]))).withColumn("_pos", (F.col("_all") - 1) * F.col("q"))
    needed = needed.withColumn("_at", F.explode(F.array(F.floor("_pos"), F.ceil("_pos")))).where("_at >= _start and _at < _start + _n")
    needed = needed.withColumns({"_range": F.struct(group, "_start"), "_rank": F.col("_at") - F.col("_start")})

    ranges = needed.where("_least < _most").select(group, "_range", "_least", "_most").distinct()
    near = vals.join(F.broadcast(ranges), group).where(F.col(value).between(F.col("_least"), F.col("_most"))).select("_range", value)
    ranked = rank_within_groups(ws.overwrite("near", near), "_range", value)
    picked = ranked.join(F.broadcast(needed), ["_range", "_rank"]).select(group, "q", "_pos", F.col(value).alias("_v"))
    picked = picked.unionByName(needed.where("_least = _most").select(group, "q", "_pos", F.col("_least").alias("_v")))
    out = picked.groupBy(group, "q", "_pos").agg(F.min("_v").alias("_vlo"), F.max("_v").alias("_vhi"))
    frac = F.col("_pos") - F.floor("_pos")
    return out.select(group, "q", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("quantile"))


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column."""
    aggs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stats = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__count").alias("count"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stddev")).alias("stddev"),
                        F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max"),
                    )
                    for c in columns
                ]
            )
        )
    )
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v")) for c in columns]))
    )
    q = exact_quantiles(long, "column_name", "v", [0.25, 0.5, 0.75])
    qw = q.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("p75"),
    )
    return stats.join(qw, "column_name", "left").select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def constraint_violations(
    batch: DataFrame,
    batch_col: str,
    key: str,
    lengths: dict[str, int],
    parent: DataFrame | None = None,
    fk: tuple[str, str] | None = None,
) -> DataFrame:
    """Violations of declared rules per batch: ``null_key``, ``length``, ``duplicate_key``, ``unknown_company``.

    Exact repeated rows are one row. Output: ``batch_col, rule, code``.
    """
    rows = batch.distinct()
    out = rows.where(F.col(key).isNull()).select(batch_col, F.lit("null_key").alias("rule"), F.col(key).alias("code"))
    too_long = F.lit(False)
    for c, n in lengths.items():
        too_long = too_long | (F.length(F.col(c)) > n)
    out = out.unionByName(rows.where(too_long).select(batch_col, F.lit("length").alias("rule"), F.col(key).alias("code")))
    dup = rows.where(F.col(key).isNotNull()).groupBy(batch_col, key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    out = out.unionByName(dup.select(batch_col, F.lit("duplicate_key").alias("rule"), F.col(key).alias("code")))
    if parent is not None and fk is not None:
        child_col, parent_col = fk
        known = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
        orphans = rows.where(F.col(child_col).isNotNull()).join(known, child_col, "left_anti")
        out = out.unionByName(orphans.select(batch_col, F.lit("unknown_company").alias("rule"), F.col(key).alias("code")))
    return out.distinct()
