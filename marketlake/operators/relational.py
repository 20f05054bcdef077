"""Relational building blocks: point-in-time filters, top-1 per key, as-of and range joins.

All of them are compositions of built-in operators. Top-1 per key is an
aggregate of a struct rather than a window, so it combines map-side and a key
holding a third of all rows never lands in a single task. The as-of and range
joins keep an equality key that spreads rows evenly (security and day, or
security and month) instead of a bare security code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.sources.snapshots import Workspace


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- filters -----------------------------------------------------------------------


def effective_at(df: DataFrame, day, start: str, end: str) -> DataFrame:
    """Rows in force on ``day``: both ends inclusive, a NULL end is open, a NULL start never qualifies."""
    d = F.lit(day) if not isinstance(day, Column) else day
    return df.where((F.col(start) <= d) & (F.col(end).isNull() | (F.col(end) >= d)))


def filter_extract(
    df: DataFrame,
    isin: dict[str, Sequence] | None = None,
    ranges: dict[str, tuple] | None = None,
) -> DataFrame:
    """IN-lists and inclusive ranges, as a paged API would apply them server side.

    Every range must give both bounds; all ranges apply. NULL never matches.
    """
    cond = F.lit(True)
    for column, values in (isin or {}).items():
        cond = cond & F.col(column).isin(list(values))
    for column, bounds in (ranges or {}).items():
        if len(bounds) != 2 or bounds[0] is None or bounds[1] is None:
            raise ValueError(f"range on {column!r} needs both a lower and an upper bound")
        cond = cond & F.col(column).between(F.lit(bounds[0]), F.lit(bounds[1]))
    return df.where(cond)


# ---- per-key selection -----------------------------------------------------------------


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULLs lose), as a combinable aggregate.

    Exact copies collapse. The result keeps ``df``'s columns.
    """
    cols = df.columns
    order_cols = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, F.struct(*[F.col(c) for c in cols]).alias("_row"))
    best = df.groupBy(*[F.col(k) for k in keys]).agg(F.max(packed).alias("_best"))
    return best.select("_best._row.*")


def _row_identity(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns that identify each row.

    A direct file scan exposes its file path and row index, which are stable across task
    retries; the rows of any other frame are written once to get them.
    """
    try:
        tagged = df.select("*", F.col("_metadata.file_path").alias("_rid_file"), F.col("_metadata.row_index").alias("_rid_row"))
        return tagged, ["_rid_file", "_rid_row"]
    except AnalysisException:
        return _row_identity(Workspace.create(df.sparkSession, "row_identity").overwrite("rows", df))


def duplicate_keys(df: DataFrame, keys: Sequence[str], greatest_first: Sequence[str]) -> DataFrame:
    """Every row after the first of its key, rows ranked by ``greatest_first`` descending, NULLs last.

    NULL key parts compare equal; among rows that tie on the ranking columns the
    one with the greatest row identity counts as first. The first row of each
    key comes from a combinable ``max(struct)`` aggregate, and the rest is an
    anti join on the unique row identity, so no key is gathered into one task
    however many rows it holds. There is about one first row for every row, which a
    well compressed file hides from Spark's size estimate, so the join never broadcasts them.
    """
    tagged, rid = _row_identity(df)
    ranking = F.struct(*[F.col(c) for c in greatest_first], *[F.col(c) for c in rid])
    firsts = tagged.groupBy(*[F.col(k) for k in keys]).agg(F.max(ranking).alias("_first"))
    first_ids = firsts.select(*[F.col(f"_first.{c}").alias(c) for c in rid])
    return tagged.join(first_ids.hint("merge"), rid, "left_anti").drop(*rid)


def with_positions(df: DataFrame, order: Sequence[str], name: str = "_pos") -> DataFrame:
    """Add a gap-free 0-based position in ``order`` without a single-partition window.

    Rows are range partitioned by ``order`` and sorted within partitions; a row's
    position is its index in its partition plus the sizes of all earlier
    partitions (one small aggregate with a row per partition). The rows are written
    with partition and index first, as a second range partitioning need not cut
    at the same places.
    """
    ordered = df.repartitionByRange(*[F.col(o) for o in order]).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    ordered = ordered.withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)
    )
    ordered = Workspace.create(df.sparkSession, "positions").overwrite("rows", ordered)
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    out = ordered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_idx")).drop("_part", "_idx", "_offset")


# ---- as-of join --------------------------------------------------------------------------


def asof_lookup(
    probes: DataFrame,
    right: DataFrame,
    by: str,
    probe_on: str,
    right_on: str,
    values: Sequence[str],
    *,
    strict: bool = True,
    lookback_days: int = 14,
) -> DataFrame:
    """For each distinct ``(by, probe_on)``, the right row with the greatest ``right_on`` before it.

    ``strict`` requires ``right_on < probe_on``, else ``<=``. Probes without a
    match are absent. Output: ``by, probe_on, right_on, *values``.

    Two exact passes. The first explodes each probe into the ``lookback_days``
    dates before it and equi-joins on ``(by, date)``, which spreads a busy
    security over its days. Probes it leaves unresolved take a second pass that
    joins on ``by`` alone with the remaining range condition; only rows of those
    few keys take part.
    """
    keys = probes.select(F.col(by), F.col(probe_on)).where(F.col(probe_on).isNotNull()).distinct()
    rhs = right.select(F.col(by), F.col(right_on).alias("_r_on"), *[F.col(v) for v in values])
    top_off = 1 if strict else 0
    offsets = F.sequence(F.lit(top_off), F.lit(top_off + lookback_days - 1))
    near = keys.select(
        F.col(by), F.col(probe_on), F.explode(offsets).alias("_off")
    ).withColumn("_r_on", F.date_sub(F.col(probe_on), F.col("_off")))
    packed = F.struct(F.col("_r_on"), *[F.col(v) for v in values]).alias("_hit")
    first = (
        near.join(rhs, on=[by, "_r_on"], how="inner")
        .groupBy(by, probe_on)
        .agg(F.max(packed).alias("_hit"))
    )
    unresolved = keys.join(first.select(by, probe_on), on=[by, probe_on], how="left_anti")
    edge = F.date_sub(F.col(probe_on), top_off + lookback_days - 1)
    far = (
        unresolved.alias("p")
        .join(
            rhs.alias("r"),
            on=(F.col(f"p.{by}") == F.col(f"r.{by}")) & (F.col("r._r_on") < edge),
            how="inner",
        )
        .groupBy(F.col(f"p.{by}").alias(by), F.col(f"p.{probe_on}").alias(probe_on))
        .agg(F.max(F.struct(F.col("r._r_on"), *[F.col(f"r.{v}") for v in values])).alias("_hit"))
    )
    hits = first.unionByName(far)
    return hits.select(
        F.col(by),
        F.col(probe_on),
        F.col("_hit._r_on").alias(right_on),
        *[F.col(f"_hit.{v}").alias(v) for v in values],
    )


# ---- range join ----------------------------------------------------------------------------


def month_buckets(start: Column, end_exclusive: Column) -> Column:
    """Months touched by ``[start, end_exclusive)``."""
    return F.sequence(
        F.trunc(start, "MM"),
        F.trunc(F.date_sub(end_exclusive, 1), "MM"),
        F.expr("INTERVAL 1 MONTH"),
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    point_col: str,
    start_col: str,
    end_col: str,
    how: str = "left",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Join each point to the range of its key with ``start <= point < end``.

    Ranges are exploded into the months they touch and joined on
    ``(key, month)`` plus the exact bounds, so each point meets one or two
    candidates and a busy key is spread over its months.

    With ``broadcast_max_rows`` the exploded ranges are counted first and
    broadcast when they fit, so the (large) point side is scanned once without
    a shuffle; above the bound the join stays a shuffled hash/sort-merge join.
    Pass a materialized ``ranges`` frame, as it is read twice.
    """
    r = ranges.withColumn("_bucket", F.explode(month_buckets(F.col(start_col), F.col(end_col))))
    r = r.withColumnRenamed(key, "_rkey")
    if broadcast_max_rows is not None and r.count() <= broadcast_max_rows:
        r = F.broadcast(r)
    p = points.withColumn("_pbucket", F.trunc(F.col(point_col), "MM"))
    cond = (
        (p[key] == r["_rkey"])
        & (p["_pbucket"] == r["_bucket"])
        & (p[point_col] >= r[start_col])
        & (p[point_col] < r[end_col])
    )
    return p.join(r, on=cond, how=how).drop("_pbucket", "_bucket", "_rkey")
