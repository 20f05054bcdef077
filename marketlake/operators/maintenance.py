"""Table maintenance as DataFrame-to-DataFrame steps.

Each operator returns the next state of a table; ``sources.snapshots`` publishes
it as a new version. ``MERGE``, ``UPDATE`` and ``DELETE`` become one join each,
with presence flags so that a NULL in the source is a legal update rather than
"no match".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.relational import with_positions


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    updates: Mapping[str, Column],
    inserts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``MERGE``: matched target rows take ``updates``; unmatched source rows are inserted.

    ``updates`` and ``inserts`` are expressions over the source columns, which
    are visible under their own names prefixed ``s_``. A target column missing
    from ``inserts`` takes ``updates`` (if present), else the same-named source
    column, else NULL. Target rows without a match are kept unchanged.
    """
    inserts = dict(inserts or {})
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns]).withColumn("_s", F.lit(True))
    t = target.withColumn("_t", F.lit(True))
    cond = [t[k].eqNullSafe(s[f"s_{k}"]) for k in keys]
    j = t.join(s, on=cond, how="full_outer")
    out = []
    for c in target.columns:
        field = target.schema[c].dataType
        if c in keys:
            value = F.when(F.col("_t"), F.col(c)).otherwise(F.col(f"s_{c}"))
        else:
            upd = updates.get(c)
            if c in inserts:
                ins = inserts[c]
            elif upd is not None:
                ins = upd
            elif c in source.columns:
                ins = F.col(f"s_{c}")
            else:
                ins = F.lit(None)
            matched = upd if upd is not None else F.col(c)
            value = (
                F.when(F.col("_t") & F.col("_s"), matched)
                .when(F.col("_s"), ins)
                .otherwise(F.col(c))
            )
        out.append(value.cast(field).alias(c))
    return j.select(*out)


def update_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], assignments: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Keyed update that never inserts. Returns the new table and a one-row matched count.

    ``assignments`` are expressions over source columns prefixed ``s_``.
    """
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns]).withColumn("_s", F.lit(True))
    cond = [target[k] == s[f"s_{k}"] for k in keys]
    j = target.join(s, on=cond, how="left")
    matched = F.coalesce(F.col("_s"), F.lit(False))
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(matched, assignments[c]).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    new = j.select(*out, matched.alias("_matched"))
    count = new.agg(F.count_if(F.col("_matched")).alias("matched_rows"))
    return new.drop("_matched"), count


def replace_where(target: DataFrame, rows: DataFrame, keys: Sequence[str] | None = None, predicate: Column | None = None) -> DataFrame:
    """Delete a slice of ``target`` (by key match or predicate) and insert ``rows`` in its place."""
    kept = target
    if predicate is not None:
        kept = kept.where(~F.coalesce(predicate, F.lit(False)))
    if keys:
        kept = kept.join(rows.select(*keys).distinct(), on=list(keys), how="left_anti")
    return kept.unionByName(rows.select(*target.columns))


def append_with_keys(
    target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Append ``rows`` with ids ``max(target.id) + 1, + 2, ...`` in ``order``, without gaps.

    Positions come from ``with_positions`` (range partitioning plus per-partition
    offsets), so no single task numbers all rows.
    """
    base = target.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = with_positions(rows.drop(id_col), order).withColumn(
        id_col, (F.lit(base) + F.col("_pos") + F.lit(1)).cast(target.schema[id_col].dataType)
    )
    new_rows = numbered.select(*target.columns)
    return target.unionByName(new_rows), new_rows


# ---- change detection and SCD2 ----------------------------------------------------------


def detect_changes(current: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Label each batch row ``new``, ``changed`` or ``unchanged`` against current versions.

    Keys match with ``=``; tracked columns compare null-safely. Adds ``change`` and
    ``changed_columns`` (tracked names that differ, in order).
    """
    cur = current.select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked]).withColumn("_has", F.lit(True))
    j = batch.join(cur, on=list(keys), how="left")
    diffs = F.array(*[F.when(_null_safe_differs(F.col(c), F.col(f"_cur_{c}")), F.lit(c)) for c in tracked])
    diffs = F.filter(diffs, lambda x: x.isNotNull())
    j = j.withColumn("_diffs", diffs)
    change = (
        F.when(F.col("_has").isNull(), "new").when(F.size("_diffs") > 0, "changed").otherwise("unchanged")
    )
    out = j.withColumn("change", change).withColumn(
        "changed_columns",
        F.when(F.col("change") == "changed", F.col("_diffs")).otherwise(F.array().cast("array<string>")),
    )
    return out.drop("_has", "_diffs", *[f"_cur_{c}" for c in tracked])


def changed_keys(current: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Keys of the batch that no current version has, or whose tracked values differ.

    Both sides are reduced to their keys and a 128-bit digest of the tracked values before they are
    joined, so wide rows that haven't changed are never shuffled.
    """
    values = [*tracked, *[F.col(c).isNull() for c in tracked]]  # a hash skips nulls
    digest = F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values))
    standing = current.select(*keys, digest.alias("_standing"))
    arrived = batch.select(*keys, digest.alias("_arrived"))
    return arrived.join(standing, list(keys), "left").where(~F.col("_arrived").eqNullSafe(F.col("_standing"))).select(*keys)


def quarantine_batch(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a deduplicated batch into clean rows and rows to quarantine.

    Quarantined: rows with a NULL key part, and every row of a key that carries
    two or more different rows. Returns ``(clean, quarantined)``.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    distinct = batch.distinct()
    counts = distinct.where(~null_key).groupBy(*keys).agg(F.count("*").alias("_n"))
    tagged = distinct.join(counts, on=list(keys), how="left")
    bad = null_key | (F.col("_n") > 1)
    clean = tagged.where(~bad).drop("_n")
    quarantined = tagged.where(bad).drop("_n")
    return clean, quarantined


def scd2_merge(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_date: str,
    open_end="9999-01-01",
) -> DataFrame:
    """Apply one clean batch (one row per key) to a Type 2 history.

    History columns: the batch columns plus ``fk_date``, ``eff_date``, ``end_date``
    and ``valid``. A key without a current version opens one; a tracked change
    closes the current version on the day before the load and opens a new one;
    otherwise nothing changes. Keys absent from the batch and closed versions are
    untouched. One full outer join of current versions with the batch.
    """
    eff = F.to_date(F.lit(load_date), "yyyyMMdd")
    end_open = F.lit(open_end).cast("date")
    value_cols = [c for c in history.columns if c not in ("fk_date", "eff_date", "end_date", "valid")]
    closed = history.where(~F.col("valid"))
    current = history.where(F.col("valid"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in value_cols]).withColumn("_b", F.lit(True))
    cur = current.withColumn("_c", F.lit(True))
    j = cur.join(b, on=[cur[k] == b[f"b_{k}"] for k in keys], how="full_outer")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | _null_safe_differs(F.col(c), F.col(f"b_{c}"))
    has_c = F.coalesce(F.col("_c"), F.lit(False))
    has_b = F.coalesce(F.col("_b"), F.lit(False))
    old_version = F.struct(
        *[F.col(c).alias(c) for c in value_cols],
        F.col("fk_date").alias("fk_date"),
        F.col("eff_date").alias("eff_date"),
        F.when(has_b & differs, F.date_sub(eff, 1)).otherwise(F.col("end_date")).alias("end_date"),
        F.when(has_b & differs, F.lit(False)).otherwise(F.col("valid")).alias("valid"),
    )
    new_version = F.struct(
        *[F.col(f"b_{c}").alias(c) for c in value_cols],
        F.lit(load_date).alias("fk_date"),
        eff.alias("eff_date"),
        end_open.alias("end_date"),
        F.lit(True).alias("valid"),
    )
    versions = (
        F.when(~has_c, F.array(new_version))
        .when(~has_b, F.array(old_version))
        .when(differs, F.array(old_version, new_version))
        .otherwise(F.array(old_version))
    )
    merged = j.select(F.inline(versions))
    merged = merged.select(*[F.col(c).cast(history.schema[c].dataType).alias(c) for c in history.columns])
    return closed.unionByName(merged)


def scd2_replay(
    batches: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_col: str = "fk_date",
    open_end="9999-01-01",
) -> DataFrame:
    """The Type 2 history that applying every clean batch in load order would build, in one pass.

    ``batches`` holds one row per key and load (``load_col``, ``yyyyMMdd``). A
    key absent from a load keeps its current version, so a key's versions
    depend only on the loads that carry it: a version opens at the key's first
    load and wherever a tracked value differs (NULL-safely) from the key's
    previous load, and closes the day before the next one opens. Both windows
    are partitioned by key and hold at most one row per load, so no key is
    gathered beyond its number of loads, and the replay is one shuffle instead
    of one merge per load.
    """
    value_cols = [c for c in batches.columns if c != load_col]
    by_key = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(load_col))
    first = F.lag(F.col(load_col)).over(by_key).isNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.lag(F.col(c)).over(by_key).eqNullSafe(F.col(c))
    opened = batches.withColumn("_opens", first | changed).where(F.col("_opens")).drop("_opens")
    eff = F.to_date(F.col(load_col), "yyyyMMdd")
    next_eff = F.lead(eff).over(by_key)
    return opened.select(
        *[F.col(c) for c in value_cols],
        F.col(load_col).alias("fk_date"),
        eff.alias("eff_date"),
        F.coalesce(F.date_sub(next_eff, 1), F.lit(open_end).cast("date")).alias("end_date"),
        next_eff.isNull().alias("valid"),
    )
