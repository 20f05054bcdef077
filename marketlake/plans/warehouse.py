"""Warehouse loads: feed batches into typed staging, Type 2 histories and the price fact.

Each feed carries one batch per load date (``fk_date``, ``yyyyMMdd``). A batch is
conformed to its typed staging schema by name, limited to its extract window,
deduplicated, split into clean and quarantined rows (NULL keys, keys with
conflicting rows) and merged into the current versions. Batches apply in
ascending load-date order; each load's output (the versions it closed and the
current versions after it) is published as a new table version, which also cuts
the lineage of the replay. Closed versions are written once and never rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, StringType, StructField, StructType

from marketlake.operators.maintenance import quarantine_batch, scd2_merge, scd2_replay
from marketlake.plans.specs import SCALED_TO_DONG, STOCK_PRICES, TableSpec
from marketlake.sources.landing import land_batches, landing_path, read_raw_csv
from marketlake.sources.snapshots import Workspace

HISTORY_COLUMNS = (
    StructField("fk_date", StringType()),
    StructField("eff_date", DateType()),
    StructField("end_date", DateType()),
    StructField("valid", BooleanType()),
)


def load_dates(feed: DataFrame) -> list[str]:
    """Distinct load dates of a feed, ascending (a handful of metadata values)."""
    return sorted(r[0] for r in feed.select("fk_date").distinct().collect() if r[0] is not None)


def typed(c, dtype):
    """Cast a feed value to its staging type by name, tolerating bad text."""
    if isinstance(dtype, DateType):
        return F.try_to_date(c.cast("string"), "yyyy-MM-dd")
    if isinstance(dtype, IntegerType):
        return c.cast("string").try_cast("decimal(38,10)").try_cast("int")
    if isinstance(dtype, DecimalType):
        return c.cast("string").try_cast(dtype)
    return c.cast(dtype)


def conform_to_schema(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed staging rows: lower-cased feed names in staging order, plus ``fk_date``.

    A missing column is an error; extra columns are dropped. Numbers go through
    their text form so that rounding to two places is half up on the digits the
    feed carried.
    """
    present = set(batch.columns)
    missing = [c.feed for c in spec.columns if c.feed not in present]
    if missing:
        raise ValueError(f"{spec.feed}: batch lacks required columns {missing}")
    cols = [typed(F.col(f"`{c.feed}`"), c.dtype).alias(c.staging) for c in spec.columns]
    return batch.select(*cols, F.col("fk_date").cast("string").alias("fk_date"))


def staging_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(c.staging, c.dtype) for c in spec.columns] + [StructField("fk_date", StringType())])


def to_warehouse_names(staged: DataFrame, spec: TableSpec) -> DataFrame:
    return staged.select(*[F.col(c.staging).alias(c.warehouse) for c in spec.columns], "fk_date")


def extract_window(rows: DataFrame, spec: TableSpec, fk_date, staging_names: bool = False) -> DataFrame:
    """Keep rows whose windowed date lies within the extract window around the load date.

    ``fk_date`` is one load date (``yyyyMMdd`` text) or a column holding each
    row's own. ``staging_names`` selects the column by its staging name instead
    of its warehouse name.
    """
    if spec.window_column is None:
        return rows
    column = spec.window_column
    if staging_names:
        column = next(c.staging for c in spec.columns if c.warehouse == spec.window_column)
    load = F.to_date(fk_date if isinstance(fk_date, Column) else F.lit(fk_date), "yyyyMMdd")
    lo = F.date_sub(load, spec.window_back)
    hi = F.date_add(load, spec.window_ahead)
    return rows.where(F.col(column).between(lo, hi))


def staged_batch(feed: DataFrame, spec: TableSpec, fk_date: str) -> DataFrame:
    """One load date's rows, conformed, windowed and deduplicated, with warehouse names."""
    batch = feed.where(F.col("fk_date") == fk_date)
    rows = to_warehouse_names(conform_to_schema(batch, spec), spec)
    return extract_window(rows, spec, fk_date).distinct()


def history_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(c.warehouse, c.dtype) for c in spec.columns] + list(HISTORY_COLUMNS))


def empty_history(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], history_schema(spec))


def merge_batch(current: DataFrame, staged: DataFrame, spec: TableSpec, fk_date: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine, then SCD2-merge one staged batch into the current versions.

    Returns ``(changes, quarantined rows)``: the versions this load closes and
    every current version after it, as ``Workspace.publish_history`` stores them.
    """
    clean, quarantined = quarantine_batch(staged.drop("fk_date"), spec.keys)
    return scd2_merge(current, clean, spec.keys, spec.tracked, fk_date), quarantined


def replay_history(
    spark: SparkSession,
    feed: DataFrame,
    spec: TableSpec,
    workspace: Workspace,
    up_to: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Apply every batch of ``feed`` in load-date order to an empty history and publish it.

    ``before`` stops short of a load date (exclusive); ``up_to`` includes it.
    All batches are staged together, each limited to the extract window around
    its own load date, deduplicated and quarantined per load; the history is
    then built in one pass (``scd2_replay``) instead of one merge per load, and
    published as one version.
    """
    rows = feed.where(F.col("fk_date").isNotNull())
    if before is not None:
        rows = rows.where(F.col("fk_date") < F.lit(before))
    if up_to is not None:
        rows = rows.where(F.col("fk_date") <= F.lit(up_to))
    staged = to_warehouse_names(conform_to_schema(rows, spec), spec)
    staged = extract_window(staged, spec, F.col("fk_date")).distinct()
    clean, quarantined = quarantine_batch(staged, [*spec.keys, "fk_date"])
    workspace.append(f"{spec.table}_quarantine", quarantined)
    schema = history_schema(spec)
    history = scd2_replay(clean, spec.keys, spec.tracked)
    workspace.publish_history(spec.table, history.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return workspace.read_history(spec.table, schema)


# ---- price fact ---------------------------------------------------------------------------


def scale_and_rename(staged: DataFrame) -> DataFrame:
    """Staging prices (thousands) to fact columns in dong; volumes and values are copied."""
    cols = []
    for c in STOCK_PRICES.columns:
        v = F.col(c.staging)
        if c.warehouse in SCALED_TO_DONG:
            v = (v * F.lit(1000)).cast(DecimalType(20, 2))
        cols.append(v.alias(c.warehouse))
    return staged.select(*cols, "fk_date")


def land_feed(feed: DataFrame, spec: TableSpec, landing_root: str, dates: Sequence[str]) -> list[str]:
    """Land the given load dates of ``feed`` as header CSV, one folder each, in one write."""
    land_batches(feed.where(F.col("fk_date").isin(list(dates))), landing_root, spec.feed)
    return [landing_path(landing_root, spec.feed, fk) for fk in dates]


def read_landed(spark: SparkSession, spec: TableSpec, landing_root: str, dates: Sequence[str]) -> DataFrame:
    folders = [landing_path(landing_root, spec.feed, fk) for fk in dates]
    return read_raw_csv(spark, folders, spec.feed_names + ["fk_date"])


def replace_fact_batch(workspace: Workspace, staged: DataFrame) -> None:
    """Replace the fact partition of each load date present in ``staged`` (idempotent rerun)."""
    workspace.replace_partitions(STOCK_PRICES.table, scale_and_rename(staged.distinct()), "fk_date")


FACT_COLUMNS = [c.warehouse for c in STOCK_PRICES.columns] + ["fk_date"]


def read_fact(spark: SparkSession, workspace: Workspace) -> DataFrame:
    fact_schema = StructType(
        [StructField(c.warehouse, c.dtype) for c in STOCK_PRICES.columns] + [StructField("fk_date", StringType())]
    )
    df = spark.read.schema(fact_schema).parquet(workspace.path(STOCK_PRICES.table))
    return df.select(*FACT_COLUMNS)
