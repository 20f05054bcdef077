"""Warehouse jobs over a folder of feed tables.

Each job writes into its own workspace (see ``sources.snapshots``) and returns
the table it published.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.operators.maintenance import detect_changes, quarantine_batch
from marketlake.operators.relational import filter_extract
from marketlake.plans import specs as SP
from marketlake.plans import warehouse as W
from marketlake.plans.standing import LOADED, Loaded, StandingTable, load_day
from marketlake.sources.audit import RunAudit
from marketlake.sources.histories import BUCKETS
from marketlake.sources.landing import read_raw_csv
from marketlake.sources.snapshots import Workspace
from marketlake.sources.tables import MarketData

POINT_IN_TIME_DAY = date(2024, 12, 10)
WAREHOUSE_DAY = "20241220"


def _history_job(spark: SparkSession, data_dir: str, spec: SP.TableSpec) -> DataFrame:
    feed = MarketData(spark, data_dir).table(spec.feed)
    ws = Workspace.create(spark, spec.table)
    return W.replay_history(spark, feed, spec, ws)


def load_symbol_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of the security master, replayed from every symbol batch."""
    return _history_job(spark, data_dir, SP.SYMBOLS)


def load_stock_event_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of corporate events, each batch limited to its extract window."""
    return _history_job(spark, data_dir, SP.STOCK_EVENTS)


def load_financial_model_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of financial-statement line-item definitions."""
    return _history_job(spark, data_dir, SP.FINANCIAL_MODELS)


def load_financial_statement_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of reported figures, keyed with the value."""
    return _history_job(spark, data_dir, SP.FINANCIAL_STATEMENTS)


def load_financial_statement_history_by_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 history of reported figures keyed by line, so a restatement closes the old value."""
    return _history_job(spark, data_dir, SP.FINANCIAL_STATEMENTS_BY_LINE)


def point_in_time_symbols_job(spark: SparkSession, data_dir: str, day: date = POINT_IN_TIME_DAY) -> DataFrame:
    """Security master attributes as they stood on ``day``."""
    hist = load_symbol_history_job(spark, data_dir)
    d = F.lit(day)
    return hist.where((F.col("eff_date") <= d) & (d <= F.col("end_date"))).select(
        "symbol", "company_id", "status", "trading_floor", "company_name", "eff_date"
    )


def detect_symbol_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each code of the latest symbol batch new, changed or unchanged against earlier batches."""
    feed = MarketData(spark, data_dir).symbol_feed
    spec = SP.SYMBOLS
    latest = W.load_dates(feed)[-1]
    ws = Workspace.create(spark, "detect_symbol_changes")
    hist = W.replay_history(spark, feed, spec, ws, before=latest)
    current = hist.where(F.col("valid"))
    clean, _ = quarantine_batch(W.staged_batch(feed, spec, latest).drop("fk_date"), spec.keys)
    labelled = detect_changes(current, clean, spec.keys, spec.tracked)
    feed_name = {c.warehouse: c.feed for c in spec.columns}
    names = F.create_map(*[x for w, f in feed_name.items() for x in (F.lit(w), F.lit(f))])
    return labelled.select(
        F.col("symbol").alias("code"),
        "change",
        F.transform(F.col("changed_columns"), lambda c: names[c]).alias("changed_columns"),
    )


# ---- price feed staging and fact ---------------------------------------------------------------


def conform_price_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the price staging table with the latest batch, typed and deduplicated."""
    feed = MarketData(spark, data_dir).price_feed
    dates = W.load_dates(feed)
    if not dates:
        raise ValueError("price_feed is empty")
    latest = dates[-1]
    staged = W.conform_to_schema(feed.where(F.col("fk_date") == latest), SP.STOCK_PRICES).distinct()
    ws = Workspace.create(spark, "price_staging")
    out = ws.overwrite("stg_stock_price", staged)
    if out.limit(1).count() == 0:
        raise ValueError(f"price_feed batch {latest} is empty")
    return out


def filter_price_extract_job(
    spark: SparkSession,
    data_dir: str,
    floors=("HOSE", "HNX"),
    dates=("2024-10-01", "2024-10-31"),
) -> DataFrame:
    """Price rows of the latest load for the given floors and inclusive date range."""
    feed = MarketData(spark, data_dir).price_feed
    latest = W.load_dates(feed)[-1]
    rows = feed.where(F.col("fk_date") == latest)
    out = filter_extract(
        rows.withColumn("_day", F.try_to_date(F.col("date"), "yyyy-MM-dd")),
        isin={"floor": floors},
        ranges={"_day": (date.fromisoformat(dates[0]), date.fromisoformat(dates[1]))},
    )
    return out.select("code", "date", "floor", "close", "fk_date")


def raw_csv_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every price batch as header CSV under its load date and read all landings back as text."""
    feed = MarketData(spark, data_dir).price_feed
    ws = Workspace.create(spark, "raw_landing")
    dates = W.load_dates(feed)
    folders = W.land_feed(feed, SP.STOCK_PRICES, ws.path("raw"), dates)
    return read_raw_csv(spark, folders, SP.STOCK_PRICES.feed_names + ["fk_date"])


def load_stock_price_fact_job(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Land, stage and load every price batch into the fact, replacing each load date's partition.

    All landed batches are typed in one read and written in one dynamic
    partition overwrite: each load date present replaces its own partition and
    leaves the others, exactly as loading the batches one after another would.
    """
    feed = MarketData(spark, data_dir).price_feed
    ws = workspace or Workspace.create(spark, "fact_stock_price")
    landing = ws.path("raw")
    dates = W.load_dates(feed)
    W.land_feed(feed, SP.STOCK_PRICES, landing, dates)
    text = W.read_landed(spark, SP.STOCK_PRICES, landing, dates)
    W.replace_fact_batch(ws, W.conform_to_schema(text, SP.STOCK_PRICES))
    return W.read_fact(spark, ws)


# ---- the whole warehouse load -------------------------------------------------------------------

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("fk_date", StringType()),
        StructField("staged_rows", LongType()),
        StructField("table_rows", LongType()),
        StructField("current_rows", LongType()),
    ]
)


def load_warehouse_job(
    spark: SparkSession,
    data_dir: str,
    specs=SP.WAREHOUSE_SPECS,
    workspace: Workspace | None = None,
    parallel_tables: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Land, stage and load all five feeds for every load date, auditing each step.

    ``fact_`` tables replace their load-date partition; ``dim_`` and ``factless_``
    tables merge as Type 2 history; any other prefix is an error. Returns one row
    per table and load date with the staged, total and current row counts.

    A ``workspace`` that already holds a warehouse is carried on: load dates before its newest one are
    reported as they were loaded and not applied again, so a second run changes nothing. ``buckets`` is the number of
    parts in which a new warehouse keeps each history; the more, the less a later day rewrites.

    The tables share no data, so each table's chain of steps (land, then stage
    and load every load date in order) runs on its own driver thread and Spark
    schedules their jobs side by side; ``parallel_tables`` caps how many run at
    once (all by default, 1 runs them one after another). The first failed step
    fails the run: no table starts another step after it, and its error is raised.
    """
    ws = workspace or Workspace.create(spark, "load_warehouse")
    report = _load_tables(spark, data_dir, specs, ws, "load_warehouse", parallel_tables, buckets=buckets)
    return spark.createDataFrame(report, LOADED).select(*LOAD_REPORT_SCHEMA.fieldNames())


def load_warehouse_day_job(
    spark: SparkSession,
    data_dir: str,
    day: str = WAREHOUSE_DAY,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Load the batches of one load date (``yyyyMMdd``) into a standing warehouse.

    Only parts of the histories in which the day changes something are rewritten, and loading the
    day again changes no table. Without a ``workspace``, a warehouse of all earlier days is built first. A day before
    the newest one in the warehouse is refused. Returns one row per table: the versions that the day opened and
    closed (for the fact, the rows written) and the table's rows afterwards.
    """
    if workspace is None:
        workspace = Workspace.create(spark, "load_warehouse_day")
        _load_tables(spark, data_dir, SP.WAREHOUSE_SPECS, workspace, "load_warehouse", before=day)
    return spark.createDataFrame(_load_tables(spark, data_dir, SP.WAREHOUSE_SPECS, workspace, "load_warehouse_day", only=day), LOADED)


def _load_tables(spark, data_dir, specs, ws: Workspace, job: str, parallel_tables=None, before=None, only=None, buckets=BUCKETS) -> list[Loaded]:
    """Load every date of each feed, those before ``before``, or ``only`` one, the tables side by side."""
    for spec in specs:
        spec.kind  # rejects an unknown table prefix before anything is written
    m = MarketData(spark, data_dir)
    audit = RunAudit(spark, ws, job)
    landing = ws.path("raw")
    failed = threading.Event()

    def guarded(action):
        if failed.is_set():
            raise _Stopped
        try:
            return action()
        except Exception:
            failed.set()
            raise

    def load_table(spec: SP.TableSpec) -> list[Loaded]:
        feed, table = m.table(spec.feed), StandingTable(spark, ws, spec, buckets)
        dates = [only] if only else [fk for fk in W.load_dates(feed) if before is None or fk < before]
        loads = table.loads()
        newest = max(loads, default="")
        missed = [fk for fk in dates if fk < newest and fk not in loads]
        if missed or (only and only < newest):
            raise ValueError(f"{spec.table} already holds {newest}, so {missed or [only]} can't be loaded after it")
        due = [fk for fk in dates if fk >= newest]
        if due:
            guarded(lambda: audit.step(f"land {spec.feed}:{','.join(due)}", lambda: W.land_feed(feed, spec, landing, due) and None))
        return [guarded(lambda fk=fk: load_day(audit, table, landing, fk)) if fk in due else loads[fk] for fk in dates]

    workers = max(1, min(parallel_tables or len(specs), len(specs)))
    report, errors = [], []
    try:
        with ThreadPoolExecutor(max_workers=workers, thread_name_prefix="load-table") as pool:
            futures = [pool.submit(load_table, spec) for spec in specs]
            for fut in futures:
                try:
                    report.extend(fut.result())
                except _Stopped:
                    pass
                except Exception as exc:
                    errors.append(exc)
    finally:
        audit.flush()
    if errors:
        raise errors[0]
    return report


class _Stopped(Exception):
    """A table's next step was skipped because another table's step failed."""
