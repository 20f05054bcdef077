"""Jobs that build next-day sheet rows for indices, stocks, warrants and delistings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import adjustments as A
from marketlake.plans import derivatives as D
from marketlake.plans import futures as FU
from marketlake.plans import pricing as P
from marketlake.plans import sheets as S
from marketlake.plans.context import RunDay
from marketlake.sources.audit import RunAudit, write_step
from marketlake.sources.snapshots import Workspace, ensure_checkpoint_dir
from marketlake.sources.tables import MarketData


def _pricing(m: MarketData, run: RunDay, reuse: bool = False) -> P.StockPricing:
    return P.StockPricing(
        m.securities, m.listing_status, m.quote_snapshot, m.daily_bars, m.corporate_actions, run, reuse=reuse
    )


def warrant_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each warrant's earliest exercise ratio and the ratio in force on its first trading day."""
    return D.warrant_terms(MarketData(spark, data_dir).derivative_terms)


def live_derivatives_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    out = D.live_derivatives(MarketData(spark, data_dir).derivative_terms, RunDay.of(day))
    return out.drop("exchange_code")


def warrant_limits_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    m = MarketData(spark, data_dir)
    run = RunDay.of(day)
    pricing = _pricing(m, run)
    live = D.live_derivatives(m.derivative_terms, run).where(F.col("derivative_type") == "CW")
    cur = D.warrant_current_price(live, m.quote_snapshot)
    lim = D.warrant_limits(live, cur, m.derivative_terms, pricing.limits().where(F.col("basic_price") > 0), run)
    return lim.select("derivative_code", "basic_price", "ceiling_price", "floor_price")


def warrant_first_day_price_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """First-day prices of warrants that start trading on the next working day."""
    m = MarketData(spark, data_dir)
    return D.warrant_first_day_price(m.derivative_versions, m.daily_bars, RunDay.of(day))


def index_sheet_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The five market index levels as next-day basic prices."""
    m = MarketData(spark, data_dir)
    rows = S.index_sheet_rows(spark, m.securities, m.quote_snapshot, RunDay.of(day))
    return rows.select("sec_code", "trans_date", "basic_price")


def delisted_sheet_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    m = MarketData(spark, data_dir)
    rows = S.delisted_rows(
        m.securities, m.derivative_terms, m.quote_snapshot, m.daily_bars, m.listing_status, RunDay.of(day)
    )
    return rows.drop("sec_type", "exchange_code", "time")


def _publish_sheet(spark, ws: Workspace, audit: RunAudit, step: str, steps) -> DataFrame:
    before = ws.latest("sheet")
    if before is None:
        before = S.empty_sheet(spark)
    write_step(audit, step, S.apply_steps(before, steps), lambda df: ws.publish("sheet", df))
    audit.flush()
    return ws.latest("sheet")


def stock_sheet_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Upsert stock and fund rows (prices, limits, eight status codes) into the sheet."""
    m = MarketData(spark, data_dir)
    run = RunDay.of(day)
    ws = Workspace.create(spark, "stock_sheet")
    audit = RunAudit(spark, ws, "stock_sheet")
    return _publish_sheet(spark, ws, audit, "stock_sheet", [S.stock_sheet_rows(_pricing(m, run))])


def warrant_sheet_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Stock rows first, then live warrant rows whose statuses come from the underlying."""
    m = MarketData(spark, data_dir)
    run = RunDay.of(day)
    pricing = _pricing(m, run)
    ws = Workspace.create(spark, "warrant_sheet")
    audit = RunAudit(spark, ws, "warrant_sheet")
    _publish_sheet(spark, ws, audit, "stock_sheet", [S.stock_sheet_rows(pricing)])
    sheet = _publish_sheet(spark, ws, audit, "warrant_sheet", [S.warrant_sheet_rows(pricing, m.derivative_terms)])
    return sheet.where(F.col("sec_type") == "CW")


def next_day_prices_job(spark: SparkSession, data_dir: str, day=None, workspace: Workspace | None = None) -> DataFrame:
    """The full next-day sheet: indices, estimated adjustments, stocks, warrants, delistings.

    Later steps override earlier ones for the same code; the sheet is published
    once, and the estimated ratios are written to the adjustment log.
    """
    m = MarketData(spark, data_dir)
    run = RunDay.of(day)
    ensure_checkpoint_dir(spark)
    pricing = _pricing(m, run, reuse=True)
    ws = workspace or Workspace.create(spark, "next_day_prices")
    audit = RunAudit(spark, ws, "next_day_prices")

    before = ws.latest("sheet")
    before = S.drop_index_rows(before, m.securities) if before is not None else S.empty_sheet(spark)
    log_before = ws.latest("adjustment_log")
    if log_before is None:
        log_before = A.empty_adjustment_log(spark)
    write_step(
        audit,
        "estimate_adjustments",
        A.estimate_adjustments(log_before, pricing.terms_on_next(), run),
        lambda df: ws.publish("adjustment_log", df),
    )
    steps = [
        S.index_sheet_rows(spark, m.securities, m.quote_snapshot, run),
        S.stock_sheet_rows(pricing),
        S.warrant_sheet_rows(pricing, m.derivative_terms),
        S.delisted_rows(m.securities, m.derivative_terms, m.quote_snapshot, m.daily_bars, m.listing_status, run),
    ]
    write_step(audit, "next_day_sheet", S.apply_steps(before, steps), lambda df: ws.publish("sheet", df))
    audit.flush()
    return ws.latest("sheet")


# ---- futures -------------------------------------------------------------------------------------


def apply_settlement_job(spark: SparkSession, data_dir: str, day=None, workspace: Workspace | None = None) -> DataFrame:
    """Write the settlement feed onto the business date's futures trades and publish them."""
    m, run = MarketData(spark, data_dir), RunDay.of(day)
    ws = workspace or Workspace.create(spark, "apply_settlement")
    audit = RunAudit(spark, ws, "apply_settlement")
    updated, _ = FU.apply_settlement(m.derivative_trades, m.settlements, run)
    write_step(audit, "apply_settlement", updated, lambda df: ws.publish("derivative_prices", df))
    audit.flush()
    return ws.latest("derivative_prices")


def futures_sheet_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Next-day limits of live futures around their settlement price."""
    settled = apply_settlement_job(spark, data_dir, day)
    return FU.futures_sheet_rows(MarketData(spark, data_dir).derivative_versions, settled, RunDay.of(day))


def expired_futures_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Futures whose last trading day is the business date, frozen at their settlement price."""
    settled = apply_settlement_job(spark, data_dir, day)
    return FU.expired_futures_rows(MarketData(spark, data_dir).derivative_versions, settled, RunDay.of(day))


def futures_close_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Settle D's futures, then upsert next-day limits and freeze expired contracts in the sheet."""
    terms, run = MarketData(spark, data_dir).derivative_versions, RunDay.of(day)
    ws = Workspace.create(spark, "futures_close")
    settled = apply_settlement_job(spark, data_dir, day, workspace=ws)
    steps = [FU.futures_sheet_rows(terms, settled, run), FU.expired_futures_rows(terms, settled, run)]
    return _publish_sheet(spark, ws, RunAudit(spark, ws, "futures_close"), "futures_sheet", steps)


def futures_limits_from_trades_job(spark: SparkSession, data_dir: str, day=None, workspace: Workspace | None = None) -> DataFrame:
    """Settle the business date's futures trades, then upsert each live contract's next-day band into the sheet."""
    m, run = MarketData(spark, data_dir), RunDay.of(day)
    ws = workspace or Workspace.create(spark, "futures_limits")
    settled = apply_settlement_job(spark, data_dir, day, workspace=ws)
    limits = ws.overwrite("futures_limits", FU.limits_from_terms(m.derivative_versions, settled, run))
    rows = S.conform_sheet(limits.withColumnRenamed("derivative_code", "sec_code").withColumn("sec_type", F.lit("FU")))
    _publish_sheet(spark, ws, RunAudit(spark, ws, "futures_limits"), "futures_limits", [rows])
    return limits.drop("exchange_code")


def continuous_futures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous daily prices of each futures underlying."""
    m = MarketData(spark, data_dir)
    return FU.continuous_futures(m.derivative_versions, m.derivative_trades)


def run_audit_log_job(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Run the next-day pricing job and return its audit rows (START, SUCCESS or FAIL per step)."""
    ws = Workspace.create(spark, "run_audit_log")
    next_day_prices_job(spark, data_dir, day, workspace=ws)
    return RunAudit(spark, ws, "next_day_prices").table()
