"""The whole warehouse load: concurrent tables equal a serial run and the single-table jobs; a failure stops the run."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import specs as SP
from marketlake.plans import warehouse as W
from marketlake.plans import warehouse_jobs as WJ
from marketlake.plans.standing import StandingTable
from marketlake.sources.audit import AUDIT_SCHEMA
from marketlake.sources.snapshots import Workspace


def test_concurrent_load_equals_serial_load_and_table_jobs(spark, sf_tiny):
    together = sorted(map(tuple, WJ.load_warehouse_job(spark, sf_tiny).collect()))
    one_by_one = sorted(map(tuple, WJ.load_warehouse_job(spark, sf_tiny, parallel_tables=1).collect()))
    assert together == one_by_one
    last = {}
    for table, fk, _, total, current in together:
        if fk >= last.get(table, ("",))[0]:
            last[table] = (fk, total, current)
    hist = WJ.load_symbol_history_job(spark, sf_tiny)
    assert last["dim_symbol"][1:] == (hist.count(), hist.where("valid").count())
    hist = WJ.load_financial_statement_history_job(spark, sf_tiny)
    assert last["factless_financial_statements"][1:] == (hist.count(), hist.where("valid").count())
    fact = WJ.load_stock_price_fact_job(spark, sf_tiny).count()
    assert last["fact_stock_price"][1:] == (fact, fact)


def test_failed_step_fails_the_run_and_is_audited(spark, sf_tiny, tmp_path):
    data = str(tmp_path / "feeds")
    for spec in SP.WAREHOUSE_SPECS:
        df = spark.read.parquet(os.path.join(sf_tiny, f"{spec.feed}.parquet"))
        if spec.feed == "symbol_feed":
            df = df.drop("isin")  # a batch without a required column
        df.write.parquet(os.path.join(data, f"{spec.feed}.parquet"))
    ws = Workspace(spark, str(tmp_path / "ws"))
    with pytest.raises(ValueError, match="isin"):
        WJ.load_warehouse_job(spark, data, workspace=ws)
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(ws.path("audit"))
    failed = audit.where(F.col("status") == "FAIL").collect()
    assert len(failed) == 1
    assert failed[0]["step"].startswith("stage dim_symbol:") and "isin" in failed[0]["error"]
    # every started step ends with SUCCESS or FAIL; none is left open
    started = audit.where(F.col("status") == "START").select("step")
    ended = audit.where(F.col("status") != "START").select("step")
    assert started.subtract(ended).count() == 0


def test_unknown_table_prefix_is_rejected_before_writing(spark, sf_tiny, tmp_path):
    bad = dataclasses.replace(SP.SYMBOLS, table="tmp_symbol")
    ws = Workspace(spark, str(tmp_path / "ws"))
    with pytest.raises(ValueError):
        WJ.load_warehouse_job(spark, sf_tiny, specs=(bad,), workspace=ws)
    assert not os.path.exists(ws.root)


def _tables(spark, ws):
    """Rows of all five tables, as sets that ignore order."""
    rows = {spec.table: [str(r) for r in StandingTable(spark, ws, spec).read().collect()] for spec in SP.WAREHOUSE_SPECS}
    return {name: sorted(r) for name, r in rows.items()}


def _files(ws, tables):
    """Data files of the histories with their times of writing."""
    found = [os.path.join(d, f) for t in tables for d, _, names in os.walk(ws.path(t)) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_single_days_equal_a_full_load_and_repeat_without_change(spark, sf_tiny, tmp_path):
    full, standing = Workspace(spark, str(tmp_path / "full")), Workspace(spark, str(tmp_path / "standing"))
    report = sorted(map(tuple, WJ.load_warehouse_job(spark, sf_tiny, workspace=full).collect()))
    for day in ("20241206", "20241213"):
        before = WJ.load_warehouse_day_job(spark, sf_tiny, day, standing).collect()
    histories = [spec.table for spec in SP.WAREHOUSE_SPECS if spec.kind == "history"]
    old = _files(standing, histories)
    last = {r.table_name: r for r in WJ.load_warehouse_day_job(spark, sf_tiny, "20241220", standing).collect()}
    assert old.items() <= _files(standing, histories).items()
    wanted = _tables(spark, full)
    assert _tables(spark, standing) == wanted
    for r in before:
        now = last[r.table_name]
        assert now.table_rows == r.table_rows + now.opened_rows == len(wanted[r.table_name])
        assert now.current_rows == r.current_rows + now.opened_rows - now.closed_rows
    assert sum(r.closed_rows for r in last.values()) > 0

    files = _files(standing, histories)
    again = WJ.load_warehouse_day_job(spark, sf_tiny, "20241220", standing).collect()
    assert all(r.opened_rows == r.closed_rows == 0 for r in again if r.table_name in histories)
    assert _tables(spark, standing) == wanted and _files(standing, histories) == files
    with pytest.raises(ValueError, match="already holds 20241220"):
        WJ.load_warehouse_day_job(spark, sf_tiny, "20241213", standing)

    assert sorted(map(tuple, WJ.load_warehouse_job(spark, sf_tiny, workspace=full).collect())) == report
    assert _tables(spark, full) == wanted


def test_batch_outside_its_window_changes_nothing(spark, tmp_path):
    spec, ws = SP.FINANCIAL_STATEMENTS, Workspace(spark, str(tmp_path / "ws"))
    old = {c.feed: None for c in spec.columns} | {"code": "AAA", "fiscalDate": "2001-03-31"}
    table, landing = StandingTable(spark, ws, spec), ws.path("raw")
    fields = ", ".join(f"`{c.feed}` string" for c in spec.columns)
    batch = spark.createDataFrame([(*old.values(), "20241206")], f"{fields}, fk_date string")
    W.land_feed(batch, spec, landing, ["20241206"])
    assert table.stage(landing, "20241206") == 0
    done = table.load("20241206", 0)
    assert (done.opened_rows, done.closed_rows, done.table_rows) == (0, 0, 0)
