"""Loading single days into a warehouse that stands between runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.maintenance import changed_keys, quarantine_batch, scd2_merge
from marketlake.plans import warehouse as W
from marketlake.plans.specs import TableSpec
from marketlake.sources.audit import RunAudit, counted
from marketlake.sources.histories import BUCKETS, StandingHistory
from marketlake.sources.snapshots import Workspace, path_exists

LOADED = "table_name string, fk_date string, staged_rows long, opened_rows long, closed_rows long, table_rows long, current_rows long"


class Loaded(NamedTuple):
    """What one load date did to one table, and the table's rows afterwards."""

    table_name: str
    fk_date: str
    staged_rows: int
    opened_rows: int
    closed_rows: int
    table_rows: int
    current_rows: int


class StandingTable:
    """One warehouse table of a workspace, with the days loaded into it so far."""

    def __init__(self, spark: SparkSession, workspace: Workspace, spec: TableSpec, buckets: int = BUCKETS):
        self.spark, self.ws, self.spec = spark, workspace, spec
        self.history = None
        if spec.kind == "history":
            self.history = StandingHistory(spark, workspace.path(spec.table), W.history_schema(spec), spec.keys, buckets)

    def read(self) -> DataFrame:
        return self.history.read() if self.history else W.read_fact(self.spark, self.ws)

    def loads(self) -> dict[str, Loaded]:
        """Every load date that has been applied, with what it did when it was applied last."""
        path = self.ws.path(f"{self.spec.table}_loads")
        if not path_exists(self.spark, path):
            return {}
        return {r.fk_date: Loaded(**r.asDict()) for r in self.spark.read.schema(LOADED).parquet(path).collect()}

    def stage(self, landing: str, fk: str) -> int:
        """Replace the table's staging with a landed batch; returns its rows inside the extract window.

        A batch without any row is an error. One whose rows all lie outside the window is valid and changes nothing.
        """
        landed = W.read_landed(self.spark, self.spec, landing, [fk])
        rows = W.extract_window(W.conform_to_schema(landed, self.spec), self.spec, fk, staging_names=True)
        rows, staged = counted(rows.distinct())
        self.ws.overwrite(f"stg_{self.spec.table}", rows)
        n = int(staged.get.get("rows", 0))
        if not n and landed.isEmpty():
            raise ValueError(f"{self.spec.feed} batch {fk} is empty")
        return n

    def load(self, fk: str, staged_rows: int) -> Loaded:
        """Apply the staged batch and note the load. Applying the newest batch again changes nothing."""
        staged = self.spark.read.schema(W.staging_schema(self.spec)).parquet(self.ws.path(f"stg_{self.spec.table}"))
        opened, closed = self._merge(staged, fk) if self.history else (self._replace(staged), 0)
        current = self.history.current().count() if self.history else self.read().count()
        total = current + (self.history.closed().count() if self.history else 0)
        done = Loaded(self.spec.table, fk, staged_rows, opened, closed, total, current)
        self.ws.replace_partitions(f"{self.spec.table}_loads", self.spark.createDataFrame([done], LOADED), "fk_date")
        return done

    def _replace(self, staged: DataFrame) -> int:
        rows, written = counted(staged)
        W.replace_fact_batch(self.ws, rows)
        return int(written.get.get("rows", 0))

    def _merge(self, staged: DataFrame, fk: str) -> tuple[int, int]:
        """Merge a batch into the buckets that it changes; returns the versions opened and closed.

        Only keys and digests of the standing versions are compared with the batch. Whole rows are read
        and written for the buckets in which some key is new or has changed.
        """
        spec, history = self.spec, self.history
        clean, bad = quarantine_batch(W.to_warehouse_names(staged, spec).drop("fk_date"), spec.keys)
        self.ws.replace_partitions(f"{spec.table}_quarantine", bad.withColumn("fk_date", F.lit(fk)), "fk_date")
        buckets, before = None, 0
        if clean.isEmpty():
            return 0, 0
        if history.folders(True):
            changed = changed_keys(history.current(), clean, spec.keys, spec.tracked).withColumn("bucket", history.bucket())
            changed = self.ws.overwrite(f"{spec.table}_changed_keys", changed)
            buckets = [r.bucket for r in changed.select("bucket").distinct().collect()]
            if not buckets:
                return 0, 0
            clean = clean.join(changed.select(*spec.keys), list(spec.keys), "left_semi")
            before = history.current(buckets).where(F.col("fk_date") == fk).count() if fk in self.loads() else 0
        merged, seen = scd2_merge(history.current(buckets), clean, spec.keys, spec.tracked, fk), Observation("versions")
        opened, closed = F.count_if(F.col("valid") & (F.col("fk_date") == fk)), F.count_if(~F.col("valid"))
        merged = merged.observe(seen, opened.alias("opened"), closed.alias("closed"))
        history.publish(merged)
        return int(seen.get.get("opened", 0)) - before, int(seen.get.get("closed", 0))


def load_day(audit: RunAudit, table: StandingTable, landing: str, fk: str) -> Loaded:
    """Stage and load one landed batch as two audited steps."""
    step, done = f"{table.spec.table}:{fk}", []

    def load() -> int:
        done.append(table.load(fk, staged))
        return done[0].opened_rows + done[0].closed_rows

    staged = audit.step(f"stage {step}", lambda: table.stage(landing, fk))
    audit.step(f"load {step}", load)
    return done[0]
