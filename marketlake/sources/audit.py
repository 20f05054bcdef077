"""Run audit: START, SUCCESS and FAIL rows per job step.

Each step's row count is taken with a Spark ``Observation`` on the write itself,
so counting never re-runs the plan. A failed step records the first 1,000
characters of its error and re-raises, so a run stops at its first failure
instead of feeding stale rows onwards.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marketlake.sources.snapshots import Workspace

AUDIT_SCHEMA = StructType(
    [
        StructField("job", StringType()),
        StructField("step", StringType()),
        StructField("status", StringType()),
        StructField("rows_written", LongType()),
        StructField("error", StringType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

ERROR_CHARS = 1000


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` with an attached row counter that fills in when an action runs."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


class RunAudit:
    """Audit rows for one job run, appended to the ``audit`` table of a workspace.

    Events are buffered and appended in one small write per ``flush`` (at the
    end of a job, and always before a failure propagates), so auditing adds one
    tiny write per run instead of one per event. ``flush_every`` bounds how many
    events may wait in the buffer. Steps of one run may execute on several
    threads (independent tables loaded side by side); the buffer is guarded.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace, job: str, table: str = "audit", flush_every: int = 200):
        self.spark = spark
        self.workspace = workspace
        self.job = job
        self.table_name = table
        self.flush_every = flush_every
        self._pending: list[tuple] = []
        self._lock = threading.Lock()

    def record(self, step: str, status: str, rows: int | None = None, error: str | None = None) -> None:
        event = (self.job, step, status, rows, (error or None) and error[:ERROR_CHARS], datetime.now())
        with self._lock:
            self._pending.append(event)
            full = len(self._pending) >= self.flush_every
        if full:
            self.flush()

    def flush(self) -> None:
        with self._lock:
            rows, self._pending = self._pending, []
        if rows:
            self.workspace.append(self.table_name, self.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1))

    def step(self, step: str, action: Callable[[], int | None]):
        """Run ``action`` (which returns the rows it wrote) between START and SUCCESS / FAIL."""
        self.record(step, "START")
        try:
            rows = action()
        except Exception as exc:
            self.record(step, "FAIL", error=f"{type(exc).__name__}: {exc}")
            self.flush()
            raise
        self.record(step, "SUCCESS", rows=rows)
        return rows

    def table(self) -> DataFrame:
        self.flush()
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.workspace.path(self.table_name))


def write_step(audit: RunAudit, step: str, df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Write ``df`` with ``write`` as an audited step and return the rows written."""

    def action() -> int:
        observed, obs = counted(df)
        write(observed)
        return int(obs.get.get("rows", 0))

    return audit.step(step, action)
