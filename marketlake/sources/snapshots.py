"""Published tables and the job workspace.

Parquet tables accept neither ``MERGE`` nor an overwrite of a path that the same
plan is reading, so a keyed table is published as a new version folder and
readers take the newest version that carries ``_SUCCESS``. Writing a version also
cuts the lineage of iterative jobs such as SCD2 replays.

The workspace root is, in order: the session setting ``marketlake.warehouse.dir``;
else a folder under ``spark.checkpoint.dir`` (the cluster's shared folder); else
one under ``spark.sql.warehouse.dir``. Each job run takes its own sub-folder, so
concurrent runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def workspace_root(spark: SparkSession) -> str:
    for key in ("marketlake.warehouse.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/marketlake" if key == "spark.checkpoint.dir" else "")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlake"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the session's ``spark.checkpoint.dir`` (or the workspace root)."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or workspace_root(spark) + "/checkpoints")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def list_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, p = _hadoop_path(spark, table_path)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[2:]))
    return sorted(versions)


def committed_batches(spark: SparkSession, table_path: str, before: int | None = None) -> list[str]:
    """Folders ``batch=<n>`` whose write has finished, ascending; only those below ``before`` if given."""
    fs, p = _hadoop_path(spark, table_path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        number = status.getPath().getName().removeprefix("batch=")
        if number.isdigit() and (before is None or int(number) < before):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(number))
    return [f"{table_path}/batch={n}" for n in sorted(found)]


@dataclass
class Workspace:
    """Folder holding the tables that one job run publishes."""

    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(spark, f"{workspace_root(spark)}/{job}/{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ---- versioned keyed tables ------------------------------------------------
    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of table ``name`` and return it read back."""
        table_path = self.path(name)
        versions = list_versions(self.spark, table_path)
        nxt = (versions[-1] + 1) if versions else 0
        target = f"{table_path}/v={nxt}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def latest(self, name: str, schema=None) -> DataFrame | None:
        versions = list_versions(self.spark, self.path(name))
        if not versions:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.path(name)}/v={versions[-1]}")

    # ---- Type 2 histories -----------------------------------------------------------
    def publish_history(self, name: str, changes: DataFrame) -> None:
        """Write one load's merge output as the next version of history ``name``.

        ``changes`` holds the versions this load closed (``valid`` false) and every
        current version after it (``valid`` true), partitioned by ``valid``. Closed
        versions are written once, by the load that closed them, so a load
        rewrites only the current versions and never the closed past.
        """
        table_path = self.path(name)
        versions = list_versions(self.spark, table_path)
        nxt = (versions[-1] + 1) if versions else 0
        changes.write.mode("errorifexists").partitionBy("valid").parquet(f"{table_path}/v={nxt}")

    def _history_part(self, name: str, schema: StructType, versions: list[int], valid: bool) -> DataFrame:
        part_schema = StructType([f for f in schema.fields if f.name != "valid"])
        flag = "true" if valid else "false"
        paths = [p for p in (f"{self.path(name)}/v={v}/valid={flag}" for v in versions) if path_exists(self.spark, p)]
        if paths:
            df = self.spark.read.schema(part_schema).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], part_schema)
        return df.withColumn("valid", F.lit(valid)).select(*[f.name for f in schema.fields])

    def current_versions(self, name: str, schema: StructType) -> DataFrame:
        """Current (``valid``) versions of history ``name`` as of its latest load."""
        versions = list_versions(self.spark, self.path(name))
        return self._history_part(name, schema, versions[-1:], True)

    def read_history(self, name: str, schema: StructType) -> DataFrame:
        """Whole history ``name``: versions closed by every load, then the latest current versions."""
        versions = list_versions(self.spark, self.path(name))
        closed = self._history_part(name, schema, versions, False)
        return closed.unionByName(self._history_part(name, schema, versions[-1:], True))

    # ---- plain tables -------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        target = self.path(name)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Replace only the partitions present in ``df`` (a rerun of a batch is idempotent)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(self.path(name))
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))
