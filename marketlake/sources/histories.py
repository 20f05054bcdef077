"""Standing Type 2 histories, kept between runs in partitions by key.

A history is cut into buckets by the hash of its keys. A load writes a new version of
only those buckets in which a key opens or closes a version; the current rows of all
other buckets stay in the files that wrote them. Closed versions are written
once, by the load that closed them. A version counts once its write has finished, so a
run that dies half way leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.snapshots import _hadoop_path, list_versions

BUCKETS = 16


@dataclass
class StandingHistory:
    """One history table under ``path``; ``buckets`` only counts when the table is first written."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    buckets: int = BUCKETS

    def __post_init__(self):
        fs, root = _hadoop_path(self.spark, self.path)
        known = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        self.buckets = next((int(n[3:]) for n in known if n.startswith("of=")), self.buckets)
        self.root = f"{self.path}/of={self.buckets}"

    def bucket(self):
        """Bucket of a row, from its key columns."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def folders(self, valid: bool) -> dict[int, list[str]]:
        """Committed folders of each bucket that hold current or closed versions, oldest first."""
        found: dict[int, list[str]] = {}
        for version in list_versions(self.spark, self.root):
            fs, part = _hadoop_path(self.spark, f"{self.root}/v={version}/valid={str(valid).lower()}")
            for status in fs.listStatus(part) if fs.exists(part) else []:
                number = status.getPath().getName().removeprefix("bucket=")
                found.setdefault(int(number), []).append(status.getPath().toString())
        return found

    def _read(self, paths: list[str], valid: bool) -> DataFrame:
        fields = StructType([f for f in self.schema.fields if f.name != "valid"])
        rows = self.spark.read.schema(fields).parquet(*paths) if paths else self.spark.createDataFrame([], fields)
        return rows.withColumn("valid", F.lit(valid)).select(*self.schema.fieldNames())

    def current(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Current versions, of the given buckets only if there are any given."""
        newest = {b: paths[-1] for b, paths in self.folders(True).items()}
        return self._read([p for b, p in sorted(newest.items()) if buckets is None or b in buckets], True)

    def closed(self) -> DataFrame:
        return self._read([p for _, paths in sorted(self.folders(False).items()) for p in paths], False)

    def read(self) -> DataFrame:
        return self.closed().unionByName(self.current())

    def publish(self, changes: DataFrame) -> None:
        """Write the next version: all current rows of the buckets present, and the versions just closed."""
        version = max(list_versions(self.spark, self.root), default=-1) + 1
        rows = changes.withColumn("bucket", self.bucket())
        rows = rows.hint("rebalance", "valid", "bucket")  # few files a bucket, and no task larger than the others
        rows.write.mode("overwrite").partitionBy("valid", "bucket").parquet(f"{self.root}/v={version}")
