"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.snapshots import Workspace

BROADCAST_ROWS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new shared folder and return it read back.

    This cuts the lineage, so losing an executor later costs no recomputation
    and every later read sees the same rows.
    """
    return Workspace.create(df.sparkSession, "llm").overwrite(name, df)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table of narrow rows for a broadcast join if it has at most a million; else Spark shuffles it."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's id and text; only rows equal in both share it.

    Unlike the id alone it is never null and tells rows apart that repeat an id.
    """
    return F.xxhash64(*columns)
