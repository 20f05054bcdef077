"""Relational database export and import over JDBC.

A frame is bulk-loaded with ``truncate`` (the table definition is kept) and
batched inserts; a query is read back in parallel, split on a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_write(df: DataFrame, url: str, table: str, *, truncate: bool = True, batchsize: int = 10000, properties=None) -> None:
    """Replace the rows of ``table`` with ``df`` (truncate and bulk insert)."""
    writer = df.write.mode("overwrite").option("truncate", str(truncate).lower()).option("batchsize", batchsize)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
    properties=None,
) -> DataFrame:
    """Read a table or a parenthesised query, split on ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table_or_query, properties=properties or {})
    return spark.read.jdbc(
        url,
        table_or_query,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
