"""Input tables of the warehouse and the pricing engine.

Tables are Parquet datasets named ``<dir>/<name>.parquet``. Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("symbol_feed", "price_feed", "event_feed", "statement_feed", "model_feed")
MARKET_TABLES = (
    "securities",
    "listing_status",
    "quote_snapshot",
    "daily_bars",
    "ticks",
    "corporate_actions",
    "derivative_terms",
    "derivative_versions",
    "derivative_trades",
    "settlements",
    "closing_board",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class MarketData:
    """Lazily opened input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS or name in MARKET_TABLES:
            return self.table(name)
        raise AttributeError(name)
