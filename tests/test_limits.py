"""Worked examples of the tick and band rules, computed by hand from the rules."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketlake.plans.pricing import price_limits

# market, class, raw price, wide band, basic, ceiling, floor
STOCK_CASES = [
    ("STO", "ST", "25000", False, 25000, 26750, 23250),
    ("STO", "ST", "25000", True, 25000, 30000, 20000),
    ("STO", "ST", "9500", False, 9500, 10150, 8840),
    ("STO", "ST", "50000", False, 50000, 53500, 46500),
    ("STO", "ST", "12225", False, 12250, 13050, 11400),
    ("STO", "EF", "25010", False, 25010, 26760, 23260),
    ("STO", "ST", "100", False, 100, 110, 90),
    ("STO", "ST", "10", False, 10, 20, 10),
    ("STX", "ST", "12350", False, 12400, 13600, 11200),
    ("STX", "EF", "12345", False, 12345, 13530, 11111),
    ("STX", "ST", "200", False, 200, 300, 200),
    ("UPX", "ST", "200", False, 200, 300, 100),
    ("UPX", "ST", "6000", False, 6000, 6900, 5100),
    ("UPX", "ST", "5500", True, 5500, 7700, 3300),
]


def test_stock_limits_match_worked_examples(spark):
    rows = [(i, m, k, Decimal(p), w) for i, (m, k, p, w, *_rest) in enumerate(STOCK_CASES)]
    df = spark.createDataFrame(rows, "i int, market string, klass string, raw_price decimal(20,4), wide_band boolean")
    got = {r["i"]: r for r in price_limits(df).collect()}
    for i, (*_, basic, ceiling, floor_) in enumerate(STOCK_CASES):
        r = got[i]
        assert (r["basic_price"], r["ceiling_price"], r["floor_price"]) == (basic, ceiling, floor_), STOCK_CASES[i]


def test_limits_are_tick_multiples_over_a_price_grid(spark):
    df = spark.range(100, 200001, 97).select(
        F.col("id").alias("i"),
        F.lit("STO").alias("market"),
        F.lit("ST").alias("klass"),
        F.col("id").cast("decimal(20,4)").alias("raw_price"),
        F.lit(False).alias("wide_band"),
    )
    out = price_limits(df)
    tick = F.when(F.col("p") < 10000, 10).when(F.col("p") < 50000, 50).otherwise(100)
    bad = out.select(F.col("ceiling_price").alias("p")).where(F.col("p") % tick != 0).count()
    assert bad == 0
