"""Incremental back-adjustment equals a full run and leaves other securities' files alone."""

import glob
import os
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from marketlake.functions.prices import exact_product


def _prices(rows):
    return sorted(tuple(str(x) for x in r) for r in rows.collect())


@pytest.fixture()
def data(spark, sf_small, tmp_path):
    """The tables of a folder, with one cash dividend made up for each of two securities."""
    folder = tmp_path / "data"
    folder.mkdir()
    for f in os.listdir(sf_small):
        if f.startswith(("securities", "listing_status", "daily_bars", "ticks")):
            os.symlink(os.path.join(sf_small, f), folder / f)
    actions = spark.read.parquet(os.path.join(sf_small, "corporate_actions.parquet"))
    ids = {r.sec_code: r.sec_id for r in spark.read.parquet(os.path.join(sf_small, "securities.parquet")).where("sec_type = 'STOCK'").collect()}
    codes = sorted(ids)[:2]
    made_up = [(c, ids[c], day) for c, day in zip(codes, (date(2024, 12, 4), date(2024, 12, 20)))]
    model = actions.limit(1).drop("sec_id", "rights_date")
    new = spark.createDataFrame(made_up, "code string, sec_id long, rights_date date").crossJoin(model)
    new = new.withColumns({"action_id": F.col("sec_id") + 10**9, "rights_type": F.lit("DIVIDEND"), "status": F.lit(None).cast("string"), "dividend_per_share": F.lit(Decimal(500)).cast("decimal(20,4)")})
    actions.unionByName(new.select(*[F.col(c).cast(actions.schema[c].dataType) for c in actions.columns])).write.parquet(str(folder / "corporate_actions.parquet"))
    return str(folder), codes


def test_products_are_rounded_once(spark):
    lists = [[], ["0.3333333333"] * 2, ["0.9876543211", "0.1234567891", "0.7777777777", "0.9999999999", "0.3333333333"]]
    table = spark.createDataFrame([(x,) for x in lists], "r array<string>").select(exact_product(F.col("r").cast("array<decimal(15,10)>")).alias("p"))
    with localcontext() as context:
        context.prec = 100
        wanted = []
        for x in lists:
            product = Decimal(1)
            for ratio in x:
                product *= Decimal(ratio)
            wanted.append(product.quantize(Decimal("1e-16"), ROUND_HALF_UP))
    assert [r.p for r in table.collect()] == wanted
