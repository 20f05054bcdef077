"""Delisted sheet rows on tables where some securities and derivatives last trade on the business date."""

import os
from datetime import date

from pyspark.sql import functions as F

from marketlake.plans import pricing_jobs, sheet_jobs

D = date(2024, 12, 19)
N = date(2024, 12, 20)
TABLES = ("securities", "derivative_terms", "quote_snapshot", "daily_bars", "listing_status", "corporate_actions")


def test_delisted_rows_are_frozen_at_the_current_price(spark, sf_small, tmp_path):
    src = {t: spark.read.parquet(os.path.join(sf_small, f"{t}.parquet")) for t in TABLES}
    priced = pricing_jobs.current_price_job(spark, sf_small).where(F.col("current_price").isNotNull())
    stocks = [r[0] for r in priced.orderBy("sec_code").select("sec_code").limit(6).collect()]
    derivs = [r[0] for r in src["derivative_terms"].select("derivative_code").distinct().orderBy("derivative_code").limit(2).collect()]
    assert stocks and derivs
    # the business date becomes the last trading day of the picked codes; everything else is unchanged
    src["securities"] = src["securities"].withColumn(
        "last_trading_date", F.when(F.col("sec_code").isin(stocks), F.lit(D)).otherwise(F.col("last_trading_date"))
    )
    src["derivative_terms"] = src["derivative_terms"].withColumn(
        "last_trading_date", F.when(F.col("derivative_code").isin(derivs), F.lit(D)).otherwise(F.col("last_trading_date"))
    )
    data = str(tmp_path / "tables")
    for t, df in src.items():
        df.write.parquet(os.path.join(data, f"{t}.parquet"))

    already = {r[0] for r in spark.read.parquet(os.path.join(sf_small, "securities.parquet"))
               .where((F.col("last_trading_date") == F.lit(D)) & F.col("sec_type").isin("STOCK", "IFC", "ETF", "BOND")).collect()}
    price = {r["sec_code"]: r["current_price"] for r in pricing_jobs.current_price_job(spark, data).collect()}
    close_d = {r[0]: r[1] * 1000 for r in src["daily_bars"].where(F.col("trans_date") == F.lit(D)).select("sec_code", "close_price").collect()}
    got = {r["sec_code"]: r for r in sheet_jobs.delisted_sheet_job(spark, data).collect()}
    assert set(got) == set(stocks) | set(derivs) | already
    for code, r in got.items():
        want = close_d.get(code) if code in derivs else price[code]
        assert r["basic_price"] == r["ceiling_price"] == r["floor_price"] == want, code
        assert r["trans_date"] == N
        assert (r["trading_status"], r["round_lot_status"], r["odd_lot_status"], r["halt_status"]) == ("S", "H", "H", "Y")
        assert (r["admin_status"], r["trade_status"], r["sanction_status"], r["buyin_status"]) == ("DLD", "DLD", "DLD", "N")
