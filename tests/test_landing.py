"""CSV landing keeps every value: doubles as their shortest round-trip text, codes and NA as written."""

import os

from pyspark.sql import functions as F

from marketlake.sources.landing import as_text, land_raw_csv, read_raw_csv


def test_double_text_is_shortest_round_trip(spark, data_root):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.01", "price_feed.parquet"))
    cols = [f.name for f in feed.schema.fields if f.dataType.typeName() == "double"]
    pairs = feed.select(*[F.struct(F.col(c).alias("v"), F.col(c).alias("t")) for c in cols])
    texts = as_text(feed.select(*cols)).collect()
    values = feed.select(*cols).collect()
    for raw, txt in zip(values, texts):
        for c in cols:
            v, t = raw[c], txt[c]
            assert (v is None and t is None) or t == repr(v)
    assert pairs.count() == feed.count()


def test_round_trip_keeps_codes_and_na(spark, tmp_path):
    # made-up rows for the test: leading zeros, a literal NA, a comma, a quote and an empty value
    rows = [("007", "NA", 1.5, "a,b"), ("010", None, 1e-07, 'say "x"'), ("NA", "", 123456789.0, "plain"), ("X", "Y", -2.5e17, "big")]
    df = spark.createDataFrame(rows, "code string, floor string, close double, note string")
    folder = land_raw_csv(df, str(tmp_path), "feed", "20240101")
    back = read_raw_csv(spark, [folder], ["code", "floor", "close", "note"])
    got = sorted(tuple(r) for r in back.collect())
    assert ("007", "NA", "1.5", "a,b") in got
    assert ("010", None, "1e-07", 'say "x"') in got
    assert any(r[0] == "NA" and r[2] == "123456789.0" for r in got)
    assert ("X", "Y", repr(-2.5e17), "big") in got


def test_double_text_over_all_magnitudes(spark):
    values = [
        0.0, -0.0, 1.0, -1.5, 1e-3, 9.99e-4, 3.149143427927032e-4, 1e-4, 9.9e-5, 1e-5, 1e-300, 5e-310,
        1e7, 9999999.5, 12345678.0, 123456789.123, 4.17223507e11, 1e15, 9.999999999999998e15,
        1e16, 2.5e17, -2.5e17, 2.736022874968199e16, 1e300, 0.1, 0.30000000000000004, 1100.0, 42.25,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["v"] for r in as_text(df).collect()]
    assert got == [repr(v) for v in values]


def test_round_trip_keeps_padding_empty_text_and_line_breaks(spark, tmp_path):
    # texts made up for the test
    texts = ["A ", " A", "", None, "a\nb", 'q"q', "\t", "a\r\nb", " ", '"', "x,y "]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "i string, t string")
    back = read_raw_csv(spark, [land_raw_csv(df, str(tmp_path), "feed", "20240101")], ["i", "t"])
    assert {r.i: r.t for r in back.collect()} == {str(i): t for i, t in enumerate(texts)}
