"""As-of lookup, range join, top-1 per key and gap-free positions against brute force."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from marketlake.operators.relational import asof_lookup, duplicate_keys, latest_per_key, range_join, with_positions


def _bars(rng):
    rows = []
    for code in ("AAA", "BBB", "CCC"):
        d = date(2024, 1, 1)
        for _ in range(60):
            d += timedelta(days=rng.choice([1, 1, 2, 3, 30]))  # some gaps beyond the look-back
            rows.append((code, d, rng.randint(1, 100)))
    return rows


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(7)
    bars = _bars(rng)
    probes = [(c, date(2024, 1, 1) + timedelta(days=rng.randint(0, 900))) for c in ("AAA", "BBB", "CCC", "ZZZ") for _ in range(40)]
    bdf = spark.createDataFrame(bars, "sec_code string, trans_date date, close int")
    pdf = spark.createDataFrame(probes, "sec_code string, rights_date date")
    got = {(r[0], r[1]): (r[2], r[3]) for r in asof_lookup(pdf, bdf, "sec_code", "rights_date", "trans_date", ["close"]).collect()}
    expected = {}
    for c, d in set(probes):
        prior = [(t, v) for (cc, t, v) in bars if cc == c and t < d]
        if prior:
            expected[(c, d)] = max(prior)
    assert got == expected


def test_range_join_matches_brute_force(spark):
    ranges = [("A", date(2024, 1, 2), date(2024, 1, 10), 1), ("A", date(2024, 1, 10), date(2024, 3, 17), 2), ("B", date(2023, 12, 30), date(2024, 1, 1), 3)]
    points = [(c, date(2023, 12, 25) + timedelta(days=i)) for c in ("A", "B", "C") for i in range(100)]
    rdf = spark.createDataFrame(ranges, "k string, s date, e date, tag int")
    pdf = spark.createDataFrame(points, "k string, d date")
    got = {(r["k"], r["d"]): r["tag"] for r in range_join(pdf, rdf, "k", "d", "s", "e").collect()}
    for c, d in points:
        tag = next((t for (k, s, e, t) in ranges if k == c and s <= d < e), None)
        assert got[(c, d)] == tag
    assert len(got) == len(points)


def test_latest_per_key_prefers_greatest_and_skips_nulls(spark):
    df = spark.createDataFrame(
        [("a", "1", 5.0), ("a", "2", None), ("a", "2", 3.0), ("b", None, 1.0), ("b", "0", 0.0)],
        "k string, f string, v double",
    )
    got = {r["k"]: (r["f"], r["v"]) for r in latest_per_key(df, ["k"], [F.col("f"), F.col("v")]).collect()}
    assert got == {"a": ("2", 3.0), "b": ("0", 0.0)}


def test_positions_are_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("x")).repartition(7)
    out = with_positions(df, ["x"]).collect()
    assert sorted(r["_pos"] for r in out) == list(range(5000))
    assert all(r["_pos"] == r["x"] for r in out)


def test_duplicate_keys_drop_exactly_one_first_row_per_key(spark):
    rows = [
        ("a", 1, "2024-01-02", 5.0),
        ("a", 1, "2024-01-02", 5.0),  # exact copy of the first row
        ("a", 1, "2024-01-01", 9.0),
        ("a", 1, None, 1.0),
        (None, 1, "2024-01-01", 1.0),  # NULL key parts compare equal
        (None, 1, "2024-01-03", 1.0),
        ("b", 2, "2024-01-01", None),
        ("c", 3, "2024-01-01", 2.0),
    ] + [("hot", 7, "2024-01-01", float(i % 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, j int, d string, v double")
    got = sorted(map(tuple, duplicate_keys(df, ["k", "j"], ["d", "v"]).collect()), key=str)
    want = [
        ("a", 1, "2024-01-02", 5.0),
        ("a", 1, "2024-01-01", 9.0),
        ("a", 1, None, 1.0),
        (None, 1, "2024-01-01", 1.0),
    ] + [("hot", 7, "2024-01-01", float(i % 3)) for i in range(300) if i != 2]
    assert got == sorted(want, key=str)


def test_first_rows_of_a_well_compressed_file_are_not_broadcast(spark, tmp_path, capsys):
    path = str(tmp_path / "rows")
    spark.range(20_000).selectExpr("id div 2 AS k", "'2024-01-01' AS d", "1D AS v").write.parquet(path)
    repeats = duplicate_keys(spark.read.parquet(path), ["k"], ["d", "v"])
    assert repeats.count() == repeats.select("k").distinct().count() == 10_000
    repeats.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_positions_of_wide_rows_in_many_partitions(spark):
    df = spark.range(1_000_000).select(F.xxhash64("id").alias("x"), F.repeat(F.lit("w"), 200).alias("wide"))
    out = with_positions(df.repartition(40), ["x"]).agg(F.count_distinct("_pos"), F.min("_pos"), F.max("_pos")).first()
    assert tuple(out) == (1_000_000, 0, 999_999)
