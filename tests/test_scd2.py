"""Type 2 history: the worked two-load example, replay idempotence and quarantine."""

from datetime import date

from pyspark.sql.types import DateType, StringType, StructField, StructType

from marketlake.operators.maintenance import detect_changes, quarantine_batch, scd2_merge
from marketlake.plans.warehouse import HISTORY_COLUMNS

BATCH = "k string, v string"
HIST = StructType([StructField("k", StringType()), StructField("v", StringType()), *HISTORY_COLUMNS])


def _apply(spark, history, rows, load):
    batch = spark.createDataFrame(rows, BATCH)
    clean, _ = quarantine_batch(batch, ["k"])
    return scd2_merge(history, clean, ["k"], ["v"], load)


def _key(t):
    return tuple("" if x is None else str(x) for x in t)


def _rows(df):
    return sorted((tuple(r) for r in df.select("k", "v", "eff_date", "end_date", "valid").collect()), key=_key)


def test_two_loads_and_replay(spark):
    empty = spark.createDataFrame([], HIST)
    h1 = _apply(spark, empty, [("A", "x"), ("B", "x"), ("C", None), ("D", "x")], "20240101")
    h2 = _apply(spark, h1, [("A", "x"), ("B", "y"), ("C", "z"), ("E", "x")], "20240105")
    open_end = date(9999, 1, 1)
    expected = sorted(
        [
            ("A", "x", date(2024, 1, 1), open_end, True),
            ("B", "x", date(2024, 1, 1), date(2024, 1, 4), False),
            ("B", "y", date(2024, 1, 5), open_end, True),
            ("C", None, date(2024, 1, 1), date(2024, 1, 4), False),
            ("C", "z", date(2024, 1, 5), open_end, True),
            ("D", "x", date(2024, 1, 1), open_end, True),
            ("E", "x", date(2024, 1, 5), open_end, True),
        ],
        key=_key,
    )
    got = _rows(h2)
    assert got == expected
    h3 = _apply(spark, h2, [("A", "x"), ("B", "y"), ("C", "z"), ("E", "x")], "20240105")
    assert sorted(map(str, _rows(h3))) == sorted(map(str, _rows(h2)))


def test_one_current_version_per_key(spark):
    empty = spark.createDataFrame([], HIST)
    h = empty
    for load, val in [("20240101", "a"), ("20240102", "b"), ("20240103", "b"), ("20240104", None), ("20240105", "c")]:
        h = _apply(spark, h, [("K", val), ("L", "same")], load)
    current = h.where("valid").groupBy("k").count().collect()
    assert all(r["count"] == 1 for r in current)
    versions = sorted((r["eff_date"], r["end_date"]) for r in h.where("k = 'K'").collect())
    assert len(versions) == 4
    for (e1, end1), (e2, _) in zip(versions, versions[1:]):
        assert end1 < e2


def test_null_keys_and_conflicts_are_quarantined(spark):
    batch = spark.createDataFrame([("A", "x"), ("A", "x"), (None, "y"), ("B", "1"), ("B", "2")], BATCH)
    clean, bad = quarantine_batch(batch, ["k"])
    assert sorted(tuple(r) for r in clean.collect()) == [("A", "x")]
    assert bad.count() == 3


def test_change_labels_list_differing_columns(spark):
    current = spark.createDataFrame([("A", "x", "1"), ("B", "x", None)], "k string, v string, w string")
    batch = spark.createDataFrame([("A", "x", "1"), ("B", "x", "2"), ("C", "q", "q")], "k string, v string, w string")
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in detect_changes(current, batch, ["k"], ["v", "w"]).collect()}
    assert got == {"A": ("unchanged", []), "B": ("changed", ["w"]), "C": ("new", [])}
