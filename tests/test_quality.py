import numpy as np
from pyspark.sql import functions as F

from marketlake.operators import quality
from marketlake.operators.quality import constraint_violations, exact_quantiles, profile_numeric


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 1001), ("d", 4)):
        vals = rng.integers(0, 50, n).astype(float)  # many repeated values
        rows += [(g, float(v)) for v in vals]
    rows += [("c", None), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b", "c", "d"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for q in (0.25, 0.5, 0.75):
            assert abs(got[(g, q)] - np.percentile(vals, q * 100)) < 1e-9
    assert not any(k[0] == "e" for k in got)


def _odd_groups():
    rng = np.random.default_rng(5)
    inf, nan = float("inf"), float("nan")
    return {
        "all different": rng.permutation(4000) / 7,
        "one value": np.full(3000, 2.5),
        "mostly zero": np.concatenate([np.zeros(2500), rng.permutation(1500) + 1.0]),
        "two values": np.repeat([1.0, 9.0], 500),
        "not numbers": np.array([nan, 1.0, nan, -inf, inf, 3.0, -0.0, 0.0]),
    }


def _quantiles_equal_those_of_sorted_values(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(None, 1.0), ("all different", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, "g", "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    assert len(got) == 5 * len(groups)
    for (g, q), found in got.items():
        values, at = np.sort(groups[g]), (len(groups[g]) - 1) * q
        low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
        with np.errstate(invalid="ignore"):
            np.testing.assert_equal(found, float(low + (high - low) * (at - np.floor(at))))


def test_only_values_near_the_quantiles_are_sorted(spark, monkeypatch):
    ranked, rank = [], quality.rank_within_groups

    def counted(df, *columns):
        ranked.append(df.count())
        return rank(df, *columns)

    monkeypatch.setattr(quality, "rank_within_groups", counted)
    groups = _odd_groups()
    _quantiles_equal_those_of_sorted_values(spark, groups)
    assert len(ranked) == 1 and ranked[0] < sum(map(len, groups.values())) / 20


def test_quantiles_do_not_depend_on_where_values_are_cut(spark, monkeypatch):
    monkeypatch.setattr(quality, "CUT_DISTANCE", 0.0)
    monkeypatch.setattr(quality, "CUT_SKETCH_SIZE", 8)
    _quantiles_equal_those_of_sorted_values(spark, _odd_groups())


def test_profile_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = profile_numeric(df, ["x"]).first()
    assert (r["count"], r["p50"], r["min"], r["max"]) == (4, 2.5, 1.0, 4.0)
    one = profile_numeric(spark.createDataFrame([(7.0,)], "x double"), ["x"]).first()
    assert one["stddev"] is None


def test_constraint_report(spark):
    batch = spark.createDataFrame(
        [("d1", "AAA", "HOSE", 1), ("d1", "AAA", "HOSE", 1), ("d1", None, "HNX", 1), ("d1", "BBB", "TOOLONG", 9), ("d1", "BBB", "HNX", 9)],
        "fk_date string, code string, floor string, companyId long",
    )
    parent = spark.createDataFrame([(1,)], "company_id long")
    got = sorted(
        (r["rule"], r["code"] or "")
        for r in constraint_violations(batch, "fk_date", "code", {"floor": 5}, parent=parent, fk=("companyId", "company_id")).collect()
    )
    assert got == [("duplicate_key", "BBB"), ("length", "BBB"), ("null_key", ""), ("unknown_company", "BBB")]
