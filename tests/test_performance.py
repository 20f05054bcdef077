"""Performance measures of short price histories."""

from datetime import date

import pytest

from marketlake.plans.performance import performance


def test_histories_of_one_and_two_days_have_no_volatility(spark):
    rows = [("one", date(2024, 1, 2), 5.0), ("two", date(2024, 1, 2), 5.0), ("two", date(2024, 2, 2), 4.0)]
    rows += [("three", date(2024, 1, d), p) for d, p in ((2, 5.0), (3, 4.0), (4, 4.0))]
    got = {r.code: tuple(r)[3:] for r in performance(spark.createDataFrame(rows, "code string, day date, price double")).collect()}
    assert got["one"] == (1, 0.0, None, 0.0)
    assert got["two"] == (2, pytest.approx(-0.2), None, pytest.approx(0.2))
    assert got["three"] == (3, pytest.approx(-0.2), pytest.approx(0.02**0.5), pytest.approx(0.2))
