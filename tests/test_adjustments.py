"""Back-adjustment worked example and rerun idempotence."""

from datetime import date, timedelta
from decimal import Decimal

from marketlake.plans import adjustments as A
from marketlake.plans.context import RunDay


def _bars(spark):
    rows = []
    d = date(2023, 12, 25)
    while d <= date(2024, 1, 25):
        rows.append(("S", "HOSTC", d, *[Decimal(100)] * 5, *[Decimal(7)] * 5, 1, 0, "loader", None))
        d += timedelta(days=1)
    schema = (
        "sec_code string, exchange_code string, trans_date date,"
        + ",".join(f"{c} decimal(20,4)" for c in A.BAR_PRICES)
        + ","
        + ",".join(f"ad_{c} decimal(20,4)" for c in A.BAR_PRICES)
        + ", volume bigint, put_through_volume bigint, modified_by string, modified_date timestamp_ntz"
    )
    return spark.createDataFrame(rows, schema)


def _factors(spark):
    first = spark.createDataFrame([("S", date(2024, 1, 2))], "sec_code string, first_listed date")
    terms = spark.createDataFrame(
        [("S", date(2024, 1, 10), Decimal("0.5")), ("S", date(2024, 1, 17), Decimal("0.9"))],
        "sec_code string, rights_date date, ratio decimal(15,10)",
    )
    return A.adjustment_factors(first, terms)


def test_factors_and_adjusted_close(spark):
    factors = {r["period_start"]: r["factor"] for r in _factors(spark).collect()}
    assert factors == {date(2024, 1, 2): Decimal("0.45"), date(2024, 1, 10): Decimal("0.9")}
    run = RunDay.of(date(2024, 1, 24))
    out = {r["trans_date"]: r["ad_close_price"] for r in A.back_adjust_daily(_bars(spark), _factors(spark), run).collect()}
    assert out[date(2024, 1, 1)] == 7
    assert out[date(2024, 1, 2)] == out[date(2024, 1, 9)] == 45
    assert out[date(2024, 1, 10)] == out[date(2024, 1, 16)] == 90
    assert out[date(2024, 1, 17)] == 7


def test_rerun_is_idempotent(spark):
    run = RunDay.of(date(2024, 1, 24))
    once = A.back_adjust_daily(_bars(spark), _factors(spark), run)
    twice = A.back_adjust_daily(once, _factors(spark), run)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_action_on_first_listing_day_makes_one_period(spark):
    from datetime import date

    from marketlake.plans.adjustments import adjustment_factors

    # rows made up for the test: the first action falls on the listing day, the first of a month
    first = spark.createDataFrame([("A", date(2024, 1, 1))], "sec_code string, first_listed date")
    terms = spark.createDataFrame(
        [("A", date(2024, 1, 1), "0.8"), ("A", date(2024, 2, 1), "0.5")], "sec_code string, rights_date date, ratio string"
    ).selectExpr("sec_code", "rights_date", "CAST(ratio AS decimal(18,10)) AS ratio")
    rows = [(r.period_start, r.period_end, float(r.factor)) for r in adjustment_factors(first, terms).collect()]
    assert rows == [(date(2024, 1, 1), date(2024, 2, 1), 0.5)]
