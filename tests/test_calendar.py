from datetime import date, timedelta

from pyspark.sql import functions as F

from marketlake.functions.calendar import WorkingCalendar, shift_working_days


def test_scalar_rule():
    cal = WorkingCalendar()
    assert cal.next_working_day(date(2024, 12, 19)) == date(2024, 12, 20)
    assert cal.next_working_day(date(2024, 12, 20)) == date(2024, 12, 23)
    assert cal.next_working_day(date(2024, 8, 30)) == date(2024, 9, 4)
    assert cal.previous_working_day(date(2024, 9, 4)) == date(2024, 8, 30)
    assert cal.shift(date(2024, 12, 18), -24) == date(2024, 11, 14)


def test_column_rule_matches_scalar_rule(spark):
    cal = WorkingCalendar()
    days = [date(2024, 7, 1) + timedelta(days=i) for i in range(200)]
    df = spark.createDataFrame([(d,) for d in days], "rights_date date")
    got = {r["rights_date"]: (r["prev_working_day"], r["next_working_day"]) for r in shift_working_days(df, cal, "rights_date").collect()}
    for d in days:
        assert got[d] == (cal.previous_working_day(d), cal.next_working_day(d))


def test_long_holiday_break(spark):
    cal = WorkingCalendar(holidays=tuple(date(2025, 1, 27) + timedelta(days=i) for i in range(5)))
    df = spark.createDataFrame([(date(2025, 1, 24),)], "d date")
    r = df.select(cal.next_working_col(F.col("d")).alias("n")).first()
    assert r["n"] == date(2025, 2, 3) == cal.next_working_day(date(2025, 1, 24))
