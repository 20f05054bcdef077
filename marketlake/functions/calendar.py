"""Working-day calendar: Monday to Friday minus a holiday list.

Scalar helpers derive run parameters (the next working day, the start of a
look-back window) on the driver; the column helpers evaluate the same rule per
row inside whole-stage codegen, so no calendar table has to be joined.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.config import DEFAULT_HOLIDAYS


@dataclass(frozen=True)
class WorkingCalendar:
    holidays: tuple[date, ...] = DEFAULT_HOLIDAYS

    # ---- scalar rule -------------------------------------------------------------
    def is_working(self, day: date) -> bool:
        return day.weekday() < 5 and day not in self.holidays

    def shift(self, day: date, n: int) -> date:
        """The n-th working day after ``day`` (n > 0) or before it (n < 0)."""
        if n == 0:
            return day
        step = 1 if n > 0 else -1
        left = abs(n)
        cur = day
        while left:
            cur += timedelta(days=step)
            if self.is_working(cur):
                left -= 1
        return cur

    def next_working_day(self, day: date) -> date:
        return self.shift(day, 1)

    def previous_working_day(self, day: date) -> date:
        return self.shift(day, -1)

    # ---- column rule -------------------------------------------------------------
    @property
    def search_span(self) -> int:
        """Days that surely contain a working day: enough whole weeks to outnumber the holidays."""
        return 7 * (len(self.holidays) + 2)

    def is_working_col(self, day: Column) -> Column:
        weekday = ~F.dayofweek(day).isin(1, 7)
        if not self.holidays:
            return weekday
        return weekday & ~day.isin(*[F.lit(h) for h in self.holidays])

    def _working_candidates(self, start: Column, stop: Column) -> Column:
        days = F.sequence(start, stop)
        return F.filter(days, lambda d: self.is_working_col(d))

    def next_working_col(self, day: Column) -> Column:
        """Earliest working day strictly after ``day``."""
        span = self.search_span
        return F.array_min(self._working_candidates(F.date_add(day, 1), F.date_add(day, span)))

    def previous_working_col(self, day: Column) -> Column:
        """Latest working day strictly before ``day``."""
        span = self.search_span
        return F.array_max(self._working_candidates(F.date_sub(day, span), F.date_sub(day, 1)))


def shift_working_days(df, calendar: WorkingCalendar, date_col: str):
    """For each distinct non-null date, the working day before and after it."""
    days = df.select(F.col(date_col)).where(F.col(date_col).isNotNull()).distinct()
    return days.select(
        F.col(date_col),
        calendar.previous_working_col(F.col(date_col)).alias("prev_working_day"),
        calendar.next_working_col(F.col(date_col)).alias("next_working_day"),
    )
