"""Run parameters of an end-of-day job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from marketlake.config import DEFAULT_BUSINESS_DATE, default_run_ts
from marketlake.functions.calendar import WorkingCalendar


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunDay:
    """Business date D, next working day N, and the audit stamp of the run."""

    day: date
    calendar: WorkingCalendar = field(default_factory=WorkingCalendar)
    run_ts: datetime | None = None

    @classmethod
    def of(cls, day=None, calendar: WorkingCalendar | None = None, run_ts=None) -> "RunDay":
        return cls(as_date(day or DEFAULT_BUSINESS_DATE), calendar or WorkingCalendar(), run_ts)

    @property
    def next_day(self) -> date:
        return self.calendar.next_working_day(self.day)

    @property
    def stamp(self) -> datetime:
        return self.run_ts or default_run_ts(self.next_day)

    @property
    def is_friday_next(self) -> bool:
        return self.next_day.weekday() == 4
