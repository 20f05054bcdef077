"""Column expressions used across the jobs."""

from marketlake.functions.calendar import WorkingCalendar, shift_working_days
from marketlake.functions.prices import (
    FACTOR,
    PRICE,
    RATIO,
    ceil_to_tick,
    dec,
    floor_to_tick,
    ratio_numerator,
    round_to_tick,
)

__all__ = [
    "FACTOR",
    "PRICE",
    "RATIO",
    "WorkingCalendar",
    "ceil_to_tick",
    "dec",
    "floor_to_tick",
    "ratio_numerator",
    "round_to_tick",
    "shift_working_days",
]
