"""Market configuration shared by the jobs.

All values here are parameters of the jobs; callers may pass their own.
"""

from __future__ import annotations

from datetime import date, datetime

# Business date used by the bundled end-of-day jobs when none is given.
DEFAULT_BUSINESS_DATE = date(2024, 12, 19)

# Exchange holidays (weekdays without trading) in the sample market calendar:
# the 2024 National Day break.
DEFAULT_HOLIDAYS: tuple[date, ...] = (date(2024, 9, 2), date(2024, 9, 3))

# Listing-status codes.
LISTED_TYPES = ("IPO3.6", "IPO4.5", "IPO5.5")
RESTRICTED_TYPE = "IPO6.1"
SUSPENDED_TYPE = "IPO6.3"

# Security types and exchanges priced by the stock sheet.
EQUITY_TYPES = ("STOCK", "IFC", "ETF")
DELISTABLE_TYPES = ("STOCK", "IFC", "ETF", "BOND")
EXCHANGES = ("HOSTC", "HNX", "UPCOM")

# Corporate-action types that change the reference price, and statuses that void an action.
PRICED_ACTION_TYPES = ("DIVIDEND", "STOCKDIV", "KINDDIV", "ISSUE")
VOID_ACTION_STATUSES = ("CANCEL", "DELAY")

# Market index codes carried to the next-day sheet.
INDEX_CODES = ("VNINDEX", "VN30", "VNXALL", "VNDIAMOND", "VN100")

# Exchange to trading-system market id, and security type to fund class.
MARKET_OF_EXCHANGE = {"HOSTC": "STO", "HNX": "STX", "UPCOM": "UPX"}
CLASS_OF_TYPE = {"ETF": "EF", "IFC": "MF"}

# Trailing liquidity look-back in working days, and the dormant-volume threshold.
LIQUIDITY_LOOKBACK_DAYS = 25
DORMANT_VOLUME = 100

# Audit identity written by the back-adjustment job.
ADJUST_USER = "adjust_history"


def default_run_ts(next_day: date) -> datetime:
    """Audit stamp of an end-of-day run: 18:00 on the next working day."""
    return datetime(next_day.year, next_day.month, next_day.day, 18, 0, 0)
