"""Specifications of the five warehouse tables loaded from the market-data feeds.

A spec names the feed, the typed staging schema (feed names lower-cased), the
warehouse name of each staging column, the natural key, the tracked columns and
the extract window. The load code is generic over specs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

S = StringType()
I = IntegerType()
D = DateType()
N2 = DecimalType(20, 2)


@dataclass(frozen=True)
class Column:
    feed: str  # camelCase name in the feed
    warehouse: str  # name in the warehouse table
    dtype: DataType

    @property
    def staging(self) -> str:
        return self.feed.lower()


@dataclass(frozen=True)
class TableSpec:
    table: str
    feed: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...] = ()  # warehouse names
    tracked: tuple[str, ...] = ()  # warehouse names
    window_column: str | None = None  # warehouse name of the windowed date
    window_back: int = 0
    window_ahead: int = 0

    @property
    def kind(self) -> str:
        prefix = self.table.split("_", 1)[0]
        if prefix == "fact":
            return "fact"
        if prefix in ("dim", "factless"):
            return "history"
        raise ValueError(f"table {self.table!r}: unknown prefix {prefix!r} (expected fact_, dim_ or factless_)")

    @property
    def feed_names(self) -> list[str]:
        return [c.feed for c in self.columns]

    @property
    def warehouse_names(self) -> list[str]:
        return [c.warehouse for c in self.columns]

    def warehouse_of(self, feed_name: str) -> str:
        for c in self.columns:
            if c.feed == feed_name:
                return c.warehouse
        raise KeyError(feed_name)

    def with_keys(self, keys: tuple[str, ...], tracked: tuple[str, ...], table: str | None = None) -> "TableSpec":
        return TableSpec(
            table or self.table, self.feed, self.columns, keys, tracked, self.window_column, self.window_back, self.window_ahead
        )


def _cols(*triples) -> tuple[Column, ...]:
    return tuple(Column(f, w, t) for f, w, t in triples)


SYMBOLS = TableSpec(
    table="dim_symbol",
    feed="symbol_feed",
    columns=_cols(
        ("code", "symbol", S),
        ("companyId", "company_id", I),
        ("type", "security_type", S),
        ("floor", "trading_floor", S),
        ("indexCode", "index_code", S),
        ("isin", "isin", S),
        ("status", "status", S),
        ("companyName", "company_name", S),
        ("companyNameEng", "company_name_eng", S),
        ("shortName", "short_name", S),
        ("shortNameEng", "short_name_eng", S),
        ("listedDate", "listed_date", D),
        ("delistedDate", "delisted_date", D),
        ("taxCode", "taxcode", S),
    ),
    keys=("symbol",),
    tracked=(
        "company_id",
        "security_type",
        "trading_floor",
        "index_code",
        "isin",
        "status",
        "company_name",
        "company_name_eng",
        "short_name",
        "short_name_eng",
        "listed_date",
        "delisted_date",
        "taxcode",
    ),
)

STOCK_EVENTS = TableSpec(
    table="factless_stock_events",
    feed="event_feed",
    columns=_cols(
        ("id", "event_id", S),
        ("code", "symbol", S),
        ("group", "event_group", S),
        ("type", "event_type", S),
        ("newsId", "news_id", I),
        ("status", "status", S),
        ("prevDate", "previous_date", D),
        ("typeDesc", "event_type_description", S),
        ("note", "note", S),
        ("price", "price", N2),
        ("dividend", "dividend", N2),
        ("ratio", "ratio", N2),
        ("divPeriod", "dividend_period", I),
        ("divYear", "dividend_year", I),
        ("numberOfShares", "stock_quantity", N2),
        ("disclosureDate", "disclosure_date", D),
        ("effectiveDate", "effective_date", D),
        ("expiredDate", "expired_date", D),
        ("actualDate", "actual_date", D),
        ("tradingStartDate", "trading_start_date", D),
        ("tradingEndDate", "trading_end_date", D),
        ("registerStartDate", "register_start_date", D),
        ("registerEndDate", "register_end_date", D),
        ("locale", "locale", S),
    ),
    keys=("event_id", "symbol"),
    tracked=(
        "event_group",
        "event_type",
        "news_id",
        "status",
        "previous_date",
        "event_type_description",
        "note",
        "price",
        "dividend",
        "ratio",
        "dividend_period",
        "dividend_year",
        "stock_quantity",
        "disclosure_date",
        "effective_date",
        "expired_date",
        "actual_date",
        "trading_start_date",
        "trading_end_date",
        "register_start_date",
        "register_end_date",
        "locale",
    ),
    window_column="effective_date",
    window_back=365,
    window_ahead=365,
)

FINANCIAL_MODELS = TableSpec(
    table="dim_financial_models",
    feed="model_feed",
    columns=_cols(
        ("modelType", "model_type", I),
        ("modelTypeName", "model_type_name", S),
        ("formType", "form_type", S),
        ("modelVnDesc", "model_vn_desc", S),
        ("modelEnDesc", "model_en_desc", S),
        ("companyForm", "company_form", S),
        ("note", "note", S),
        ("codeList", "code_list", S),
        ("itemCode", "item_code", I),
        ("ratioCode", "ratio_code", S),
        ("itemVnName", "item_vn_name", S),
        ("itemEnName", "item_en_name", S),
        ("displayOrder", "display_order", I),
        ("displayLevel", "display_level", I),
    ),
    keys=("model_type", "item_code"),
    tracked=(
        "model_type_name",
        "form_type",
        "model_vn_desc",
        "model_en_desc",
        "company_form",
        "note",
        "code_list",
        "ratio_code",
        "item_vn_name",
        "item_en_name",
        "display_order",
        "display_level",
    ),
)

FINANCIAL_STATEMENTS = TableSpec(
    table="factless_financial_statements",
    feed="statement_feed",
    columns=_cols(
        ("code", "symbol", S),
        ("itemCode", "item_code", I),
        ("reportType", "report_type", S),
        ("modelType", "model_type", I),
        ("numericValue", "numeric_value", N2),
        ("fiscalDate", "fiscal_date", D),
        ("createdDate", "created_date", D),
        ("modifiedDate", "modified_date", D),
    ),
    keys=("symbol", "item_code", "report_type", "model_type", "numeric_value", "fiscal_date"),
    tracked=("created_date", "modified_date"),
    window_column="fiscal_date",
    window_back=180,
    window_ahead=0,
)

# A restatement closes the old figure: the value is tracked instead of keyed.
FINANCIAL_STATEMENTS_BY_LINE = FINANCIAL_STATEMENTS.with_keys(
    ("symbol", "item_code", "report_type", "model_type", "fiscal_date"),
    ("numeric_value", "created_date", "modified_date"),
)

# The 13 prices and the two changes are in thousands in the feed and in dong in the fact.
_PRICE_FEED = (
    ("code", "symbol", S, False),
    ("date", "txdate", D, False),
    ("time", "updated_time", S, False),
    ("floor", "trading_floor", S, False),
    ("type", "security_type", S, False),
    ("basicPrice", "basic_price", N2, True),
    ("ceilingPrice", "ceiling_price", N2, True),
    ("floorPrice", "floor_price", N2, True),
    ("open", "open_price", N2, True),
    ("high", "high_price", N2, True),
    ("low", "low_price", N2, True),
    ("close", "close_price", N2, True),
    ("average", "average_price", N2, True),
    ("adOpen", "open_price_adjusted", N2, True),
    ("adHigh", "high_price_adjusted", N2, True),
    ("adLow", "low_price_adjusted", N2, True),
    ("adClose", "close_price_adjusted", N2, True),
    ("adAverage", "average_price_adjusted", N2, True),
    ("nmVolume", "normal_match_volume", N2, False),
    ("nmValue", "normal_match_value", N2, False),
    ("ptVolume", "put_through_volume", N2, False),
    ("ptValue", "put_through_value", N2, False),
    ("change", "change", N2, True),
    ("adChange", "ad_change", N2, True),
    ("pctChange", "pct_change", N2, False),
)

STOCK_PRICES = TableSpec(
    table="fact_stock_price",
    feed="price_feed",
    columns=_cols(*[(f, w, t) for f, w, t, _ in _PRICE_FEED]),
)
SCALED_TO_DONG = tuple(w for _, w, _, scaled in _PRICE_FEED if scaled)

WAREHOUSE_SPECS = (SYMBOLS, STOCK_EVENTS, FINANCIAL_MODELS, FINANCIAL_STATEMENTS, STOCK_PRICES)
