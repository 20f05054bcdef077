"""Extraction of the five feeds from the paged market-data API."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.plans import specs as SP
from marketlake.sources import paged_json as PJ

HEADERS = {"User-Agent": "marketlake", "Content-Type": "application/json"}
FLOORS = ["HOSE", "HNX", "UPCOM", "OTC"]
PRICES_SINCE = date(2024, 8, 1)
EXTRACTED = "feed string, fk_date string, pages long, landed_rows long, landed_values long"


@dataclass(frozen=True)
class FeedRequest:
    """How one feed is asked for: page size, sort field, and the filters for a load date."""

    spec: SP.TableSpec
    size: int
    sort: str
    filters: Callable[[date], Mapping[str, object]]

    def url(self, base: str, day: date) -> str:
        return PJ.api_url(base, self.spec.feed, sort=self.sort, size=self.size, filters=self.filters(day))


def window(spec: SP.TableSpec, field: str) -> Callable[[date], Mapping[str, object]]:
    """The spec's extract window around the load date, as a filter on ``field``."""
    return lambda day: {field: (day - timedelta(spec.window_back), day + timedelta(spec.window_ahead))}


REQUESTS = (
    FeedRequest(SP.SYMBOLS, 9999, "code", lambda day: {"floor": FLOORS}),
    FeedRequest(SP.STOCK_PRICES, 49999, "date", lambda day: {"floor": FLOORS, "date": (PRICES_SINCE, day)}),
    FeedRequest(SP.STOCK_EVENTS, 9999, "effectiveDate", window(SP.STOCK_EVENTS, "effectiveDate")),
    FeedRequest(SP.FINANCIAL_STATEMENTS, 99999, "fiscalDate", window(SP.FINANCIAL_STATEMENTS, "fiscalDate")),
    FeedRequest(SP.FINANCIAL_MODELS, 9999, "itemCode", lambda day: {}),
)


def extract_feeds(
    spark: SparkSession, base: str, schemas: Mapping[str, StructType], landing: str, day: date, headers: Mapping[str, str] = HEADERS
) -> DataFrame:
    """Fetch all feeds of a load date from the API at ``base`` and land each as that date's CSV batch.

    ``schemas`` gives each feed's record fields. Returns one row per feed with the pages fetched, and the
    records and values landed; an empty text is a value.
    """
    report, fk_date = [], f"{day:%Y%m%d}"
    for request in REQUESTS:
        feed, url = request.spec.feed, request.url(base, day)
        pages = PJ.fetch_page(url, 1, headers=headers).get("totalPages")
        if pages is None:
            raise PJ.PageError(f"{feed}, page 1: without totalPages")
        landed = PJ.extract_to_landing(spark, url, schemas[feed], landing, feed, fk_date, pages=pages, headers=json.dumps(dict(headers)))
        values = sum((F.count(F.col(f"`{c}`")) for c in schemas[feed].names), F.lit(0))
        report.append((feed, fk_date, pages, *landed.agg(F.count("*"), values).first()))
    return spark.createDataFrame(report, EXTRACTED)
