"""Paged JSON market-data API as a Spark data source, and flattening of landed pages.

The API answers ``{"data": [record, ...], "totalPages": n}`` per page. The
``paged_json`` data source reads page 1 on the driver for the page count and
lets executors fetch the pages, a range per input partition, with retries;
a page that is not JSON, has no records or is missing fails the read with its
page number. Filters and sort travel in the request, so the server does the
filtering (``field:gte:a~field:lte:b``, lists joined by commas). Conditions of a later
``where`` on the fields named in ``filterFields`` join them, so fewer pages are fetched.

Pages already landed as text (one envelope per page) are flattened with
``from_json`` and ``inline`` instead, entirely inside Spark.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class PageError(ValueError):
    """A page that is missing, unreadable, or carries no records."""


# ---- request building ------------------------------------------------------------------------


def query_terms(filters: Mapping[str, object]) -> str:
    """The ``q`` parameter: terms joined by ``~``; a list is comma-joined, a pair is an inclusive range."""
    terms = []
    for field, value in filters.items():
        if isinstance(value, tuple):
            if len(value) != 2 or value[0] is None or value[1] is None:
                raise ValueError(f"range on {field!r} needs both bounds")
            terms.append(f"{field}:gte:{value[0]}~{field}:lte:{value[1]}")
        elif isinstance(value, (list, set)):
            terms.append(f"{field}:{','.join(str(v) for v in value)}")
        else:
            terms.append(f"{field}:{value}")
    return "~".join(terms)


def api_url(base: str, endpoint: str, *, sort: str | None = None, size: int = 9999, filters=None) -> str:
    """URL template of an API endpoint with ``{page}`` left open for the page number."""
    params = []
    if sort:
        params.append(("sort", sort))
    params.append(("size", str(size)))
    if filters:
        params.append(("q", query_terms(filters)))
    qs = urllib.parse.urlencode(params, safe=":~,")
    return f"{base.rstrip('/')}/{endpoint.lstrip('/')}?{qs}&page={{page}}"


def pushed_term(condition: Filter, fields: Sequence[str]) -> str | None:
    """A request term that every record meeting ``condition`` meets too; None if there is none for it."""
    name = ".".join(getattr(condition, "attribute", ()))
    value = getattr(condition, "value", None)
    values = [v for v in value if v is not None] if isinstance(condition, In) else [value]
    if name not in fields or not values or any(v is None or set(str(v)) & set(":~,") for v in values):
        return None
    if isinstance(condition, (EqualTo, In)):
        return query_terms({name: values})
    if isinstance(condition, (GreaterThan, GreaterThanOrEqual)):
        return f"{name}:gte:{value}"
    if isinstance(condition, (LessThan, LessThanOrEqual)):
        return f"{name}:lte:{value}"
    return None


def add_terms(url_template: str, terms: Sequence[str]) -> str:
    """The URL template with more terms in its ``q`` parameter."""
    if not terms:
        return url_template
    more = urllib.parse.quote("~".join(terms), safe=":~,")
    base, _, query = url_template.partition("?")
    *params, page = query.split("&")
    own = [p for p in params if p.startswith("q=")]
    rest = [p for p in params if not p.startswith("q=")]
    return f"{base}?{'&'.join([*rest, '~'.join([*own, more] if own else [f'q={more}']), page])}"


# ---- fetching one page ---------------------------------------------------------------------------


def fetch_page(
    url_template: str,
    page: int,
    timeout: float = 10.0,
    retries: int = 3,
    backoff: float = 0.5,
    headers: Mapping[str, str] | None = None,
    none_found: bool = False,
) -> dict:
    """Fetch and parse one page; retries transient failures, then fails naming the page.

    ``none_found`` accepts an answer without records if its ``totalPages`` is 0.
    """
    url = urllib.request.Request(url_template.format(page=page), headers=dict(headers or {}))
    last = None
    for attempt in range(retries):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                body = resp.read().decode("utf-8")
            doc = json.loads(body)
            data = doc.get("data") if isinstance(doc, dict) else None
            if none_found and data == [] and doc.get("totalPages") == 0:
                return doc
            if not isinstance(data, list) or not data:
                raise PageError(f"page {page}: 'data' is empty or not an array")
            return doc
        except PageError:
            raise
        except Exception as exc:  # network errors, bad JSON: retried, then reported with the page
            last = exc
            time.sleep(backoff * (attempt + 1))
    raise PageError(f"page {page}: {type(last).__name__}: {last}")


def flatten_record(record: Mapping, prefix: str = "") -> dict:
    """Nested objects become dotted keys."""
    out = {}
    for k, v in record.items():
        key = f"{prefix}{k}"
        if isinstance(v, Mapping):
            out.update(flatten_record(v, f"{key}."))
        else:
            out[key] = v
    return out


def _convert(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, (LongType, IntegerType)):
        return int(value)
    if isinstance(dtype, DoubleType):
        return float(value)
    if isinstance(dtype, BooleanType):
        return bool(value)
    if isinstance(dtype, StringType):
        return value if isinstance(value, str) else json.dumps(value) if isinstance(value, (list, dict)) else str(value)
    return value


# ---- data source --------------------------------------------------------------------------------


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class PagedJsonReader(DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema = schema
        self.url = options["url"]
        self.timeout = float(options.get("timeout", "10"))
        self.retries = int(options.get("retries", "3"))
        self.pages_per_partition = int(options.get("pagesPerPartition", "1"))
        self.total = int(options["pages"]) if "pages" in options else None
        self.headers = json.loads(options.get("headers", "{}"))
        self.filtered = False

    def fetch(self, page: int) -> dict:
        return fetch_page(self.url, page, self.timeout, self.retries, headers=self.headers, none_found=self.filtered)

    def partitions(self) -> Sequence[InputPartition]:
        total = self.total
        if total is None:
            first = self.fetch(1)
            if first.get("totalPages") is None:
                raise PageError("page 1: without totalPages")
            total = int(first["totalPages"])
        step = max(1, self.pages_per_partition)
        ranges = [PageRange(p, min(p + step - 1, total)) for p in range(1, total + 1, step)]
        return ranges or [PageRange(1, 0)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        fields = self.schema.fields
        for page in range(partition.first, partition.last + 1):
            doc = self.fetch(page)
            for record in doc["data"]:
                flat = flatten_record(record) if isinstance(record, Mapping) else {}
                yield tuple(_convert(flat.get(f.name), f.dataType) for f in fields)


class FilteringReader(PagedJsonReader):
    """Sends conditions on the API's filter fields with the request."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        super().__init__(schema, options)
        self.fields = options["filterFields"].split(",")

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        terms = [t for t in (pushed_term(f, self.fields) for f in filters) if t]
        self.url, self.filtered = add_terms(self.url, terms), bool(terms)
        if terms:
            self.total = None
        return filters  # Spark checks every record again, as an API may compare texts in its own way.


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json").schema(s).option("url", template).load()``.

    Options: ``headers``, a JSON object sent with every request; ``filterFields``, the fields that the API
    can filter on, joined by commas, which needs ``spark.sql.python.filterPushdown.enabled``; ``pages``,
    the number of pages if known; ``pagesPerPartition``, ``timeout`` and ``retries``.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        raise ValueError("paged_json needs an explicit schema")

    def reader(self, schema: StructType) -> DataSourceReader:
        return (FilteringReader if "filterFields" in self.options else PagedJsonReader)(schema, self.options)


def register(spark) -> None:
    spark.dataSource.register(PagedJsonDataSource)


def read_paged_api(spark, url_template: str, schema: StructType, **options) -> DataFrame:
    register(spark)
    reader = spark.read.format("paged_json").schema(schema).option("url", url_template)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


# ---- flattening landed pages ----------------------------------------------------------------------


def flatten_json_pages(pages: DataFrame, record_schema: StructType, page_col: str = "page", body_col: str = "body") -> DataFrame:
    """One typed row per record of every page; a field missing from a record is NULL.

    ``pages`` holds one envelope per row. The page count comes from page 1's
    ``totalPages``. A page that is not an envelope, whose ``data`` is empty or
    not an array, or that is missing from ``1..totalPages`` is an error naming
    the page. Validation is one small aggregate over the pages table.
    """
    envelope = StructType(
        [StructField("data", ArrayType(record_schema)), StructField("totalPages", LongType())]
    )
    parsed = pages.select(F.col(page_col).cast("int").alias("page"), F.from_json(F.col(body_col), envelope).alias("e"))
    bad = F.col("e").isNull() | F.col("e.data").isNull() | (F.size(F.col("e.data")) <= 0)
    check = parsed.agg(
        F.max(F.when(F.col("page") == 1, F.col("e.totalPages"))).alias("total"),
        F.count("*").alias("present"),
        F.countDistinct("page").alias("distinct_pages"),
        F.min(F.when(bad, F.col("page"))).alias("bad"),
        F.min("page").alias("min_page"),
        F.max("page").alias("max_page"),
    ).first()
    if check["bad"] is not None:
        raise PageError(f"page {check['bad']}: 'data' is empty or not an array")
    total = check["total"]
    if total is None:
        raise PageError("page 1: missing or without totalPages")
    if check["distinct_pages"] != total or check["min_page"] != 1 or check["max_page"] != total:
        wanted = pages.sparkSession.range(1, total + 1).select(F.col("id").cast("int").alias("page"))
        missing = wanted.join(parsed.select("page"), "page", "left_anti").agg(F.min("page")).first()[0]
        if missing is None:
            raise PageError(f"page {check['max_page']}: beyond totalPages ({total})")
        raise PageError(f"page {missing}: missing (totalPages is {total})")
    return parsed.select(F.inline(F.col("e.data")))


def extract_to_landing(
    spark,
    url_template: str,
    schema: StructType,
    landing_root: str,
    feed: str,
    fk_date: str,
    **options,
) -> DataFrame:
    """Fetch every page of an API endpoint and land the records as that load date's CSV batch.

    Returns the landed batch read back as text.
    """
    from marketlake.sources.landing import land_raw_csv, read_raw_csv

    rows = read_paged_api(spark, url_template, schema, **options).withColumn("fk_date", F.lit(fk_date))
    folder = land_raw_csv(rows, landing_root, feed, fk_date)
    return read_raw_csv(spark, [folder], [f.name for f in schema.fields] + ["fk_date"])
