"""Requests of the paged API. Its answers are files named after the whole request, made up for the tests."""

import json
import urllib.request

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlake.sources import paged_json as PJ

SCHEMA = StructType([StructField("code", StringType()), StructField("floor", StringType()), StructField("close", DoubleType())])
ROWS = [("A", "HNX", 1.0), ("B", "HOSE", 2.0), ("C", "HNX", 3.0), ("D", None, 4.0)]


def _answer(folder, query, rows, size=2):
    pages = [rows[i : i + size] for i in range(0, len(rows), size)] or [[]]
    for number, page in enumerate(pages, 1):
        body = {"data": [dict(zip(SCHEMA.names, r, strict=True)) for r in page], "totalPages": len(pages) if rows else 0}
        (folder / f"{query}&page={number}").write_text(json.dumps(body))


@pytest.fixture
def pushdown(spark):
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    yield
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_conditions_travel_in_the_request(spark, tmp_path, pushdown):
    _answer(tmp_path, "prices?size=2&q=floor:HNX", [ROWS[0], ROWS[2]])
    _answer(tmp_path, "prices?size=2&q=code:gte:B~code:lte:C", ROWS[1:3])
    _answer(tmp_path, "prices?size=2&q=floor:OTC", [])
    # Only the filtered answers exist, so a request without its terms fails.
    prices = PJ.read_paged_api(spark, f"file://{tmp_path}/prices?size=2&page={{page}}", SCHEMA, filterFields="floor,code", retries=1)
    assert [tuple(r) for r in prices.where("floor = 'HNX' AND close > 1").collect()] == [ROWS[2]]
    assert [tuple(r) for r in prices.where("code > 'B' AND code <= 'C'").collect()] == [ROWS[2]]
    assert prices.where("floor = 'OTC'").count() == 0
    with pytest.raises(Exception, match="page 1"):
        prices.where(F.col("close") > 1).count()


def test_more_terms_join_those_of_the_url():
    url = PJ.api_url("http://api", "prices", size=5, filters={"floor": ["HNX"]})
    assert PJ.add_terms(url, ["code:A B"]) == "http://api/prices?size=5&q=floor:HNX~code:A%20B&page={page}"
    assert PJ.add_terms(url, []) == url


def test_values_that_the_request_cannot_carry_stay_with_spark():
    assert PJ.pushed_term(PJ.EqualTo(("code",), "A~B"), ["code"]) is None
    assert PJ.pushed_term(PJ.EqualTo(("close",), 1), ["code"]) is None
    assert PJ.pushed_term(PJ.In(("code",), ("A", None, "B")), ["code"]) == "code:A,B"


def test_headers_are_sent_with_every_request(tmp_path, monkeypatch):
    _answer(tmp_path, "prices?size=2", ROWS)
    sent, urlopen = [], urllib.request.urlopen

    def recorded(request, **options):
        sent.append(dict(request.header_items()))
        return urlopen(request, **options)

    monkeypatch.setattr(urllib.request, "urlopen", recorded)
    reader = PJ.PagedJsonReader(SCHEMA, {"url": f"file://{tmp_path}/prices?size=2&page={{page}}", "headers": '{"User-agent": "test"}'})
    assert [r for part in reader.partitions() for r in reader.read(part)] == ROWS
    assert sent == [{"User-agent": "test"}] * 3
