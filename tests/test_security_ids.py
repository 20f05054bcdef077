"""New security ids: numbered in code order above the current maximum, without gaps, existing rows unchanged."""

from datetime import date

from marketlake.plans import feeds as FD

MASTER = "sec_id bigint, sec_code string, company_id bigint, sec_type string, exchange_code string, last_trading_date date"
FEED = "code string, companyId bigint, type string, floor string"


def test_new_codes_are_numbered_in_code_order(spark):
    master = spark.createDataFrame(
        [(7, "AAA", 1, "STOCK", "HOSTC", None), (42, "ZZZ", 2, "STOCK", "HNX", date(2024, 1, 5)), (3, "aaa", 3, "ETF", "UPCOM", None)],
        MASTER,
    )
    feed_rows = [
        ("AAA", 1, "STOCK", "HOSE"),  # already in the master
        ("AAA ", 9, "STOCK", "HOSE"),  # differs by a trailing space, so it is new
        ("MMM", 5, "STOCK", "HNX"),
        ("MMM", 4, "STOCK", "HNX"),  # the batch disagrees: the smallest company id wins
        ("MMM", None, "STOCK", "HNX"),
        ("BBB", None, "IFC", "OTC"),  # OTC is kept as the exchange name
        ("CCC", 6, "ETF", "HOSE"),
        (None, 8, "STOCK", "HOSE"),  # no code: never added
    ] + [(f"N{i:04d}", 100 + i, "STOCK", "UPCOM") for i in range(500)]
    feed = spark.createDataFrame(feed_rows, FEED)
    master_after, added = FD.assign_security_ids(feed, master)

    new_codes = sorted({r[0] for r in feed_rows if r[0] is not None} - {"AAA", "ZZZ", "aaa"})
    want = {}
    for i, code in enumerate(new_codes):
        rows = [r for r in feed_rows if r[0] == code]
        ids = [r[1] for r in rows if r[1] is not None]
        floor = rows[0][3]
        want[code] = (43 + i, min(ids) if ids else None, "HOSTC" if floor == "HOSE" else floor, rows[0][2])
    got = {r["sec_code"]: (r["sec_id"], r["company_id"], r["exchange_code"], r["sec_type"]) for r in added.collect()}
    assert got == want
    assert sorted(map(tuple, master_after.exceptAll(added).collect()), key=str) == sorted(map(tuple, master.collect()), key=str)
    assert master_after.count() == 3 + len(new_codes)
