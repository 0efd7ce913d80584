"""Two runs of the sales job over workbooks built in the test (made-up sales)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlane import schemas
from martlane.plans.marts import run_sales
from martlane.sources.tables import TableStore
from tests.test_xlsx import _header, _listing, workbook

BOOKS = {
    "landing/sales/2017/01/Store 000001.xlsx": workbook(
        {1: _header(), 2: {"A": 1, "B": "ALFA", "C": 1, "D": "SOLAR", "E": ("date", 42736), "F": 10},
         3: {"A": 2, "B": "BETA", "C": 1, "D": "SOLAR", "E": ("date", 42740), "F": 5}}
    ),
    "landing/sales/2017/02/Store 000002.xlsx": workbook(
        {1: _header(), 2: {"A": 1, "B": "ALFA", "C": 2, "D": "LOÇÃO", "E": ("date", 42767), "F": 7}}
    ),
}


def _by_month(store):
    rows = store.open("refined", "sales_by_month").collect()
    return sorted((r["id"], r["qty"]) for r in rows)


def test_append_doubles_and_overwrite_repeats(spark, scratch):
    listing = _listing(spark, BOOKS)
    manifest = listing.select("path")
    appended = TableStore(spark, f"{scratch}/a")
    run_sales(appended, listing, manifest)
    assert _by_month(appended) == [(12017, 15), (22017, 7)]
    marts, report = run_sales(appended, listing, manifest)
    assert _by_month(appended) == [(12017, 30), (22017, 14)]
    assert report.failed == {}
    assert marts.filter(F.col("mart") == "by_line_brand").count() == 3

    replaced = TableStore(spark, f"{scratch}/o")
    run_sales(replaced, listing, manifest, load_mode="overwrite")
    run_sales(replaced, listing, manifest, load_mode="overwrite")
    assert _by_month(replaced) == [(12017, 15), (22017, 7)]


def test_incremental_refresh_recomputes_touched_months_only(spark, scratch):
    from martlane import schemas
    from martlane.operators.rollups import rollup
    from martlane.plans.marts import MART_TABLES
    from martlane.plans.sales import refresh_touched_months

    utc = dt.timezone.utc
    cutoff = dt.datetime(2019, 7, 1, tzinfo=utc)

    def fact(i, d, qty, loaded):
        return ("landing/sales/2019/05/Store 000001.xlsx", i, 1, "B", 1, "L", d, qty, loaded)

    rows = [
        fact(1, dt.date(2019, 5, 3), 10, dt.datetime(2019, 6, 1, tzinfo=utc)),
        fact(2, dt.date(2019, 6, 3), 5, dt.datetime(2019, 6, 20, tzinfo=utc)),
        fact(3, None, 4, dt.datetime(2019, 6, 20, tzinfo=utc)),
        fact(4, dt.date(2019, 5, 30), 7, dt.datetime(2019, 7, 2, tzinfo=utc)),  # a late row for May
        fact(5, None, 1, dt.datetime(2019, 7, 3, 12, tzinfo=utc)),
    ]
    facts = spark.createDataFrame(rows, schemas.SALES_LOADED)
    store = TableStore(spark, scratch)
    table, schema = MART_TABLES["by_month"]
    store.overwrite(rollup(facts.filter(F.col("loaded_at") < F.lit(cutoff)), "by_month"), "refined", table, schema)
    out = sorted(map(tuple, refresh_touched_months(store, "refined", facts, cutoff).collect()), key=str)
    # May is recomputed over all rows, June is untouched, the NULL group gains
    # a second row with the all-rows total.
    assert out == sorted([(52019, 17, 5, 2019), (62019, 5, 6, 2019), (None, 4, None, None), (None, 5, None, None)], key=str)
    mark = store.open("refined", "sales_by_month_watermark").collect()[0][0]
    assert mark == dt.datetime(2019, 7, 3, 12)
