"""The crawl watch on made-up chains, cut into batches in several ways."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martlane.streaming import crawl_watch
from martlane.streaming.mentions_stream import PAGE_SCHEMA

REQUESTS = "request_id long, kind string, show_id string, requested_at timestamp"
T0 = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def page(page_id, request, number, url, minute, following=None, items=2, status=200):
    body = json.dumps({"items": [{}] * items, "next": following}) if status == 200 else "busy"
    return (page_id, request, number, url, status, at(minute), body)


ASKED = [
    (1, "episodes", "ends", at(0)),
    (2, "episodes", "loops", at(0)),
    (3, "episodes", "stands still", at(0)),
    (4, "episodes", "never answered", at(5)),
    (5, "search", None, at(0)),
    (6, "episodes", "last moment", at(0)),
    (7, "episodes", None, at(300)),
]
# Made-up responses in the order they were fetched.
PAGES = [
    page(1, 1, 0, "a0", 1, "a1"),
    page(2, 2, 0, "b0", 1, "b1"),
    page(3, 3, 0, "c0", 2, "c1"),
    page(4, 1, 1, "a1", 2, "a2", status=500),
    page(5, 5, 0, "s0", 2),
    page(6, 1, 1, "a1", 3, "", items=1),
    page(7, 2, 1, "b1", 3, "b0"),
    page(8, 1, 0, "a0", 4, "a1"),
    page(9, 6, 0, "d0", 60, "d1"),
    page(10, 3, 1, "c1", 63, None),
    page(11, 6, 1, "d1", 120, None, items=0),
    page(12, None, 0, "clock", 600),
]
EXPECTED = {
    (1, "ends", "end", 2, 3, at(3)),
    (2, "loops", "loop", 2, 4, at(3)),
    (3, "stands still", "timeout", 1, 2, at(62)),
    (4, "never answered", "timeout", 0, 0, at(65)),
    (6, "last moment", "end", 2, 2, at(120)),
    (7, None, "timeout", 0, 0, at(360)),
}


@pytest.mark.parametrize("cuts", [[], [1, 4, 7, 9], [6, 10]])
def test_each_chain_is_reported_once(spark, scratch, cuts):
    spark.createDataFrame(ASKED, REQUESTS).coalesce(1).write.parquet(f"{scratch}/requests/r0")

    def run():
        asked = spark.readStream.schema(REQUESTS).parquet(f"{scratch}/requests/*")
        pages = spark.readStream.schema(PAGE_SCHEMA).parquet(f"{scratch}/pages/*")
        crawl_watch.start_crawl_watch(asked, pages, f"{scratch}/reports", f"{scratch}/checkpoint").awaitTermination()

    for i, (begin, end) in enumerate(zip([0, *cuts], [*cuts, len(PAGES)], strict=True)):
        spark.createDataFrame(PAGES[begin:end], PAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/pages/p{i}")
        run()  # a restart for every part
    reports = crawl_watch.read_reports(spark, f"{scratch}/reports")
    rows = reports.withColumn("closed_at", F.unix_seconds("closed_at")).collect()
    assert sorted(map(tuple, rows)) == sorted((*r[:-1], int(r[-1].timestamp())) for r in EXPECTED)
