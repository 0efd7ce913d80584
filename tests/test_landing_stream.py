"""Months of made-up workbooks that land in different orders."""

import datetime as dt

import pytest

from martlane.streaming.landing_stream import FILES, MonthLoads
from tests.test_xlsx import HEAD, workbook

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
JAN, FEB = "landing/sales/2024/01/", "landing/sales/2024/02/"
MANIFEST = [JAN + "a.xlsx", JAN + "b.xlsx", JAN + "b.xlsx", JAN + "broken.xlsx", FEB + "a.xlsx", FEB + "A.xlsx", "landing/other.csv"]


BOOK = workbook({1: dict(zip("ABCDEF", HEAD, strict=True)), 2: dict(zip("ABCDEF", [1, "B", 2, "L", 45000, 5], strict=True))})


def landed(path, day, content=BOOK):
    return path, T0 + dt.timedelta(days=day), content


ARRIVALS = [
    landed(JAN + "a.xlsx", 0),
    landed(FEB + "a.xlsx", 1),
    landed(JAN + "unlisted.xlsx", 2),
    landed(JAN + "broken.xlsx", 3, b""),
    landed(JAN + "b.xlsx", 4),
    landed(JAN + "late.xlsx", 9),
]


@pytest.mark.parametrize("parts", [[ARRIVALS], [ARRIVALS[:2], ARRIVALS[2:5], ARRIVALS[5:]], [ARRIVALS[3:], ARRIVALS[:3]]])
def test_months_are_loaded_whole_and_once(spark, scratch, parts):
    manifest = spark.createDataFrame([(p,) for p in MANIFEST], "path string")
    for i, part in enumerate(parts):
        spark.createDataFrame(part, FILES).write.parquet(f"{scratch}/files/f{i}")
        loads = MonthLoads(spark, f"{scratch}/loads", manifest)  # a restart for every part
        loads.start(spark.readStream.schema(FILES).parquet(f"{scratch}/files/*"), f"{scratch}/checkpoint").awaitTermination()
    rows = loads.sales().selectExpr("source_file", "qty", "unix_seconds(released_at) as released").collect()
    done = int((T0 + dt.timedelta(days=4)).timestamp())
    assert sorted(map(tuple, rows)) == [(JAN + "a.xlsx", 5, done), (JAN + "b.xlsx", 5, done)]
    assert [r.file for r in loads.failures().collect()] == [JAN + "broken.xlsx"]
    assert [tuple(r) for r in loads.waiting().collect()] == [("2024-02", [FEB + "A.xlsx"])]


def test_a_repeated_batch_replaces_its_own_rows(spark, scratch):
    loads = MonthLoads(spark, scratch, spark.createDataFrame([(JAN + "a.xlsx",)], "path string"))
    files = spark.createDataFrame(ARRIVALS[:1], FILES)
    for _ in range(2):
        loads.take(files, 0)
    loads.take(files, 1)
    assert loads.sales().count() == 1
