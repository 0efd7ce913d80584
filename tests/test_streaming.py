"""Streams over made-up arrivals: a stop after the first files, then a restart."""

import datetime as dt
import json
import os

import pytest

from martlane import schemas
from martlane.operators.rollups import rollup
from martlane.sources.tables import TableStore
from martlane.streaming import mentions_stream, sales_stream

D = dt.date
TS = dt.datetime


def _fact(i, brand, d, qty, loaded):
    return ("landing/sales/2017/01/Store 000001.xlsx", i, brand, "B", 1, "L", d, qty, loaded)


FIRST = [
    _fact(1, 1, D(2017, 1, 5), 10, TS(2017, 2, 1)),
    _fact(2, 1, D(2017, 1, 5), 10, TS(2017, 2, 1)),
    _fact(3, 2, None, 4, TS(2017, 2, 1)),
]
SECOND = [
    _fact(4, 1, D(2017, 1, 20), 5, TS(2017, 6, 1)),  # late: beyond 60 days after January
    _fact(5, 2, D(2017, 2, 1), None, TS(2017, 3, 1)),
    _fact(6, 2, D(2017, 2, 1), 7, TS(2017, 3, 2)),
]


def _stream(spark, folder):
    return spark.readStream.schema(schemas.SALES_LOADED).option("maxFilesPerTrigger", 1).parquet(folder)


def test_month_totals_survive_a_restart(spark, scratch):
    arrivals = f"{scratch}/arrivals"
    spark.createDataFrame(FIRST, schemas.SALES_LOADED).write.parquet(f"{arrivals}/a1")
    store = TableStore(spark, f"{scratch}/tables")
    sales_stream.start_month_totals(_stream(spark, f"{arrivals}/*"), store, "s", f"{scratch}/cp").awaitTermination()
    spark.createDataFrame(SECOND, schemas.SALES_LOADED).write.parquet(f"{arrivals}/a2")
    sales_stream.start_month_totals(_stream(spark, f"{arrivals}/*"), store, "s", f"{scratch}/cp").awaitTermination()
    # A third run with no new files changes nothing.
    sales_stream.start_month_totals(_stream(spark, f"{arrivals}/*"), store, "s", f"{scratch}/cp").awaitTermination()
    got = sorted(map(tuple, store.open("s", "sales_by_month").collect()), key=str)
    want = sorted(map(tuple, rollup(spark.createDataFrame(FIRST + SECOND, schemas.SALES_LOADED), "by_month").collect()), key=str)
    assert got == want


def test_brand_month_cutoff_routes_late_rows(spark, scratch):
    arrivals = f"{scratch}/arrivals"
    spark.createDataFrame(FIRST + SECOND, schemas.SALES_LOADED).write.parquet(f"{arrivals}/a1")
    store = TableStore(spark, f"{scratch}/tables")
    q1, q2 = sales_stream.start_brand_month_with_cutoff(
        _stream(spark, f"{arrivals}/*"), store, "s", f"{scratch}/cp", f"{scratch}/late"
    )
    q1.awaitTermination()
    q2.awaitTermination()
    got = sorted((r["id"], r["qty"]) for r in store.open("s", "sales_by_brand_month").collect())
    assert got == [(1012017, 20), (2022017, 7)]
    late = sorted(r["sheet_row"] for r in spark.read.parquet(f"{scratch}/late").collect())
    assert late == [3, 4]


def _pages(rows):
    return [
        (pid, 1, 0, f"u{pid}", 200, TS(2020, 1, 1, 0, 0, sec), json.dumps({"items": items, "next": None}))
        for pid, sec, items in rows
    ]


def test_mentions_stream_keeps_latest_matching_copy(spark, scratch):
    # Made-up episode pages; the phrase must match exactly in the title.
    def ep(i, name, **kw):
        return dict({"id": i, "name": name, "description": "d", "duration_ms": 1}, **kw)

    requests = spark.createDataFrame([(1, "episodes", "u", None, "s", 50, TS(2020, 1, 1))],
                                     "request_id bigint, kind string, url string, q string, show_id string, page_limit bigint, requested_at timestamp")
    first = _pages([(1, 1, [ep("a", "Vila Ébano 1"), ep("b", "vila ébano"), ep("c", "Vila Ébano", duration_ms="x")])])
    second = _pages([(2, 2, [ep("a", "Vila Ébano 2"), ep("d", None)]), (3, 0, [ep("a", "Vila Ébano 0")])])
    arrivals = f"{scratch}/arrivals"
    spark.createDataFrame(first, mentions_stream.PAGE_SCHEMA).write.parquet(f"{arrivals}/p1")
    store = TableStore(spark, f"{scratch}/tables")

    def run():
        pages = spark.readStream.schema(mentions_stream.PAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{arrivals}/*")
        for q in mentions_stream.start_mentions(pages, requests, store, "s", f"{scratch}/cp", f"{scratch}/q"):
            q.awaitTermination()

    run()
    spark.createDataFrame(second, mentions_stream.PAGE_SCHEMA).write.parquet(f"{arrivals}/p2")
    run()
    got = sorted((r["id"], r["name"]) for r in store.open("s", "mentions").collect())
    assert got == [("a", "Vila Ébano 2")]
    quarantined = [r["id"] for r in spark.read.parquet(f"{scratch}/q").collect()]
    assert quarantined == ["c"]


def test_few_state_partitions_whatever_the_session_uses(spark, scratch):
    spark.createDataFrame(FIRST + SECOND, schemas.SALES_LOADED).write.parquet(f"{scratch}/arrivals/a1")
    store, conf = TableStore(spark, f"{scratch}/tables"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "20")
    try:
        for q in sales_stream.start_brand_month_with_cutoff(
            _stream(spark, f"{scratch}/arrivals/*"), store, "s", f"{scratch}/cp", f"{scratch}/late"
        ):
            q.awaitTermination()
        assert spark.conf.get(conf) == "20"
    finally:
        spark.conf.set(conf, before)
    parts = [name for name in os.listdir(f"{scratch}/cp/totals/state/0") if name.isdigit()]
    assert len(parts) == sales_stream.STATE_PARTITIONS


@pytest.fixture()
def stored_plans(monkeypatch):
    """The plans of all rows that are written as a new version of a table."""
    plans, overwrite = [], TableStore.overwrite

    def recorded(self, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return overwrite(self, df, *args)

    monkeypatch.setattr(TableStore, "overwrite", recorded)
    return plans


def test_month_totals_are_merged_without_a_join(spark, scratch, stored_plans):
    # A join may send the changed totals to every task, in each micro-batch anew.
    store = TableStore(spark, f"{scratch}/tables")
    for i, rows in enumerate([FIRST, SECOND]):
        spark.createDataFrame(rows, schemas.SALES_LOADED).write.parquet(f"{scratch}/arrivals/a{i}")
        arrived = _stream(spark, f"{scratch}/arrivals/*")
        sales_stream.start_month_totals(arrived, store, "s", f"{scratch}/cp").awaitTermination()
    assert {(r.id, r.qty) for r in store.open("s", "sales_by_month").collect()} == {(12017, 25), (22017, 7), (None, 4)}
    assert len(stored_plans) >= 2 and not any("Join" in plan for plan in stored_plans)


def test_replaced_rows_match_on_missing_keys_and_leave_others(spark, scratch):
    store, schema = TableStore(spark, f"{scratch}/tables"), schemas.SALES_BY_MONTH
    store.overwrite(spark.createDataFrame([(1, 1, 1, 2017), (1, 1, 1, 2017), (None, 2, None, None)], schema), "s", "t")
    changed = spark.createDataFrame([(None, 3, None, None), (2, 4, 2, 2017)], schema)
    got = store.replace_rows(changed, "s", "t", schema, ["sale_year", "sale_month"]).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 1, 2017), (1, 1, 1, 2017), (2, 4, 2, 2017), (None, 3, None, None)]


def test_mentions_are_merged_without_a_join(spark, scratch, stored_plans):
    # Made-up pages: the second one brings a new title of the same episode.
    store = TableStore(spark, f"{scratch}/tables")
    requests = spark.createDataFrame([(1, "episodes")], "request_id bigint, kind string")
    for i in (1, 2):
        page = _pages([(i, i, [{"id": "e", "name": f"Vila Ébano {i}"}])])
        spark.createDataFrame(page, mentions_stream.PAGE_SCHEMA).write.parquet(f"{scratch}/pages/p{i}")
        arrived = spark.readStream.schema(mentions_stream.PAGE_SCHEMA).parquet(f"{scratch}/pages/*")
        for q in mentions_stream.start_mentions(arrived, requests, store, "s", f"{scratch}/cp", f"{scratch}/bad"):
            q.awaitTermination()
    assert [r.name for r in store.open("s", "mentions").collect()] == ["Vila Ébano 2"]
    assert len(stored_plans) >= 2 and not any("Join" in plan for plan in stored_plans)
