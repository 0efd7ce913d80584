import pytest
from pyspark.sql import SparkSession

from martlane.functions.text import contains_folded, contains_phrase, escape_like, fold_text
from martlane.sources.tables import TableStore


def test_phrase_filter_is_exact(spark):
    titles = [
        ("a Café b", "x"),
        ("line\nCafé\nline", "x"),
        ("a café", "x"),
        ("Cafe", "x"),
        ("Café", "x"),
        (None, "x"),
        ("nothing", "Café in the description only"),
    ]
    df = spark.createDataFrame(titles, "name string, description string")
    kept = [r["name"] for r in df.filter(contains_phrase("name", "Café")).collect()]
    assert sorted(kept) == sorted(["a Café b", "line\nCafé\nline"])


def test_wildcards_in_phrase_are_literal(spark):
    df = spark.createDataFrame([("100 x",), ("100% real",), ("a_b",), ("axb",), ("c\\d",)], "name string")
    assert [r[0] for r in df.filter(contains_phrase("name", "100%")).collect()] == ["100% real"]
    assert [r[0] for r in df.filter(contains_phrase("name", "a_b")).collect()] == ["a_b"]
    assert [r[0] for r in df.filter(contains_phrase("name", "c\\d")).collect()] == ["c\\d"]
    assert escape_like("1%_\\") == "1\\%\\_\\\\"


def test_fold(spark):
    assert fold_text("Vila Ébano") == fold_text("vila ébano") == "vila ebano"
    df = spark.createDataFrame([("VILA EBANO",), (None,), ("other",)], "t string")
    assert [r[0] for r in df.select(contains_folded("t", "Vila Ébano")).collect()] == [True, False, False]


def test_ensure_append_and_new_session(spark, scratch):
    store = TableStore(spark, scratch)
    schema = spark.createDataFrame([], "id bigint, qty bigint, sale_month bigint, sale_year bigint").schema
    assert store.ensure("db1", "m", schema).count() == 0
    store.append(spark.createDataFrame([(1, 2, 3, 4)], schema), "db1", "m")
    again = store.ensure("db1", "m", schema)
    assert [tuple(r) for r in again.collect()] == [(1, 2, 3, 4)]
    assert again.columns == ["id", "qty", "sale_month", "sale_year"]
    fresh = TableStore(spark.newSession(), scratch).open("db1", "m")
    assert [tuple(r) for r in fresh.collect()] == [(1, 2, 3, 4)]


def test_append_binds_by_name(spark, scratch):
    store = TableStore(spark, scratch)
    store.append(spark.createDataFrame([(1, "a")], "k bigint, v string"), "db2", "t")
    store.append(spark.createDataFrame([("b", 2)], "v string, k bigint"), "db2", "t")
    assert sorted(map(tuple, store.open("db2", "t").collect())) == [(1, "a"), (2, "b")]


def test_failed_overwrite_keeps_previous_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.createDataFrame([(1,), (2,)], "k bigint"), "db3", "t")
    boom = spark.createDataFrame([(1,)], "k bigint").selectExpr("raise_error('made-up failure for the test') AS k")
    with pytest.raises(Exception):
        store.overwrite(boom, "db3", "t")
    assert sorted(r[0] for r in store.open("db3", "t").collect()) == [1, 2]
    reopened = TableStore(SparkSession.getActiveSession().newSession(), scratch).open("db3", "t")
    assert sorted(r[0] for r in reopened.collect()) == [1, 2]


def test_overwrite_may_read_its_own_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.createDataFrame([(1,), (2,), (3,)], "k bigint"), "db4", "t")
    current = store.open("db4", "t")
    store.overwrite(current.filter("k > 1"), "db4", "t")
    assert sorted(r[0] for r in store.open("db4", "t").collect()) == [2, 3]


def test_utc_rules_do_not_depend_on_session_time_zone(spark):
    import datetime as dt

    from martlane import schemas
    from martlane.functions.keys import utc_year
    from martlane.operators.quality import late_file_loads
    from martlane.streaming.sales_stream import on_time

    utc = dt.timezone.utc
    rows = [
        ("landing/sales/2017/01/Store 000001.xlsx", 1, 1, "B", 1, "L", dt.date(2017, 1, 5), 1,
         dt.datetime(2017, 3, 3, 0, 30, tzinfo=utc)),
        ("landing/sales/2017/02/Store 000001.xlsx", 1, 1, "B", 1, "L", dt.date(2016, 12, 30), 1,
         dt.datetime(2017, 3, 1, 23, 30, tzinfo=utc)),
    ]
    results = []
    for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            df = spark.createDataFrame(rows, schemas.SALES_LOADED)
            late = sorted((r["source_file"], r["days_late"]) for r in late_file_loads(df).collect())
            flags = sorted((r["sheet_row"], r["ok"], r["y"]) for r in df.select(
                "sheet_row", on_time(60).alias("ok"), utc_year("loaded_at").alias("y")).collect())
            results.append((late, flags))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0] == [("landing/sales/2017/01/Store 000001.xlsx", 30)]


def test_versions_are_kept_and_readable(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.createDataFrame([(1, 10), (2, 20)], "id bigint, qty bigint"), "db5", "m")
    store.overwrite(spark.createDataFrame([(1, 11), (3, 30), (None, 5)], "id bigint, qty bigint"), "db5", "m")
    assert store.versions("db5", "m") == [1, 2]
    assert sorted(map(tuple, store.read_version("db5", "m", 1).collect())) == [(1, 10), (2, 20)]


def test_old_versions_are_dropped_once(spark, scratch):
    store = TableStore(spark, scratch)
    rows = lambda k: spark.createDataFrame([(k,)], "k bigint")
    TableStore(spark, scratch).overwrite(rows(1), "db6", "m")
    for k in (2, 3, 4, 5):
        store.overwrite(rows(k), "db6", "m")
    # Another store wrote version 1, so it is not this one's to delete.
    assert store.drop_old_versions("db6", "m") == [2, 3]
    assert store.drop_old_versions("db6", "m") == []
    assert sorted(map(tuple, store.all_versions("db6", "m").collect())) == [(1, 1), (4, 4), (5, 5)]
    assert [r.k for r in store.open("db6", "m").collect()] == [5]


def test_clean_marts_merge_again_without_repeats(spark, scratch):
    import datetime as dt

    from martlane import schemas
    from martlane.plans.clean_marts import refresh_clean_marts

    loaded, day = dt.datetime(2020, 1, 1), dt.date(2019, 5, 2)
    rows = [
        ("a", 1, 7, "Kop", 1, "L", day, 5, loaded),
        ("a", 1, 7, "Kop", 1, "L", day, 5, loaded),
        ("a", 2, 7, "kop", 1, "L", day, 1, loaded),
        ("a", 3, 7, "kop", 1, None, day, None, loaded),
        ("b", 1, None, "x", None, None, None, 2, loaded),
    ]
    store = TableStore(spark, scratch)
    facts = spark.createDataFrame(rows, schemas.SALES_LOADED)
    first = sorted(map(str, refresh_clean_marts(store, "clean", facts).collect()))
    assert sorted(map(str, refresh_clean_marts(store, "clean", facts).collect())) == first and len(first) == 8
    assert [tuple(r) for r in store.open("clean", "clean_by_line_brand").orderBy("qty").collect()] == [
        (None, None, None, None, None, None, 2),
        (1, "L", 7, "kop", None, None, 6),
    ]
    later = facts.where("source_file = 'b'").selectExpr("* except (qty)", "9L as qty").select(facts.columns)
    refresh_clean_marts(store, "clean", later)
    assert sorted(r.qty for r in store.open("clean", "clean_by_month").collect()) == [6, 9]


def test_diff_by_key(spark):
    from martlane.operators.quality import diff_by_key

    old = spark.createDataFrame([(1, 10), (2, 20), (4, None), (None, 1)], "id bigint, qty bigint")
    new = spark.createDataFrame([(1, 11), (3, 30), (4, None), (4, None)], "id bigint, qty bigint")
    got = sorted(map(tuple, diff_by_key(old, new).collect()))
    assert got == [
        (1, 1, 1, 10, 11, "changed"),
        (2, 1, 0, 20, None, "only_old"),
        (3, 0, 1, None, 30, "only_new"),
        (4, 1, 2, None, None, "same"),
    ]


def test_ship_package_zips_the_library(spark, scratch):
    import zipfile

    from martlane.session import ship_package

    path = ship_package(spark, scratch)
    names = zipfile.ZipFile(path).namelist()
    assert "martlane/__init__.py" in names and "martlane/sources/xlsx.py" in names
