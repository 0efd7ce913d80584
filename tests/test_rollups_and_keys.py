import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.keys import entity_month_key, month_key, pair_key
from martlane.operators.rollups import MART_NAMES, base_totals, rollup

D = dt.date

# Golden fact rows: a repeated line, a NULL quantity, a NULL date, labels with accents.
GOLDEN = [
    ("f", 1, 1, "ALFA", 1, "SOLAR", D(2017, 1, 5), 10),
    ("f", 2, 1, "ALFA", 1, "SOLAR", D(2017, 1, 5), 10),
    ("f", 3, 2, "BETA", 1, "SOLAR", D(2017, 11, 30), 3),
    ("f", 4, 2, "BETA", 2, "LOÇÃO", D(2018, 1, 1), None),
    ("f", 5, 1, "ALFA", 2, "LOÇÃO", D(2018, 1, 31), 7),
    ("f", 6, 1, "ALFA", 2, "LOÇÃO", None, 4),
]


def _facts(spark):
    return spark.createDataFrame(GOLDEN, schemas.SALES)


def _id_qty(df):
    return sorted(((r["id"], r["qty"]) for r in df.collect()), key=lambda x: (x[0] is None, x[0] or 0))


def test_keys(spark):
    df = spark.createDataFrame(
        [(D(2017, 1, 1), 2, 13, 3), (D(2017, 11, 1), 1, 11, 11), (None, None, 5, 1)],
        "d date, a bigint, b bigint, c bigint",
    )
    rows = df.select(
        month_key("d").alias("m"), pair_key("a", "b").alias("p"), entity_month_key("c", "d").alias("e")
    ).collect()
    assert [tuple(r) for r in rows] == [(12017, 213, 3012017), (112017, 111, 11112017), (None, None, None)]


def test_month_keys_are_not_chronological(spark):
    df = spark.createDataFrame([(D(2018, 1, 1),), (D(2017, 11, 1),)], "d date")
    jan18, nov17 = [r[0] for r in df.select(month_key("d")).collect()]
    assert jan18 < nov17


def test_golden_rollups(spark):
    facts = _facts(spark)
    assert _id_qty(rollup(facts, "by_month")) == [(12017, 20), (12018, 7), (112017, 3), (None, 4)]
    assert _id_qty(rollup(facts, "by_line_brand")) == [(11, 20), (12, 3), (21, 11), (22, None)]
    assert _id_qty(rollup(facts, "by_brand_month")) == [
        (1012017, 20), (1012018, 7), (2012018, None), (2112017, 3), (None, 4)
    ]
    assert _id_qty(rollup(facts, "by_line_month")) == [(1012017, 20), (1112017, 3), (2012018, 7), (None, 4)]


def test_rollup_columns_follow_mart_tables(spark):
    facts = _facts(spark)
    assert rollup(facts, "by_month").columns == schemas.SALES_BY_MONTH.fieldNames()
    assert rollup(facts, "by_line_brand").columns == schemas.SALES_BY_LINE_BRAND.fieldNames()
    assert rollup(facts, "by_brand_month").columns == schemas.SALES_BY_BRAND_MONTH.fieldNames()
    assert rollup(facts, "by_line_month").columns == schemas.SALES_BY_LINE_MONTH.fieldNames()


def test_labels_compare_exactly(spark):
    rows = [
        ("f", 1, 3, "CORALINA", 1, "SOLAR", D(2017, 1, 1), 1),
        ("f", 2, 3, "coralina", 1, "SOLAR", D(2017, 1, 1), 2),
        ("f", 3, 3, "CORALINA ", 1, "SOLAR", D(2017, 1, 1), 4),
        ("f", 4, 11, "X", 1, "SOLAR", D(2017, 1, 1), 8),
        ("f", 5, 1, "Y", 11, "Z", D(2017, 1, 1), 16),
    ]
    out = rollup(spark.createDataFrame(rows, schemas.SALES), "by_line_brand")
    by_id = {}
    for r in out.collect():
        by_id.setdefault(r["id"], []).append(r["qty"])
    assert sorted(by_id[13]) == [1, 2, 4]
    assert sorted(by_id[111]) == [8, 16]


def test_rollups_from_base_equal_rollups_from_facts(spark):
    facts = _facts(spark)
    base = base_totals(facts)
    for mart in MART_NAMES:
        assert sorted(map(tuple, rollup(base, mart).collect()), key=str) == sorted(
            map(tuple, rollup(facts, mart).collect()), key=str
        )


rows_strategy = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.sampled_from(["A", "a", "B"]),
        st.integers(1, 12),
        st.sampled_from(["L", "l"]),
        st.one_of(st.none(), st.dates(D(2017, 1, 1), D(2019, 12, 31))),
        st.one_of(st.none(), st.integers(-50, 50)),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=10, deadline=None)
@given(rows_strategy)
def test_all_rollups_have_the_same_total(spark, rows):
    data = [("f", i, b, bl, line, ll, d, q) for i, (b, bl, line, ll, d, q) in enumerate(rows)]
    facts = spark.createDataFrame(data, schemas.SALES)
    expected = sum(q for *_, q in rows if q is not None) if any(q is not None for *_, q in rows) else None
    for mart in MART_NAMES:
        total = rollup(facts, mart).agg(F.sum("qty")).collect()[0][0]
        assert total == expected


def test_late_file_boundary_is_exclusive(spark):
    from martlane.operators.quality import late_file_loads

    utc = dt.timezone.utc
    month_end = dt.datetime(2017, 2, 1, tzinfo=utc)
    rows = [
        ("landing/sales/2017/01/Store 000001.xlsx", 1, 1, "B", 1, "L", D(2017, 1, 5), 1,
         month_end + dt.timedelta(days=30)),
        ("landing/sales/2017/01/Store 000002.xlsx", 1, 1, "B", 1, "L", D(2017, 1, 5), 1,
         month_end + dt.timedelta(days=30, microseconds=1)),
    ]
    late = late_file_loads(spark.createDataFrame(rows, schemas.SALES_LOADED)).collect()
    assert [(r["source_file"], r["file_year"], r["file_month"], r["days_late"]) for r in late] == [
        ("landing/sales/2017/01/Store 000002.xlsx", 2017, 1, 30)
    ]


def test_top_brands_break_ties_by_id_and_put_null_totals_last(spark):
    from martlane.operators.analytics import top_brands_per_month

    day = D(2017, 3, 1)
    rows = [("f", i, b, "B", 1, "L", day, q) for i, (b, q) in enumerate(
        [(9, 5), (2, 5), (4, None), (7, 8), (3, 1), (5, 2), (6, 0)])]
    got = [(r["rank"], r["brand_id"], r["qty"]) for r in
           top_brands_per_month(spark.createDataFrame(rows, schemas.SALES), 5).orderBy("rank").collect()]
    assert got == [(1, 7, 8), (2, 2, 5), (3, 9, 5), (4, 5, 2), (5, 3, 1)]
    few = [("f", 1, 4, "B", 1, "L", day, None), ("f", 2, 1, "B", 1, "L", day, 3)]
    got_few = [(r["rank"], r["brand_id"], r["qty"]) for r in
               top_brands_per_month(spark.createDataFrame(few, schemas.SALES), 5).orderBy("rank").collect()]
    assert got_few == [(1, 1, 3), (2, 4, None)]


def test_running_totals_skip_null_months_and_reset_each_year(spark):
    from martlane.operators.analytics import monthly_running_totals

    rows = [("f", i, 1, "B", 1, "L", d, q) for i, (d, q) in enumerate(
        [(D(2017, 1, 9), 5), (D(2017, 2, 3), None), (D(2017, 3, 1), 3), (D(2018, 1, 2), 2), (None, 100)])]
    got = [tuple(r) for r in monthly_running_totals(spark.createDataFrame(rows, schemas.SALES)).orderBy("month_start").collect()]
    assert got == [
        (D(2017, 1, 1), 5, 5, 5),
        (D(2017, 2, 1), None, 5, 5),
        (D(2017, 3, 1), 3, 8, 8),
        (D(2018, 1, 1), 2, 2, 10),
    ]


def test_growth_needs_the_previous_calendar_year(spark):
    from martlane.operators.analytics import brand_year_growth

    rows = [("f", i, b, "B", 1, "L", d, q) for i, (b, d, q) in enumerate(
        [(1, D(2017, 5, 1), 10), (1, D(2018, 5, 1), 15), (1, D(2020, 5, 1), 3),
         (2, D(2017, 1, 1), 0), (2, D(2018, 1, 1), 4), (3, D(2018, 1, 1), None), (3, D(2019, 1, 1), 2)])]
    got = sorted(tuple(r) for r in brand_year_growth(spark.createDataFrame(rows, schemas.SALES)).collect())
    assert got == [
        (1, 2017, 10, None, None),
        (1, 2018, 15, 10, 0.5),
        (1, 2020, 3, None, None),
        (2, 2017, 0, None, None),
        (2, 2018, 4, 0, None),
        (3, 2018, None, None, None),
        (3, 2019, 2, None, None),
    ]


def test_quarantine_reports_the_first_rule_broken(spark):
    from martlane.operators.quality import split_quarantine

    ts = dt.datetime(2017, 2, 1)
    rows = [
        ("f", 1, None, "B", 1, "L", None, None, ts),
        ("f", 2, 1, "B", 1, "L", None, -1, ts),
        ("f", 3, 1, "B", 1, "L", D(2017, 1, 1), None, ts),
        ("f", 4, 1, "B", 1, "L", D(2017, 1, 1), -3, ts),
        ("f", 5, 1, "B", 1, "L", D(2017, 1, 1), 0, ts),
        ("f", 5, 1, "B", 1, "L", D(2017, 1, 1), 0, ts),
    ]
    clean, bad = split_quarantine(spark.createDataFrame(rows, schemas.SALES_LOADED))
    assert sorted((r["sheet_row"], r["reason"]) for r in bad.collect()) == [
        (1, "null_id"), (2, "null_date"), (3, "null_qty"), (4, "negative_qty")
    ]
    assert [r["sheet_row"] for r in clean.collect()] == [5, 5]


def test_label_conflicts_compare_exactly(spark):
    from martlane.operators.quality import label_conflicts

    composed, decomposed = "LO\u00c7\u00c3O", "LOC\u0327A\u0303O"  # precomposed vs base letters + combining marks
    rows = [("f", i, 1, "B", lid, label, D(2017, 1, 1), 1) for i, (lid, label) in enumerate(
        [(1, composed), (1, composed), (1, decomposed), (2, "SOLAR"), (2, "SOLAR"), (3, "X"), (3, "X "), (4, None), (4, "Y")])]
    got = sorted(tuple(r) for r in label_conflicts(spark.createDataFrame(rows, schemas.SALES), "line_id", "line").collect())
    assert got == sorted([(1, composed, 2), (1, decomposed, 1), (3, "X", 1), (3, "X ", 1)])
