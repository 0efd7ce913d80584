"""Resent workbooks against a plain version over the same tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.keys import store_month
from martlane.plans import corrections
from martlane.session import new_run_dir
from martlane.sources import xlsx
from martlane.sources.tables import TableStore

COLUMNS = schemas.SALES.fieldNames()


def counted(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("sales_raw", "landing_files")]


def test_a_group_whose_rows_have_gone_leaves_the_sums(spark):
    rows = [("f", 1, 1, "A", 1, "L", None, 5), ("f", 2, 1, "A", 1, "L", None, None), ("f", 3, 2, "B", 1, "L", None, None)]
    before = corrections.signed_sums(spark.createDataFrame(rows, schemas.SALES))
    gone = corrections.signed_sums(spark.createDataFrame(rows[:1] + rows[2:], schemas.SALES), -1)
    left = corrections.added_up(before.unionByName(gone)).collect()
    assert [(r.brand, r.n_rows, r.n_qty, r.total) for r in left] == [("A", 1, 0, 0)]


def test_months_are_looked_up_by_file(spark):
    names = ["Store 000012.xlsx", "Store 000012 (1).xlsx", "Store 000013.xlsx", "other.xlsx"]
    paths = [f"landing/sales/2019/03/{name}" for name in names]
    rows = spark.createDataFrame([(p,) for p in [*paths, *paths, None]], "source_file string")
    months = spark.createDataFrame([("2019/03/000012",)], "store_month string")
    assert counted(corrections.files_of(rows, months)) == {(paths[0],): 1, (paths[1],): 1}


def test_sales_are_written_where_they_are_read(spark):
    store = TableStore(spark, new_run_dir(spark, "write-test"))
    sales = corrections.PartedSales(store, parts=3)
    rows = spark.range(0, 400, 1, 4).select(F.concat(F.lit("f"), F.col("id") % 20).alias("source_file"), F.col("id").alias("sheet_row"))
    rows = rows.select(*(f.name if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SALES))
    sales.write(rows)
    written = sales.read()
    assert counted(written) == counted(rows)
    assert len(written.inputFiles()) == 4 * 3  # Each of the four tasks has a file for each part.
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_only_changed_parts_are_rewritten(spark):
    store = TableStore(spark, new_run_dir(spark, "parts-test"))
    rows = spark.range(100).select("id", F.lit("old").alias("v"))
    part = F.col("id") % 5
    store.overwrite_parts(rows, "db", "t", part)
    version = store.overwrite_parts(rows.where("id % 5 = 3").withColumn("v", F.lit("new")), "db", "t", part)
    assert store.parts_of("db", "t", version) == [3]
    assert counted(store.open_parts("db", "t", rows.schema).groupBy("v").count()) == {("old", 80): 1, ("new", 20): 1}
    assert store.open_parts("db", "t", rows.schema, until=version - 1).where("v = 'new'").isEmpty()
    assert store.open_parts("db", "none", rows.schema).isEmpty()


@pytest.mark.parametrize(
    ("path", "month"),
    [
        ("landing/sales/2019/03/Store 000012 (1).xlsx", "2019/03/000012"),
        ("landing/sales/2019/03/Store 0000123.xlsx", "2019/03/000012"),
        ("landing/sales/2019/03/store 000012.xlsx", None),
        ("landing/sales/2019/03/_tmp_Store 000012.xlsx", None),
        ("landing/sales/2019/03/Store 000012/x.xlsx", None),
        ("old/landing/sales/2019/03/Store 000012.xlsx", None),
        (None, None),
    ],
)
def test_store_month(spark, path, month):
    assert spark.range(1).select(store_month(F.lit(path).cast("string")).alias("m")).first().m == month
