"""Repeated loads of made-up workbooks."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from martlane import schemas
from martlane.operators import quality
from martlane.plans import clean_marts


def test_only_workbooks_with_repeated_lines_are_moved(spark):
    # Each task reads a workbook of its own; lines 0 to 9 of the last one come twice.
    line = F.when(F.col("id") >= 110, F.col("id") - 110).otherwise(F.col("id") % 40)
    sales = spark.range(0, 120, 1, 3).select(
        F.concat(F.lit("f"), F.floor(F.col("id") / 40)).alias("source_file"),
        line.alias("sheet_row"),
        F.timestamp_seconds("id").alias("loaded_at"),
        F.spark_partition_id().alias("read_by"),
    )
    rows = quality.reload_dedup(sales).withColumn("now_in", F.spark_partition_id()).collect()
    assert Counter(r.source_file for r in rows) == {"f0": 40, "f1": 40, "f2": 30}
    assert all(r.now_in == r.read_by for r in rows if r.source_file != "f2")
    assert all(r.loaded_at.timestamp() >= 110 for r in rows if r.source_file == "f2" and r.sheet_row < 10)


def test_copies_are_counted_by_line(spark):
    lines = {"a": [1, 2, 17, 18], "b": [15, 16, 31, 32, 16], "c": [None, None, None, 0], "d": [-1, 15, -1]}
    rows = [(name, row, datetime(2020, 1, 1)) for name, numbers in lines.items() for row in numbers]
    sales = spark.createDataFrame(rows, "source_file string, sheet_row bigint, loaded_at timestamp")
    assert dict(quality.copies_per_workbook(sales).collect()) == {"a": 1, "b": 2, "c": 3, "d": 2}
    assert {r.source_file: r.max_copies for r in quality.repeated_loads(sales).collect()} == {"b": 2, "c": 3, "d": 2}


def test_clean_marts_count_a_repeated_line_once(spark):
    lines = [("once", 1, 5, 1), ("once", 2, 5, 1), ("twice", 1, 7, 1), ("twice", 1, 7, 2), ("twice", 2, 1, 1)]
    sales = spark.createDataFrame(
        [(name, row, 1, "B", 1, "L", None, qty, datetime(2020, 1, day)) for name, row, qty, day in lines], schemas.SALES_LOADED
    )
    assert {name: [r.qty for r in mart.collect()] for name, mart in clean_marts.clean_marts(sales).items()} == dict.fromkeys(clean_marts.CLEAN_MARTS, [18])
