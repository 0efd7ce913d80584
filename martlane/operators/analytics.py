"""Reports over the sales fact table: trends, rankings, shares, sketches.

Each report first reduces the fact rows to a small grain with a partial
aggregate, then runs windows over that grain; windows never see fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.keys import month_start, sale_month, sale_year, store_number

# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def monthly_running_totals(sales: DataFrame) -> DataFrame:
    """Monthly quantity in calendar order with year-to-date and running totals.

    The window runs over one row per calendar month, so its single partition
    holds only as many rows as there are months.
    """
    months = (
        sales.filter(F.col("sale_date").isNotNull())
        .groupBy(month_start("sale_date").alias("month_start"))
        .agg(F.sum("qty").alias("qty"))
    )
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = (
        Window.partitionBy(F.year("month_start"))
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A NULL month total adds nothing; a running sum over only NULLs stays NULL.
    return months.select(
        "month_start",
        "qty",
        F.sum("qty").over(ytd).alias("ytd_qty"),
        F.sum("qty").over(upto).alias("running_qty"),
    )


def brand_year_growth(sales: DataFrame) -> DataFrame:
    """Yearly quantity per brand id and its change against the previous year."""
    yearly = (
        sales.filter(F.col("brand_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("brand_id", sale_year("sale_date").alias("sale_year"))
        .agg(F.sum("qty").alias("qty"))
    )
    w = Window.partitionBy("brand_id").orderBy("sale_year")
    prev = F.lag(F.struct("sale_year", "qty")).over(w)
    prev_qty = F.when(prev["sale_year"] == F.col("sale_year") - 1, prev["qty"])
    out = yearly.withColumn("prev_qty", prev_qty)
    growth = F.when(
        F.col("qty").isNotNull() & F.col("prev_qty").isNotNull() & (F.col("prev_qty") != 0),
        (F.col("qty") - F.col("prev_qty")).cast("double") / F.col("prev_qty").cast("double"),
    )
    return out.select("brand_id", "sale_year", "qty", "prev_qty", growth.alias("growth"))


def top_brands_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` brand ids with the highest quantity in each calendar month.

    Ties go to the smaller brand id; a NULL total ranks after all others.
    """
    per = (
        sales.filter(F.col("brand_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy(
            sale_year("sale_date").alias("sale_year"),
            sale_month("sale_date").alias("sale_month"),
            "brand_id",
        )
        .agg(F.sum("qty").alias("qty"))
    )
    w = Window.partitionBy("sale_year", "sale_month").orderBy(F.col("qty").desc_nulls_last(), "brand_id")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= k).select("sale_year", "sale_month", "rank", "brand_id", "qty")


def line_brand_share(sales: DataFrame) -> DataFrame:
    """Each brand's share of all-time quantity within its product line."""
    per = (
        sales.filter(F.col("line_id").isNotNull() & F.col("brand_id").isNotNull())
        .groupBy("line_id", "brand_id")
        .agg(F.sum("qty").alias("qty"))
    )
    line_qty = F.sum("qty").over(Window.partitionBy("line_id"))
    out = per.withColumn("line_qty", line_qty)
    share = F.when(
        F.col("qty").isNotNull() & F.col("line_qty").isNotNull() & (F.col("line_qty") != 0),
        F.col("qty").cast("double") / F.col("line_qty").cast("double"),
    )
    return out.select("line_id", "brand_id", "qty", "line_qty", share.alias("share"))


def store_month_totals(deduped: DataFrame) -> DataFrame:
    """Quantity per store and month; NULL dates form their own group per store."""
    return (
        deduped.groupBy(
            store_number("source_file").alias("store"),
            sale_year("sale_date").alias("sale_year"),
            sale_month("sale_date").alias("sale_month"),
        )
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("qty"))
    )


def qty_quantiles_by_line(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per line.

    ``percentile_approx`` keeps a mergeable sketch per group, so memory per
    group is bounded however many rows a line holds; every returned value
    is an input value.
    """
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sales.filter(F.col("line_id").isNotNull() & F.col("qty").isNotNull())
        .groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("line_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def distinct_stores_by_brand(sales: DataFrame) -> DataFrame:
    """Approximate number of distinct stores per brand (HyperLogLog++)."""
    return (
        sales.filter(F.col("brand_id").isNotNull())
        .groupBy("brand_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(store_number("source_file"), DISTINCT_RSD).alias("stores"),
        )
    )


def month_completeness(sales: DataFrame) -> DataFrame:
    """How much of each month's quantity had been loaded so many months later.

    A workbook line counts once, as first loaded. Per sale month and number of
    calendar months (UTC) between sale and load: ``qty``, ``qty_so_far`` with
    all earlier loads, and its ``share`` of the month's final quantity, NULL if
    that is NULL or 0. Negative quantities count, so the share may pass 1.
    """
    first = sales.groupBy("source_file", "sheet_row").agg(
        F.min_by(F.struct("sale_date", "qty"), "loaded_at").alias("line"), F.min("loaded_at").alias("loaded_at")
    )
    months = lambda d: F.year(d) * 12 + F.month(d)
    loaded = F.to_utc_timestamp("loaded_at", F.current_timezone())
    per = (
        first.where("line.sale_date is not null")
        .groupBy(
            F.year("line.sale_date").cast("bigint").alias("sale_year"),
            F.month("line.sale_date").cast("bigint").alias("sale_month"),
            (months(loaded) - months("line.sale_date")).cast("bigint").alias("months_later"),
        )
        .agg(F.sum("line.qty").alias("qty"))
    )
    month = Window.partitionBy("sale_year", "sale_month")
    total = F.sum("qty").over(month)
    return per.withColumn("qty_so_far", F.sum("qty").over(month.orderBy("months_later"))).withColumn(
        "share", F.when(total != 0, F.col("qty_so_far").cast("double") / total)
    )
