"""The four sales rollups: SUM of quantity by month, line, brand and their keys.

Each rollup groups by its labels and date parts and derives the integer ``id``
after aggregation; the id is a function of the grouping columns, so grouping
by (id, labels) and by labels alone give the same groups. Labels are compared
exactly and NULLs group together. ``qty`` is the sum skipping NULLs, NULL
when every value is NULL, and raises on overflow under ANSI mode.

Spark aggregates in two steps around one exchange (partial sums per task,
then final sums), so a brand that holds a large share of rows does not
overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.functions.keys import entity_month_key, month_key, pair_key, sale_month, sale_year

MART_NAMES = ("by_month", "by_line_brand", "by_brand_month", "by_line_month")

# Base grain from which all four rollups can be re-aggregated.
BASE_GRAIN = ["brand_id", "brand", "line_id", "line", "sale_year", "sale_month"]


def with_date_parts(sales: DataFrame) -> DataFrame:
    """Add sale_year and sale_month (NULL for a NULL sale_date)."""
    return sales.withColumn("sale_year", sale_year("sale_date")).withColumn(
        "sale_month", sale_month("sale_date")
    )


def _month_date():
    return F.make_date(F.col("sale_year").cast("int"), F.col("sale_month").cast("int"), F.lit(1))


def _ensure_parts(df: DataFrame) -> DataFrame:
    if "sale_year" in df.columns and "sale_month" in df.columns:
        return df
    return with_date_parts(df)


def rollup(rows: DataFrame, mart: str) -> DataFrame:
    """One mart's rows from fact rows or from :func:`base_totals` rows."""
    df = _ensure_parts(rows)
    total = F.sum("qty").alias("qty")
    if mart == "by_month":
        g = df.groupBy("sale_year", "sale_month").agg(total)
        return g.select(month_key(_month_date()).alias("id"), "qty", "sale_month", "sale_year")
    if mart == "by_line_brand":
        g = df.groupBy("line_id", "line", "brand_id", "brand").agg(total)
        return g.select(pair_key("line_id", "brand_id").alias("id"), "line_id", "line", "brand_id", "brand", "qty")
    if mart == "by_brand_month":
        g = df.groupBy("brand_id", "brand", "sale_year", "sale_month").agg(total)
        return g.select(
            entity_month_key("brand_id", _month_date()).alias("id"),
            "brand_id", "brand", "sale_month", "sale_year", "qty",
        )
    if mart == "by_line_month":
        g = df.groupBy("line_id", "line", "sale_year", "sale_month").agg(total)
        return g.select(
            entity_month_key("line_id", _month_date()).alias("id"),
            "line_id", "line", "sale_month", "sale_year", "qty",
        )
    raise ValueError(f"unknown mart {mart!r}; expected one of {MART_NAMES}")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Quantity per calendar month; columns id, qty, sale_month, sale_year."""
    return rollup(sales, "by_month")


def sales_by_line_brand(sales: DataFrame) -> DataFrame:
    """All-time quantity per product line and brand."""
    return rollup(sales, "by_line_brand")


def sales_by_brand_month(sales: DataFrame) -> DataFrame:
    """Quantity per brand and calendar month."""
    return rollup(sales, "by_brand_month")


def sales_by_line_month(sales: DataFrame) -> DataFrame:
    """Quantity per product line and calendar month."""
    return rollup(sales, "by_line_month")


def base_totals(sales: DataFrame) -> DataFrame:
    """Sum by brand, line, labels and month: one scan serves all four marts.

    Its size is bounded by the number of distinct label and month
    combinations, not by the number of fact rows.
    """
    return with_date_parts(sales).groupBy(*BASE_GRAIN).agg(F.sum("qty").alias("qty"))


def stack_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Stack marts by column name with a ``mart`` column; absent columns are NULL."""
    from martlane.schemas import STACKED_MARTS

    out = None
    for name in MART_NAMES:
        if name not in marts:
            continue
        df = marts[name]
        cols = []
        for f in STACKED_MARTS.fields:
            if f.name == "mart":
                cols.append(F.lit(name).alias("mart"))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
