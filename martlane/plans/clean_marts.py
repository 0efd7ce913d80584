"""Sales marts free of doubled loads and split spellings.

Each workbook line counts once, every id has one label, and rows are told
apart by their ids and month rather than by a number made of their digits. So
a later refresh always finds the row it has to replace, also where an id or
the date is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane.functions.keys import sale_month, sale_year
from martlane.operators.quality import reload_dedup
from martlane.session import new_run_dir, shared_root
from martlane.sources import read_input
from martlane.sources.tables import TableStore

#: What a row of each mart stands for.
CLEAN_MARTS = {
    "by_month": ["sale_year", "sale_month"],
    "by_line_brand": ["line_id", "brand_id"],
    "by_brand_month": ["brand_id", "sale_year", "sale_month"],
    "by_line_month": ["line_id", "sale_year", "sale_month"],
}
COLUMNS = {
    "line_id": "bigint",
    "line": "string",
    "brand_id": "bigint",
    "brand": "string",
    "sale_year": "bigint",
    "sale_month": "bigint",
    "qty": "bigint",
}


def usual_labels(base: DataFrame, kind: str) -> DataFrame:
    """The most frequent label of each ``<kind>_id``; of equals the first in
    binary order. ``base`` has a count ``n`` for each combination."""
    return (
        base.where(F.col(f"{kind}_id").isNotNull() & F.col(kind).isNotNull())
        .groupBy(f"{kind}_id", kind)
        .agg(F.sum("n").alias("n"))
        .groupBy(f"{kind}_id")
        .agg(F.min(F.struct(-F.col("n"), F.col(kind).alias("label")))["label"].alias(kind))
    )


def clean_marts(sales: DataFrame) -> dict[str, DataFrame]:
    """The four marts of fact rows that may hold repeated loads.

    The rows are read once, into totals by ids, labels and month; labels and
    marts come from these.
    """
    shared_root(sales.sparkSession)
    base = (
        reload_dedup(sales)
        .groupBy(
            "line_id",
            "line",
            "brand_id",
            "brand",
            sale_year("sale_date").alias("sale_year"),
            sale_month("sale_date").alias("sale_month"),
        )
        .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    marts = {}
    for name, keys in CLEAN_MARTS.items():
        mart = base.groupBy(*keys).agg(F.sum("qty").alias("qty"))
        for kind in ("line", "brand"):
            if f"{kind}_id" in keys:
                mart = mart.join(usual_labels(base, kind), f"{kind}_id", "left")
        marts[name] = mart.select(
            *((F.col(c) if c in mart.columns else F.lit(None)).cast(t).alias(c) for c, t in COLUMNS.items())
        )
    return marts


def refresh_clean_marts(store: TableStore, db: str, sales: DataFrame) -> DataFrame:
    """Merge the marts of ``sales`` into the stored ones and return them stacked.

    A fresh row replaces the stored row of the same ids and month, where a
    missing value equals a missing value; stored rows without a fresh one
    stay. Each mart is replaced whole, as the next version of its table.
    """
    stacked = []
    for name, fresh in clean_marts(sales).items():
        table = f"clean_{name}"
        if store.exists(db, table):
            stored = store.open(db, table)
            same = reduce(lambda a, b: a & b, (stored[k].eqNullSafe(fresh[k]) for k in CLEAN_MARTS[name]))
            fresh = fresh.unionByName(stored.join(fresh, same, "left_anti"))
        stacked.append(store.overwrite(fresh, db, table).select(F.lit(name).alias("mart"), *COLUMNS))
    return reduce(DataFrame.unionByName, stacked)


def sales_clean_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The four marts without doubled loads, one label for each id, stacked."""
    store = TableStore(spark, new_run_dir(spark, "clean-marts"))
    return refresh_clean_marts(store, "refined", read_input(spark, folder, "sales_raw"))


SALES_CLEAN_MARTS_SQL = """
WITH lines AS (
    SELECT *, year(sale_date) AS sale_year, month(sale_date) AS sale_month
    FROM sales_raw
    QUALIFY row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY loaded_at DESC NULLS LAST) = 1
), brands AS (
    SELECT brand_id, brand FROM lines WHERE brand_id IS NOT NULL AND brand IS NOT NULL GROUP BY brand_id, brand
    QUALIFY row_number() OVER (PARTITION BY brand_id ORDER BY count(*) DESC, encode(brand)) = 1
), product_lines AS (
    SELECT line_id, line FROM lines WHERE line_id IS NOT NULL AND line IS NOT NULL GROUP BY line_id, line
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY count(*) DESC, encode(line)) = 1
), totals AS (
    SELECT CASE grouping(line_id, brand_id, sale_year)
               WHEN 6 THEN 'by_month' WHEN 1 THEN 'by_line_brand' WHEN 4 THEN 'by_brand_month' ELSE 'by_line_month'
           END AS mart,
           line_id, brand_id, sale_year, sale_month, sum(qty) AS qty
    FROM lines
    GROUP BY GROUPING SETS (
        (sale_year, sale_month), (line_id, brand_id), (brand_id, sale_year, sale_month), (line_id, sale_year, sale_month)
    )
)
SELECT mart, line_id, line, brand_id, brand,
       sale_year::BIGINT AS sale_year, sale_month::BIGINT AS sale_month, qty::BIGINT AS qty
FROM totals LEFT JOIN product_lines USING (line_id) LEFT JOIN brands USING (brand_id)
"""
