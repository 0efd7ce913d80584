"""Checks on the sales fact table before the marts are built.

All of these are aggregations with partial (map-side) combining, so a file
or brand holding a large share of rows is reduced inside each task before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.keys import file_month_start, month_start, utc_midnight
from martlane.operators.rollups import MART_NAMES, rollup

LINE_KEY = ["source_file", "sheet_row"]

# Quarantine rules, checked in this order; a row gets the first it breaks.
QUARANTINE_RULES = ("null_id", "null_date", "null_qty", "negative_qty")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def copies_per_workbook(sales: DataFrame) -> DataFrame:
    """(source_file, max_copies): the most rows of a workbook that share a sheet row.

    A workbook's lines lie together, so 16 neighbouring sheet rows are counted
    side by side in one group. Tasks then hold and shuffle far fewer groups
    than there are lines.
    """
    row = F.col("sheet_row")
    place = F.coalesce(row.bitwiseAND(F.lit(15)), F.lit(0))  # lines without a number have a block of their own
    copies = F.greatest(*(_count_if(place == i) for i in range(16)))
    blocks = sales.groupBy("source_file", F.shiftright(row, 4).alias("block")).agg(copies.alias("copies"))
    return blocks.groupBy("source_file").agg(F.max("copies").alias("max_copies"))


def repeated_loads(sales: DataFrame) -> DataFrame:
    """Workbooks whose lines were appended more than once.

    copies = rows sharing (source_file, sheet_row); a retried load shows two
    copies with one loaded_at, a later re-run two loaded_at values.
    """
    per_file = sales.groupBy("source_file").agg(
        F.countDistinct("loaded_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return (
        per_file.join(copies_per_workbook(sales).filter(F.col("max_copies") > 1), "source_file")
        .select("source_file", "loads", "rows", "max_copies", "first_loaded_at", "last_loaded_at")
    )


def reload_dedup(sales: DataFrame) -> DataFrame:
    """One row per workbook line (source_file, sheet_row), the latest load winning.

    Rows sharing the line and loaded_at are identical copies, so any one is
    kept. Equal values on different sheet rows are distinct sales and stay.
    Only workbooks with a repeated line take part in the search for the latest
    load, a top-1 window; the rows of all others pass unmoved. Running it twice
    gives the same rows.
    """
    repeated = copies_per_workbook(sales).filter(F.col("max_copies") > 1).select(F.col("source_file").alias("_repeated"))
    same = F.col("source_file").eqNullSafe(F.col("_repeated"))
    once = sales.join(F.broadcast(repeated), same, "left_anti")
    w = Window.partitionBy(*LINE_KEY).orderBy(F.col("loaded_at").desc())
    latest = sales.join(F.broadcast(repeated), same, "left_semi").withColumn("_rn", F.row_number().over(w))
    return once.unionByName(latest.filter(F.col("_rn") == 1).drop("_rn"))


def quality_report(sales: DataFrame) -> DataFrame:
    """Per workbook: NULL counts, negative quantities, late lines and loads.

    A late line is dated in a month before the month named in its path.
    """
    late = month_start("sale_date") < file_month_start("source_file")
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("brand_id").isNull()).alias("null_brand_id"),
        _count_if(F.col("brand").isNull()).alias("null_brand"),
        _count_if(F.col("line_id").isNull()).alias("null_line_id"),
        _count_if(F.col("sale_date").isNull()).alias("null_sale_date"),
        _count_if(F.col("qty").isNull()).alias("null_qty"),
        _count_if(F.col("qty") < 0).alias("negative_qty"),
        _count_if(late).alias("late_rows"),
        F.countDistinct("loaded_at").alias("loads"),
    )


def quarantine_reason(prefix: str = "") -> F.Column:
    """The first rule a fact row breaks, or NULL for a clean row."""
    def c(name: str) -> F.Column:
        return F.col(prefix + name)

    return (
        F.when(c("brand_id").isNull() | c("line_id").isNull(), F.lit("null_id"))
        .when(c("sale_date").isNull(), F.lit("null_date"))
        .when(c("qty").isNull(), F.lit("null_qty"))
        .when(c("qty") < 0, F.lit("negative_qty"))
    )


def split_quarantine(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``); together they are the input."""
    tagged = sales.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return clean, bad


def label_conflicts(sales: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """(id, label, rows) for every id seen with two or more exact labels."""
    pairs = (
        sales.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(id_col, label_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    n_labels = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    return pairs.withColumn("_n", n_labels).filter(F.col("_n") > 1).drop("_n")


def late_file_loads(sales: DataFrame, grace_days: int = 30) -> DataFrame:
    """Workbooks first loaded more than ``grace_days`` after their month ended."""
    month_end = F.add_months(file_month_start("source_file"), 1)
    first = sales.groupBy("source_file").agg(F.min("loaded_at").alias("first_loaded_at"))
    end_ts = utc_midnight(month_end)
    micros_late = F.unix_micros("first_loaded_at") - F.unix_micros(end_ts)
    day = 86_400 * 1_000_000
    return (
        first.withColumn("_end", end_ts)
        .filter(F.col("_end").isNotNull() & (micros_late > grace_days * day))
        .select(
            "source_file",
            F.year(file_month_start("source_file")).cast("bigint").alias("file_year"),
            F.month(file_month_start("source_file")).cast("bigint").alias("file_month"),
            "first_loaded_at",
            F.floor(micros_late / day).cast("bigint").alias("days_late"),
        )
    )


def load_latency(listings: list[DataFrame], sales: DataFrame) -> DataFrame:
    """Per listed workbook, whole seconds from its modification to its first load.

    A path in several listings counts once, with its earliest modification.
    The delay is rounded down, negative for a workbook saved again after its
    load, and NULL for one that was never loaded.
    """
    listed = None
    for files in listings:
        part = files.filter(F.col("path").endswith(".xlsx")).select("path", "modification_time")
        listed = part if listed is None else listed.unionByName(part)
    workbooks = listed.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    first = sales.groupBy(F.col("source_file").alias("path")).agg(F.min("loaded_at").alias("first_loaded_at"))
    micros = F.unix_micros("first_loaded_at") - F.unix_micros("modification_time")
    return (
        workbooks.join(first, "path", "left")
        .withColumn("_micros", micros)
        .select(
            "path",
            "modification_time",
            "first_loaded_at",
            F.expr("(_micros - pmod(_micros, 1000000L)) div 1000000L").alias("delay_seconds"),
        )
    )


def mart_key_collisions(sales: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Per rollup, non-NULL ids carried by two or more output rows."""
    src = base if base is not None else sales
    out = None
    for mart in MART_NAMES:
        part = (
            rollup(src, mart)
            .filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("groups"))
            .filter(F.col("groups") > 1)
            .select(F.lit(mart).alias("mart"), "id", "groups")
        )
        out = part if out is None else out.unionByName(part)
    return out


def diff_by_key(old: DataFrame, new: DataFrame, key: str = "id", measure: str = "qty") -> DataFrame:
    """Per non-NULL key on either side: row counts, measure sums and a status.

    status is 'only_old', 'only_new', 'same' (both present, sums equal with
    NULL equal to NULL) or 'changed'. Each side is reduced to one row per
    key before the full outer join.
    """
    def per_key(df: DataFrame, side: str) -> DataFrame:
        return (
            df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias(f"{side}_rows"), F.sum(measure).alias(f"{side}_{measure}"))
        )

    j = per_key(old, "old").join(per_key(new, "new"), key, "full")
    status = (
        F.when(F.col("new_rows").isNull(), "only_old")
        .when(F.col("old_rows").isNull(), "only_new")
        .when(F.col(f"old_{measure}").eqNullSafe(F.col(f"new_{measure}")), "same")
        .otherwise("changed")
    )
    return j.select(
        key,
        F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("old_rows"),
        F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
        f"old_{measure}",
        f"new_{measure}",
        status.alias("status"),
    )
