"""Sales jobs over the loaded fact table (``sales_raw``) and the saved mart.

Each function takes ``(spark, folder)`` and returns a DataFrame. Functions
that store tables write them under a fresh folder below the shared root.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.keys import (
    entity_month_key,
    month_key,
    pair_key,
    sale_month,
    sale_year,
    utc_year,
)
from martlane.operators import analytics, quality
from martlane.operators.rollups import base_totals, rollup
from martlane.operators.upsert import conflicting_keys
from martlane.plans.marts import MART_TABLES, merge_into_table, read_marts, refresh_marts
from martlane.session import new_run_dir, shared_root
from martlane.sources import read_input
from martlane.sources.tables import TableStore

log = logging.getLogger("martlane.sales")

FACT = "sales_raw"
SAVED_BRAND_MONTH = "saved_brand_month"


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, FACT)


# -- rollups ---------------------------------------------------------------
def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per calendar month, keyed by the month-then-year number."""
    return rollup(_facts(spark, folder), "by_month")


def sales_by_line_brand(spark: SparkSession, folder: str) -> DataFrame:
    """All-time quantity per product line and brand, keyed by line then brand digits."""
    return rollup(_facts(spark, folder), "by_line_brand")


def sales_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per brand and month, keyed by brand digits then MMYYYY."""
    return rollup(_facts(spark, folder), "by_brand_month")


def sales_by_line_month(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per product line and month, keyed by line digits then MMYYYY."""
    return rollup(_facts(spark, folder), "by_line_month")


def sales_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its month and year numbers and the three mart keys."""
    d = F.col("sale_date")
    return _facts(spark, folder).select(
        "source_file",
        "sheet_row",
        "loaded_at",
        sale_month(d).alias("sale_month"),
        sale_year(d).alias("sale_year"),
        month_key(d).alias("month_key"),
        pair_key("line_id", "brand_id").alias("pair_key"),
        entity_month_key("brand_id", d).alias("brand_month_key"),
        entity_month_key("line_id", d).alias("line_month_key"),
    )


# -- checks on the fact table ------------------------------------------------
def brand_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Brand ids seen with two or more exact labels, with rows per label."""
    return quality.label_conflicts(_facts(spark, folder), "brand_id", "brand")


def line_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product line ids seen with two or more exact labels, with rows per label."""
    return quality.label_conflicts(_facts(spark, folder), "line_id", "line")


def mart_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per rollup, ids carried by two or more rows (a later merge would fail).

    The fact table is scanned once into the small base aggregate, which is
    checkpointed to the shared folder so the four rollups read it instead of
    four scans of the fact table.
    """
    shared_root(spark)
    base = base_totals(_facts(spark, folder)).checkpoint(eager=True)
    return quality.mart_key_collisions(base, base)


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks whose lines were appended more than once."""
    return quality.repeated_loads(_facts(spark, folder))


def sales_reload_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook line, the latest load winning."""
    return quality.reload_dedup(_facts(spark, folder))


def sales_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook: missing values, negative quantities, late lines, loads."""
    return quality.quality_report(_facts(spark, folder))


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store clean and quarantined fact rows as tables; return the quarantined ones."""
    store = TableStore(spark, new_run_dir(spark, "quarantine"))
    clean, bad = quality.split_quarantine(_facts(spark, folder))
    store.overwrite(clean, "processing", "sales_clean")
    store.overwrite(bad, "processing", "sales_quarantine")
    return store.open("processing", "sales_quarantine")


def late_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks first loaded more than 30 days after their month ended."""
    return quality.late_file_loads(_facts(spark, folder))


def sales_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's final quantity had been loaded so many months later."""
    return analytics.month_completeness(_facts(spark, folder))


def workbook_load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long each workbook lay in the landing folder before its first load."""
    listings = [read_input(spark, folder, name) for name in ("landing_files", "landing_history")]
    return quality.load_latency(listings, _facts(spark, folder))


# -- reports -----------------------------------------------------------------
def monthly_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity in calendar order with year-to-date and running totals."""
    return analytics.monthly_running_totals(_facts(spark, folder))


def brand_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly quantity per brand with the change against the previous year."""
    return analytics.brand_year_growth(_facts(spark, folder))


def top_brands_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The five brands with the highest quantity in each calendar month."""
    return analytics.top_brands_per_month(_facts(spark, folder), 5)


def line_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's share of all-time quantity within its product line."""
    return analytics.line_brand_share(_facts(spark, folder))


def store_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity per store and month after removing repeated loads."""
    return analytics.store_month_totals(quality.reload_dedup(_facts(spark, folder)))


def approx_qty_quantiles_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per line."""
    return analytics.qty_quantiles_by_line(_facts(spark, folder))


def approx_distinct_stores_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct stores selling each brand."""
    return analytics.distinct_stores_by_brand(_facts(spark, folder))


# -- merges against the saved brand-by-month mart ------------------------------
def merge_match_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that would make merging the brand-by-month rollup fail."""
    source = rollup(_facts(spark, folder), "by_brand_month")
    target = read_input(spark, folder, SAVED_BRAND_MONTH)
    return conflicting_keys(target, source, ["id"])


def mart_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per id, saved versus freshly computed brand-by-month totals."""
    old = read_input(spark, folder, SAVED_BRAND_MONTH)
    new = rollup(_facts(spark, folder), "by_brand_month")
    return quality.diff_by_key(old, new)


def mart_version_diff(store: TableStore, db: str, mart: str, old_version: int | None = None) -> DataFrame:
    """What the last refresh changed in a stored mart: its latest version
    against an earlier one (by default the one before), per id."""
    table, _ = MART_TABLES[mart]
    versions = store.versions(db, table)
    if len(versions) < 2 and old_version is None:
        raise ValueError(f"{db}.{table} has no earlier version to compare with")
    before = old_version if old_version is not None else versions[-2]
    return quality.diff_by_key(store.read_version(db, table, before), store.open(db, table))


def upsert_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fresh brand-by-month rollup into the saved mart (qty only).

    On a duplicate match the stored mart keeps its previous version and the
    conflicting key is logged.
    """
    store = TableStore(spark, new_run_dir(spark, "marts"))
    table, schema = MART_TABLES["by_brand_month"]
    store.overwrite(read_input(spark, folder, SAVED_BRAND_MONTH), "refined", table, schema)
    source = rollup(_facts(spark, folder), "by_brand_month")
    merge_into_table(store, "refined", table, schema, source, ["id"], ["qty"])
    return store.open("refined", table)


# -- stored tables -----------------------------------------------------------
def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the monthly mart, append its rollup, ensure again, then scan it."""
    store = TableStore(spark, new_run_dir(spark, "ensure"))
    table, schema = MART_TABLES["by_month"]
    store.ensure("refined", table, schema)
    store.append(rollup(_facts(spark, folder), "by_month"), "refined", table)
    return store.ensure("refined", table, schema)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append fact rows batch by batch (by load year), then scan from a new session."""
    facts = _facts(spark, folder)
    root = new_run_dir(spark, "append")
    store = TableStore(spark, root)
    years = [r[0] for r in facts.select(utc_year("loaded_at").alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        # A plain range on the column itself reaches the Parquet scan.
        start, end = (F.lit(dt.datetime(n, 1, 1, tzinfo=dt.timezone.utc)) for n in (y, y + 1))
        store.append(facts.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), "processing", "sales")
    fresh = spark.newSession()
    return TableStore(fresh, root).open("processing", "sales")


def sales_marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """First refresh of the four marts from the whole fact table, stacked."""
    store = TableStore(spark, new_run_dir(spark, "marts"))
    refresh_marts(store, "refined", _facts(spark, folder).select(*schemas.SALES.fieldNames()))
    return read_marts(TableStore(spark.newSession(), store.root), "refined")


def sales_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load and refresh twice over the same input; failed marts keep first-run rows."""
    store = TableStore(spark, new_run_dir(spark, "rerun"))
    facts = _facts(spark, folder)
    store.append(facts, "processing", "sales")
    refresh_marts(store, "refined", store.open("processing", "sales"))
    store.append(facts, "processing", "sales")
    report = refresh_marts(store, "refined", store.open("processing", "sales"))
    for mart, key in report.failed.items():
        log.warning("second refresh of %s failed on key %s; it keeps its first-run rows", mart, key)
    return read_marts(store, "refined")


def refresh_touched_months(store: TableStore, db: str, facts: DataFrame, since: dt.datetime) -> DataFrame:
    """Refresh the stored monthly mart from rows loaded at or after ``since``.

    Only new rows are read to find the months they touch (the loaded_at
    filter reaches the Parquet scan); just those months' totals
    over all rows are merged in, qty replaced on an id match. The NULL-date group
    never matches, so when new rows lack dates it gains a second row with
    the all-rows total. The new high-water mark of loaded_at is stored
    beside the mart.
    """
    table, schema = MART_TABLES["by_month"]
    ts = F.lit(since).cast("timestamp")
    new_rows = facts.filter(F.col("loaded_at") >= ts)
    touched = new_rows.select(
        sale_year("sale_date").alias("sale_year"), sale_month("sale_date").alias("sale_month")
    ).distinct()
    # Totals first: what is joined is a row per month, not the fact rows.
    months = rollup(facts, "by_month")
    cond = months["sale_year"].eqNullSafe(touched["sale_year"]) & months["sale_month"].eqNullSafe(touched["sale_month"])
    recomputed = months.join(touched, cond, "left_semi")
    merge_into_table(store, db, table, schema, recomputed, ["id"], ["qty"])
    mark = new_rows.agg(F.max("loaded_at").alias("high_water_mark"))
    store.overwrite(mark, db, "sales_by_month_watermark")
    return store.open(db, table)
