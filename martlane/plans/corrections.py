"""Workbooks that a store sends again replace its month instead of doubling it.

The fact table is stored in parts, and all rows of a store's month lie in one
of them, so a correction rewrites a few parts and commits as a whole. Marts
follow from stored sums: what the replaced rows had contributed is taken off,
what the new ones contribute is added, and the rest of the sales is not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane import schemas
from martlane.functions.keys import store_month
from martlane.operators.rollups import BASE_GRAIN, MART_NAMES, rollup, with_date_parts
from martlane.plans.landing import report_decode_failures
from martlane.plans.marts import MART_TABLES, read_marts
from martlane.reports import store_report
from martlane.session import new_run_dir, shared_root
from martlane.sources import landing, read_input, xlsx
from martlane.sources.tables import TableStore

RAW, REFINED, SALES = "processing", "refined", "sales_by_part"
#: Which store's month a version of the fact table replaced, and by which workbook.
CORRECTIONS = T.StructType([T.StructField(c, T.StringType()) for c in ("store_month", "source_file")] + [T.StructField("version", T.LongType())])


@dataclass(frozen=True)
class PartedSales:
    """The fact table in ``parts`` parts. Choose their number so that a part
    takes minutes to rewrite; it stays the same for the life of the table."""

    store: TableStore
    parts: int = 64

    @property
    def part(self) -> Column:
        """A store's month in one part; other workbooks by path."""
        unit = F.coalesce(store_month("source_file"), F.col("source_file"))
        return F.pmod(F.xxhash64(unit), F.lit(self.parts)).cast("int")

    def write(self, rows: DataFrame) -> int:
        return self.store.overwrite_parts(rows.select(*schemas.SALES.fieldNames()), RAW, SALES, self.part, gather=False)

    def read(self, parts: list[int] | None = None, until: int | None = None) -> DataFrame:
        return self.store.open_parts(RAW, SALES, schemas.SALES, parts, until)

    def version(self) -> int:
        return max(self.store.versions(RAW, SALES), default=0)


def choose_corrections(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """(store_month, source_file): per store's month its workbook modified last
    (equal times: the last path), among those that have sales lines."""
    filled = lines.select(F.col("source_file").alias("path")).distinct()
    books = landing.workbooks(listing).select("path", "modification_time").join(filled, "path", "left_semi")
    latest = F.max_by("path", F.struct("modification_time", "path")).alias("source_file")
    return books.withColumn("store_month", store_month("path")).where("store_month is not null").groupBy("store_month").agg(latest)


def files_of(rows: DataFrame, months: DataFrame) -> DataFrame:
    """The source files of ``rows`` that name one of the ``months`` of a store.

    A semi join or a plain equality would let Spark parse the path of every row
    before it reduces them to files; an inner, null-safe join doesn't.
    """
    files = rows.select("source_file").distinct()
    same = store_month("source_file").eqNullSafe(F.col("store_month"))
    return F.broadcast(files.join(F.broadcast(months.where("store_month is not null")), same).select("source_file"))


def unused_workbooks(listing: DataFrame, rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """(path, reason) of the workbooks that correct nothing."""
    read = rows.groupBy(F.col("file").alias("path")).agg(
        F.bool_or(F.col("error").isNotNull()).alias("failed"), F.bool_or(F.col("error").isNull() & (F.col("sheet_row") > 1)).alias("filled")
    )
    left = landing.workbooks(listing).select("path").join(chosen.select(F.col("source_file").alias("path")), "path", "left_anti")
    reason = (
        F.when(F.col("failed"), "can't be read")
        .when(~F.coalesce("filled", F.lit(False)), "has no sales lines")
        .when(store_month("path").isNull(), "names no store's month")
        .otherwise("a later one was used")
    )
    return left.join(read, "path", "left").select("path", reason.alias("reason"))


def load_corrections(sales: PartedSales, listing: DataFrame) -> DataFrame:
    """Replace every store's month that has a readable workbook in ``listing``.

    Per store's month only the workbook modified last counts. Its lines replace
    all rows whose source file names the same month of the same store, repeated
    loads included; all other rows stay. Running it again changes no row. What
    was replaced is listed in the stored table ``corrections``, workbooks left
    out in a report. Returns the fact table.
    """
    store = sales.store
    shared_root(store.spark)
    rows = xlsx.sheet_rows(landing.workbooks(listing)).checkpoint()
    report_decode_failures(rows)
    lines = xlsx.bind_sales(rows)
    chosen = choose_corrections(listing, lines).checkpoint()
    store_report(unused_workbooks(listing, rows, chosen), "unused_workbooks")
    touched = [r.part for r in chosen.select(sales.part.alias("part")).distinct().collect()]
    if not touched:
        return sales.read()
    before = sales.read(touched)
    kept = before.join(files_of(before, chosen.select("store_month")), "source_file", "left_anti")
    new = lines.join(chosen.select("source_file"), "source_file", "left_semi")
    # Listed first: the marts look up what a committed version has replaced.
    version = sales.version() + 1
    store.ensure(REFINED, "corrections", CORRECTIONS)
    store.append(chosen.withColumn("version", F.lit(version)), REFINED, "corrections")
    written = sales.write(kept.unionByName(new))
    if written != version:
        raise RuntimeError(f"version {written} was written where {version} was expected; is there a second writer?")
    return sales.read()


# -- marts from stored sums ------------------------------------------------------
def signed_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Per finest grain: rows, rows with a quantity, and their sum, all times ``sign``."""
    total = lambda c, name: (F.lit(sign) * c).cast("long").alias(name)
    return with_date_parts(rows).groupBy(*BASE_GRAIN).agg(
        total(F.count("*"), "n_rows"), total(F.count("qty"), "n_qty"), total(F.coalesce(F.sum("qty"), F.lit(0)), "total")
    )


def added_up(sums: DataFrame) -> DataFrame:
    """Sums of the same group in one row; groups whose rows have all gone are left out."""
    added = [F.sum(c).alias(c) for c in ("n_rows", "n_qty", "total")]
    return sums.groupBy(*BASE_GRAIN).agg(*added).where("n_rows > 0")


def _changes(sales: PartedSales, version: int) -> DataFrame:
    """What one version of the fact table has added and taken away."""
    parts = sales.store.parts_of(RAW, SALES, version)
    months = sales.store.open(REFINED, "corrections").where(F.col("version") == version).select("store_month")
    sides = []
    for until, sign in ((version, 1), (version - 1, -1)):
        rows = sales.read(parts, until)
        sides.append(signed_sums(rows.join(files_of(rows, months), "source_file", "left_semi"), sign))
    return sides[0].unionByName(sides[1])


def store_marts(sales: PartedSales) -> DataFrame:
    """Sum all sales once, and store the sums and the four marts made from them."""
    return _write_marts(sales, signed_sums(sales.read()))


def correct_marts(sales: PartedSales) -> DataFrame:
    """Carry the corrections since the last call over to the stored marts.

    The stored sums name the version of the fact table they hold, so a call
    that was stopped is made up for by the next, and one without new
    corrections changes nothing. Mart rows that have gone are reported.
    """
    held = sales.store.open(REFINED, "sales_sums")
    since = held.agg(F.max("version")).first()[0]
    if since is None:
        return store_marts(sales)
    sums = held.drop("version")
    for version in sales.store.versions(RAW, SALES):
        if version > since:
            sums = sums.unionByName(_changes(sales, version))
    before = {mart: sales.store.open(REFINED, MART_TABLES[mart][0]) for mart in MART_NAMES}
    marts = _write_marts(sales, sums)
    gone = None
    for mart, rows in before.items():
        keys = [c for c in rows.columns if c != "qty"]
        now = sales.store.open(REFINED, MART_TABLES[mart][0])
        left = rows.select(*keys).subtract(now.select(*keys)).select(F.lit(mart).alias("mart"), F.to_json(F.struct(*keys)).alias("row"))
        gone = left if gone is None else gone.unionByName(left)
    store_report(gone, "removed_mart_rows")
    return marts


def _write_marts(sales: PartedSales, sums: DataFrame) -> DataFrame:
    """The marts first, then the sums: a stop in between is made up for by the next call."""
    shared_root(sales.store.spark)
    version, store = sales.version(), sales.store
    whole = added_up(sums).checkpoint()
    base = whole.withColumn("qty", F.when(F.col("n_qty") > 0, F.col("total")))
    for mart in MART_NAMES:
        table, schema = MART_TABLES[mart]
        store.overwrite(rollup(base, mart), REFINED, table, schema)
    store.overwrite(whole.withColumn("version", F.lit(version).cast("long")), REFINED, "sales_sums")
    return read_marts(store, REFINED)


def _loaded(spark: SparkSession, folder: str) -> PartedSales:
    sales = PartedSales(TableStore(spark, new_run_dir(spark, "corrections")))
    sales.write(read_input(spark, folder, "sales_raw"))
    return sales


def sales_corrections_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after the landing workbooks have replaced their stores' months."""
    return load_corrections(_loaded(spark, folder), read_input(spark, folder, "landing_files"))


def sales_corrections_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The four marts after the landing workbooks have corrected the fact table."""
    sales = _loaded(spark, folder)
    store_marts(sales)
    load_corrections(sales, read_input(spark, folder, "landing_files"))
    return correct_marts(sales)
