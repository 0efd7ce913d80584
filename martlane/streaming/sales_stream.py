"""Streaming sales totals: monthly and brand-by-month marts kept current.

The input is any streaming DataFrame of fact rows (for example a Parquet
folder read with ``spark.readStream``). Totals are a stateful streaming
aggregation in update mode; each micro-batch carries the groups it changed
with their complete new totals, which ``foreachBatch`` merges into the
stored mart by replacing those groups. Replaying a micro-batch after a
failure writes the same totals again, and the checkpoint records which
input files were consumed, so a restart neither loses nor double-counts
rows. State holds one row per group (month, or brand label and month), so
it grows with the calendar, not with the data, and is kept in few partitions,
since each one costs a task and a state file in every micro-batch. No row is dropped for
lateness: a late row still belongs to its month.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane import schemas
from martlane.functions.keys import entity_month_key, month_key, sale_month, sale_year, utc_midnight
from martlane.sources.tables import TableStore

BY_MONTH_KEYS = ["sale_year", "sale_month"]
BY_BRAND_MONTH_KEYS = ["brand_id", "brand", "sale_year", "sale_month"]
STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _month_date() -> Column:
    return F.make_date(F.col("sale_year").cast("int"), F.col("sale_month").cast("int"), F.lit(1))


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Queries started inside keep their state in so many partitions.

    A query takes the number over when it first starts, and its checkpoint
    keeps it from then on.
    """
    before = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, before)


def _month_rows(changed: DataFrame) -> DataFrame:
    return changed.select(month_key(_month_date()).alias("id"), "qty", "sale_month", "sale_year")


def _brand_month_rows(changed: DataFrame) -> DataFrame:
    return changed.select(
        entity_month_key("brand_id", _month_date()).alias("id"),
        "brand_id", "brand", "sale_month", "sale_year", "qty",
    )


def with_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumn("sale_year", sale_year("sale_date")).withColumn("sale_month", sale_month("sale_date"))


def start_month_totals(rows: DataFrame, store: TableStore, db: str, checkpoint: str, table: str = "sales_by_month"):
    """Start the streaming monthly totals; returns the StreamingQuery.

    Runs until the available input is consumed (``availableNow``); run it on
    a schedule, or change the trigger for a continuously running query.
    """
    totals = with_parts(rows).groupBy(*BY_MONTH_KEYS).agg(F.sum("qty").alias("qty"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.replace_rows(_month_rows(batch), db, table, schemas.SALES_BY_MONTH, BY_MONTH_KEYS)

    with _state_partitions(rows.sparkSession):
        return (
            totals.writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def on_time(grace_days: int = 60) -> Column:
    """A row is on time when dated and loaded before its month's end plus the grace."""
    deadline = utc_midnight(F.date_add(F.add_months(F.trunc("sale_date", "month"), 1), grace_days))
    return F.col("sale_date").isNotNull() & (F.col("loaded_at") < deadline)


def start_brand_month_with_cutoff(
    rows: DataFrame,
    store: TableStore,
    db: str,
    checkpoint: str,
    late_dir: str,
    grace_days: int = 60,
    table: str = "sales_by_brand_month",
):
    """Start brand-by-month totals over on-time rows, late rows to a side output.

    The rule depends on each row alone, not on arrival order. Late and
    undated rows are written to ``late_dir/batch_id=<n>``, overwriting that
    batch's folder, so a replayed batch replaces its own output. Returns the
    two StreamingQuery objects (totals, late rows).
    """
    flagged = rows.withColumn("_on_time", on_time(grace_days))
    totals = (
        with_parts(flagged.filter(F.col("_on_time")))
        .groupBy(*BY_BRAND_MONTH_KEYS)
        .agg(F.sum("qty").alias("qty"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.replace_rows(_brand_month_rows(batch), db, table, schemas.SALES_BY_BRAND_MONTH, BY_BRAND_MONTH_KEYS)

    def side(batch: DataFrame, batch_id: int) -> None:
        batch.drop("_on_time").write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")

    with _state_partitions(rows.sparkSession):
        q_totals = (
            totals.writeStream.outputMode("update")
            .foreachBatch(merge)
            .option("checkpointLocation", f"{checkpoint}/totals")
            .trigger(availableNow=True)
            .start()
        )
    q_late = (
        flagged.filter(~F.col("_on_time") | F.col("_on_time").isNull())
        .writeStream.foreachBatch(side)
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(availableNow=True)
        .start()
    )
    return q_totals, q_late
