"""Load each month's store workbooks once the last one expected has landed.

The manifest lists the files expected under ``landing/sales/YYYY/MM/``. Landed
files are kept, by month, until their month is complete; then its workbooks are
loaded together. Every batch writes folders of its own and reads only those of
earlier ones, so a batch repeated after a failure replaces what it had written
and no workbook is loaded twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlane import schemas
from martlane.sources import landing, xlsx

FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)
MONTH_FOLDER = r"^landing/sales/([0-9]{4}/[0-9]{2})/[^/]+$"
BATCH = T.StructField("batch_id", T.LongType())
MONTH = T.StructField("month", T.StringType())
SALES = T.StructType([*schemas.SALES.fields, T.StructField("released_at", T.TimestampType())])
FAILURES = T.StructType([T.StructField("file", T.StringType()), T.StructField("error", T.StringType())])
#: Columns in the files of each table; folders add the batch, and for landed files the month.
TABLES = {"landed": FILES, "sales": SALES, "failures": FAILURES, "released": T.StructType([MONTH])}


class MonthLoads:
    """Sales loaded month by month, below the folder ``root``.

    * :meth:`sales`: the lines of all complete months, with ``released_at``,
      the time the last of the month's files was modified
    * :meth:`waiting`: incomplete months with the paths they wait for
    * :meth:`failures`: workbooks that could not be decoded, with the error
    """

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame):
        self.spark, self.root = spark, root
        month = F.replace(F.regexp_extract("path", MONTH_FOLDER, 1), F.lit("/"), F.lit("-"))
        self.expected = manifest.select("path", month.alias("month")).where("month <> ''").distinct()
        # An empty first batch, so that every table can be read from the start.
        for name, schema in TABLES.items():
            first = self._folder(name, -1) + ("/month=none" if name == "landed" else "")
            spark.createDataFrame([], schema).write.mode("ignore").parquet(first)

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def _table(self, name: str, *more: T.StructField) -> DataFrame:
        return self.spark.read.schema(T.StructType([*TABLES[name], BATCH, *more])).parquet(f"{self.root}/{name}")

    def _landed(self) -> DataFrame:
        return self._table("landed", MONTH)

    def sales(self) -> DataFrame:
        return self._table("sales").drop("batch_id")

    def failures(self) -> DataFrame:
        return self._table("failures").drop("batch_id")

    def waiting(self) -> DataFrame:
        absent = self.expected.join(self._landed().select("path"), "path", "left_anti")
        return absent.groupBy("month").agg(F.sort_array(F.collect_list("path")).alias("absent"))

    def take(self, files: DataFrame, batch_id: int) -> None:
        """Keep a batch of landed files and load the months they complete."""
        kept = files.select(*FILES.fieldNames()).join(self.expected, "path")
        kept.write.mode("overwrite").partitionBy("month").parquet(self._folder("landed", batch_id))
        landed = self._landed().where(F.col("batch_id") <= batch_id)
        times = landed.groupBy("path").agg(F.max("modification_time").alias("at"))
        released = self._table("released").where(F.col("batch_id") < batch_id)
        complete = (
            self.expected.join(released, "month", "left_anti")
            .join(times, "path", "left")
            .groupBy("month")
            .agg(F.max("at").alias("released_at"), F.count_if(F.col("at").isNull()).alias("absent"))
            .where("absent = 0")
            .select("month", "released_at")
            .persist()
        )
        # At most one value for each calendar month; only their files are read.
        months = [r.month for r in complete.select("month").collect()]
        newest = landed.where(F.col("month").isin(months)).groupBy("path").agg(
            F.max_by("content", F.struct("modification_time", "batch_id")).alias("content")
        )
        rows = xlsx.sheet_rows(landing.workbooks(newest)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            released_at = self.expected.join(complete, "month").select(F.col("path").alias("source_file"), "released_at")
            lines = xlsx.bind_sales(rows).join(released_at, "source_file").select(*SALES.fieldNames())
            lines.write.mode("overwrite").parquet(self._folder("sales", batch_id))
            xlsx.decode_failures(rows).write.mode("overwrite").parquet(self._folder("failures", batch_id))
            complete.select("month").write.mode("overwrite").parquet(self._folder("released", batch_id))
        finally:
            rows.unpersist()
            complete.unpersist()

    def start(self, files: DataFrame, checkpoint: str) -> StreamingQuery:
        """Follow a stream of landed files (``path``, ``modification_time``, ``content``)."""
        return (
            files.writeStream.foreachBatch(self.take)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
