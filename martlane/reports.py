"""Reports of what a job could not use, stored in full."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from martlane.session import new_run_dir

log = logging.getLogger("martlane.reports")


def store_report(report: DataFrame, name: str) -> DataFrame:
    """Store every row of ``report`` as a table of its own below the shared
    folder, log how many there are and where, and return the stored rows."""
    spark, schema = report.sparkSession, report.schema
    path = new_run_dir(spark, f"report-{name}")
    report.write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    if n := stored.count():
        log.warning("%s: %d row(s), stored at %s", name, n, path)
    return stored
