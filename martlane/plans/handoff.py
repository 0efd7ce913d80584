"""Hand all fetched episodes over in one CSV file, and load such a file.

A record that doesn't parse is set aside with its line, column and raw value;
the others still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlane import schemas
from martlane.session import new_run_dir
from martlane.sources import api, csvfiles, largecsv, read_input
from martlane.sources.tables import TableStore

DB = "podcasts"


def write_handoff(records: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """Write text ``columns`` as one CSV file with a header, sorted by ``order``.

    Values stand in quotes, NULL is an empty field. Many tasks sort the
    records; one writes them, since they go into one file.
    """
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for c in columns]
    body = records.select(F.lit(1).alias("place"), *order, F.concat_ws(",", *quoted).alias("value"))
    header = records.sparkSession.range(1).select(F.lit(0).alias("place"), F.lit(",".join(columns)).alias("value"))
    lines = header.unionByName(body, allowMissingColumns=True).orderBy("place", *order)
    lines.select("value").coalesce(1).write.option("lineSep", "\n").text(path)


def load_handoff(store: TableStore, path: str) -> DataFrame:
    """Replace the episodes table with the records of a CSV file that parse.

    The others go to ``handoff_quarantine`` with line, column and raw value.
    Returns every record: ``record`` (from 1), ``line``, the episode columns,
    NULL where a value doesn't parse, and ``bad_column``, the first of these.
    """
    given = largecsv.read_records(store.spark, path).withColumn("raw", F.col("fields"))
    rows = csvfiles.typed(given, schemas.EPISODES)
    place = F.array_position(F.array(*map(F.lit, schemas.EPISODE_COLUMNS)), F.col("bad_column")).cast("int")
    bad = rows.where("bad_column is not null")
    store.overwrite(
        bad.select("record_no", "line", "bad_column", F.get("raw", place - 1).alias("value")), DB, "handoff_quarantine"
    )
    store.overwrite(rows.where("bad_column is null"), DB, "episodes", schemas.EPISODES)
    return rows.select(F.col("record_no").alias("record"), "line", *schemas.EPISODE_COLUMNS, "bad_column")


def episode_handoff_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write all fetched episode records into one CSV file, then load it."""
    pages, requests = (read_input(spark, folder, name) for name in ("api_pages", "api_requests"))
    path = new_run_dir(spark, "handoff")
    write_handoff(api.episode_texts(pages, requests), path, schemas.EPISODE_COLUMNS, ["page_id", "pos"])
    return load_handoff(TableStore(spark, new_run_dir(spark, "podcasts")), path)
