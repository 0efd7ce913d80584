"""Streaming mentions: keep the mentions table current as API responses arrive.

API responses stream in; each successful episode page is joined to its
request (a static table), its items are typed and checked, and records that
do not fit go to a quarantine side output. Records whose title holds the
company phrase exactly update their episode: a stateful aggregation keeps,
per episode id, the copy with the latest (fetched_at, page_id, position),
and ``foreachBatch`` replaces those ids in the stored mentions table.
Replays rewrite the same rows and the checkpoint records consumed files, so
a restart neither loses nor repeats pages. State holds one row per matching
episode id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane import schemas
from martlane.functions.text import COMPANY_PHRASE, contains_phrase
from martlane.sources import api
from martlane.sources.tables import TableStore

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def stream_records(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed episode records of arriving successful episode pages."""
    eps = api.requests_of(requests, api.EPISODES).select("request_id")
    ok = pages.filter(F.col("status") == api.OK).join(eps, "request_id", "left_semi")
    return api.episode_values(api.items(ok.select("page_id", "fetched_at", "body")))


def start_mentions(
    pages: DataFrame,
    requests: DataFrame,
    store: TableStore,
    db: str,
    checkpoint: str,
    quarantine_dir: str,
    phrase: str = COMPANY_PHRASE,
    table: str = "mentions",
):
    """Start the mentions stream; returns (mentions query, quarantine query)."""
    recs = stream_records(pages, requests)
    cols = schemas.EPISODE_COLUMNS
    matching = recs.filter(F.col("reason").isNull() & F.col("id").isNotNull() & contains_phrase("name", phrase))
    latest = matching.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id", "pos")).alias("r")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*[F.col(f"r.{c}").alias(c) for c in cols])
        store.replace_rows(changed, db, table, schemas.EPISODES, ["id"])

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    q_mentions = (
        latest.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/mentions")
        .trigger(availableNow=True)
        .start()
    )
    q_quarantine = (
        recs.filter(F.col("reason").isNotNull())
        .select("page_id", "pos", "id", "reason")
        .writeStream.foreachBatch(quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return q_mentions, q_quarantine
