"""Watch a running episode crawl and report each chain of pages once.

A chain is one episodes request and the pages that its ``next`` links lead to.
It closes when a page has no next link ('end'), links back to a page already
read ('loop'), or when no page of it has come for an hour ('timeout'). State
holds one row per open chain and is dropped with the report.

Time is that of the arriving pages. When a crawl has gone quiet, any later page
row, also one without a request, moves it on.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martlane.session import ship_once
from martlane.sources import api

PATIENCE_MICROS = 3_600_000_000
#: Pages may share a time with the last one of the batch before.
SLACK = "1 second"
STATE = "show_id string, awaited string, seen string, pages long, items long, last long"
REPORT = "request_id long, show_id string, ended string, pages long, items long, closed_micros long"
COLUMNS = ["request_id", "show_id", "ended", "pages", "items", "closed_at"]


def chain_events(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Openings of chains and arriving pages, with bodies reduced to link and item count."""
    opened = api.requests_of(requests, api.EPISODES).select(
        "request_id", F.unix_micros("requested_at").alias("micros"), F.lit(True).alias("opens"), "show_id"
    )
    ok = F.col("status") == api.OK
    body = pages.withColumn("_v", F.when(ok, F.try_parse_json("body")))
    arrived = body.select(
        "request_id", F.unix_micros("fetched_at").alias("micros"), F.lit(False).alias("opens"),
        F.col("fetched_at").alias("at"), "page_id", "page_no", "url", F.coalesce(ok, F.lit(False)).alias("ok"),
        F.try_variant_get("_v", "$.next", "string").alias("next_url"),
        F.coalesce(F.size(F.try_variant_get("_v", "$.items", "array<variant>")), F.lit(0)).alias("item_count"),
    )
    # An opening has no time of its own: a request made later than the pages
    # still to be read must not make them late.
    return arrived.unionByName(opened, allowMissingColumns=True).withWatermark("at", SLACK)


def _advance(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take one chain through the pages of a batch, in the order they were fetched."""
    chain = list(state.get) if state.exists else None
    ended = None
    events = pd.concat(list(frames)).sort_values(["opens", "micros", "page_id"], ascending=[False, True, True])
    for e in events.itertuples():
        if e.opens:
            chain = chain or [e.show_id, None, "[]", 0, 0, int(e.micros)]
            continue
        if chain is None:
            break
        _, awaited, seen, pages, items, last = chain
        if e.micros > last + PATIENCE_MICROS:
            ended = "timeout"
            break
        expected = e.url == awaited if pages else e.page_no == 0
        if not e.ok or not expected or e.micros < last:
            continue
        urls = [*json.loads(seen), e.url]
        onward = e.next_url if isinstance(e.next_url, str) else ""
        chain[1:] = onward, json.dumps(urls), pages + 1, items + int(e.item_count), int(e.micros)
        if not onward or onward in urls:
            ended = "loop" if onward else "end"
            break
    if chain is None:
        return
    show_id, _, _, pages, items, last = chain
    deadline = -(-(last + PATIENCE_MICROS) // 1000)
    if ended is None and (state.hasTimedOut or deadline < state.getCurrentWatermarkMs()):
        ended = "timeout"
    if ended is None:
        state.update(tuple(chain))
        state.setTimeoutTimestamp(max(deadline, state.getCurrentWatermarkMs() + 1))
        return
    if state.exists:
        state.remove()
    closed = last + (PATIENCE_MICROS if ended == "timeout" else 0)
    yield pd.DataFrame(
        {"request_id": [key[0]], "show_id": [show_id], "ended": [ended], "pages": [pages], "items": [items], "closed_micros": [closed]}
    )


def start_crawl_watch(requests: DataFrame, pages: DataFrame, reports: str, checkpoint: str) -> StreamingQuery:
    """Report closed chains to the folder ``reports`` as the stream ``pages`` arrives.

    ``requests`` is a stream too, so that requests made later are watched as
    well; a request must be there no later than its first page. Pages arrive
    in the order of ``fetched_at`` and ``page_id``; how they are cut into
    batches doesn't matter. Each batch writes its own folder, which a repeated
    batch replaces, so a restart neither loses nor repeats a report.
    """
    ship_once(pages.sparkSession)
    closed = (
        chain_events(requests, pages)
        .groupBy("request_id")
        .applyInPandasWithState(_advance, REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
        .withColumn("closed_at", F.timestamp_micros("closed_micros"))
        .select(*COLUMNS)
    )

    def report(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{reports}/batch_id={batch_id}")

    return (
        closed.writeStream.foreachBatch(report)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_reports(spark: SparkSession, reports: str) -> DataFrame:
    """All chains reported so far."""
    return spark.read.parquet(reports).select(*COLUMNS)
