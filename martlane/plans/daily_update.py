"""Keep an episodes table current by reading only the pages that hold something new.

Shows list their newest episodes first. So each show's pages are read from the
first on until one has nothing new, and the pages behind it are not requested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane import schemas
from martlane.plans.podcasts import DB, latest_per_id, quarantine_of, snapshot_of
from martlane.session import shared_root
from martlane.sources import api
from martlane.sources.crawl import NEXT
from martlane.sources.tables import TableStore

TABLE = "episodes_by_part"
PARTS = 64


def part_of(parts: int = PARTS):
    """The part of the stored table that an episode lies in."""
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def read_while_new(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], known: DataFrame) -> DataFrame:
    """The records of every page up to and including a show's first with nothing new.

    ``requests`` has first-page URLs and ``known`` the stored ids (column
    ``id``). ``ask`` answers rows of request_id, url and page_no with responses.
    A page has something new if an id on it is not known. Each round asks for
    one page per show.
    """
    shared_root(requests.sparkSession)
    frontier = requests.select("request_id", "url", F.lit(0).cast("long").alias("page_no")).checkpoint()
    asked, records = frontier.select("request_id", "url"), None
    while records is None or not frontier.isEmpty():
        pages = ask(frontier).where(F.col("status") == api.OK).checkpoint()
        read = api.episode_values(api.items(pages.select("page_id", "fetched_at", "body")))
        records = read if records is None else records.unionByName(read)
        new = snapshot_of(read).where("id is not null").join(known, "id", "left_anti").select("page_id").distinct()
        onward = api.response_links(pages).where("next_url <> ''").join(new, "page_id", "left_semi")
        after = onward.select("request_id", F.col("next_url").alias("url"), (F.col("page_no") + 1).alias("page_no"))
        frontier = after.join(asked, ["request_id", "url"], "left_anti").select(*NEXT).checkpoint()
        asked = asked.unionByName(frontier.select("request_id", "url"))
    return records


def update_episodes(
    store: TableStore, requests: DataFrame, ask: Callable[[DataFrame], DataFrame], parts: int = PARTS
) -> DataFrame:
    """Bring the stored episodes up to date and return them.

    Each record read replaces the stored row of its id whole, or is added; of
    several copies the one fetched last counts. Records that don't fit their
    types go to ``update_quarantine``. Only parts with a changed row are
    written, as one new version, so a failed update leaves the table as it was.
    ``page_id`` tells which page a row was taken from, NULL if it was kept.
    """
    stored = store.open_parts(DB, TABLE, schemas.EPISODES)
    records = read_while_new(requests, ask, stored.select("id")).checkpoint()
    store.overwrite(quarantine_of(records), DB, "update_quarantine")
    latest = latest_per_id(snapshot_of(records), [*schemas.EPISODE_COLUMNS, "page_id"]).checkpoint()
    changes = latest.select(*schemas.EPISODE_COLUMNS).exceptAll(stored)
    touched = [r.part for r in changes.select(part_of(parts).alias("part")).distinct().collect()]
    if touched:
        kept = store.open_parts(DB, TABLE, schemas.EPISODES, touched).join(latest, "id", "left_anti")
        read = latest.where(part_of(parts).isin(touched))
        changed = kept.unionByName(read.select(*schemas.EPISODE_COLUMNS))
        store.overwrite_parts(changed, DB, TABLE, part_of(parts))
    now = store.open_parts(DB, TABLE, schemas.EPISODES)
    return now.join(latest.select("id", "page_id"), "id", "left").select(*schemas.EPISODE_COLUMNS, "page_id")
