"""Crawls of page chains that can stop anywhere and go on from what is stored.

Responses are appended to a stored table round by round. Each round asks for
one URL per unfinished chain, so a stop loses no round that has been stored,
and what is stored tells where every chain goes on. Successes are never asked
for again: not those of an earlier run, and not the page that a chain loops
back to.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.session import shared_root
from martlane.sources import api
from martlane.sources.tables import TableStore

#: Stored responses, with the run and the round of it that asked for them.
CRAWLED = T.StructType(
    [*api.PAGES.fields, T.StructField("page_id", T.LongType()), T.StructField("run", T.StringType()), T.StructField("round", T.LongType())]
)
NEXT = ["request_id", "url", "page_no"]


def first_urls(requests: DataFrame) -> DataFrame:
    """Episode requests with the full URL of their first page as ``url``."""
    query = F.concat(F.lit("?offset=0&limit="), F.col("page_limit").cast("string"))
    return api.requests_of(requests, api.EPISODES).withColumn("url", F.concat("url", query))


def fetch_each(fetch: Callable[[str, dict], tuple[int, str]], headers: Callable[[], dict] | None = None, **options) -> Callable:
    """A way for :func:`resume_crawl` to ask a live API (see :func:`api.fetch_pages`)."""

    def ask(frontier: DataFrame) -> DataFrame:
        pages = api.fetch_pages(frontier, fetch, headers, max_pages=1, **options).drop("page_no")
        found = pages.join(frontier.select("request_id", "page_no"), "request_id")
        return found.withColumn("page_id", F.xxhash64("request_id", "url", "fetched_at"))

    return ask


def unfinished(chains: DataFrame, requests: DataFrame) -> DataFrame:
    """The URL that each broken or unstarted chain needs next."""
    endings = api.chain_endings(chains, requests).where("ended in ('break', 'none')")
    first = requests.select("request_id", F.col("url").alias("first_url"))
    return endings.join(first, "request_id").select(
        "request_id", F.coalesce("stop_url", "first_url").alias("url"), F.col("pages").alias("page_no")
    )


def resume_crawl(
    store: TableStore, db: str, table: str, requests: DataFrame, ask: Callable[[DataFrame], DataFrame], run: str
) -> tuple[DataFrame, DataFrame]:
    """Complete every episode chain in ``requests``, starting from the stored responses.

    ``requests`` has first-page URLs (:func:`first_urls`). ``ask(frontier)``
    answers rows of request_id, url and page_no (at most one per request) with
    responses of the CRAWLED columns up to ``page_id``, errors included. ``run``
    names this run; a URL that fails in it is left for the next one, and so is
    one without any answer.

    Returns the chains, hop by hop, with the run that stored each page, and how
    each chain ended (:func:`api.chain_endings`).
    """
    shared_root(store.spark)
    store.ensure(db, table, CRAWLED)
    last = store.open(db, table).where(F.col("run") == run).agg(F.max("round")).first()[0]
    turn = 0 if last is None else last + 1
    asked = None

    def new(urls: DataFrame) -> DataFrame:
        """Those of ``urls`` with neither a stored success nor a failure in this run."""
        stored = store.open(db, table).where((F.col("status") == api.OK) | (F.col("run") == run))
        left = urls.join(stored.select("request_id", "url"), ["request_id", "url"], "left_anti")
        return (left if asked is None else left.join(asked, ["request_id", "url"], "left_anti")).checkpoint()

    while True:
        # Chains are walked again only where the last rounds met stored pages.
        pages = store.open(db, table)
        chains = api.follow_chains(store.spark, api.episode_links(pages, requests)).checkpoint()
        frontier = new(unfinished(chains, requests).select(*NEXT))
        if frontier.isEmpty():
            break
        while not frontier.isEmpty():
            answers = ask(frontier).withColumn("run", F.lit(run)).withColumn("round", F.lit(turn).cast("long"))
            store.append(answers, db, table)
            own = frontier.select("request_id", "url")
            asked = (own if asked is None else asked.unionByName(own)).checkpoint()
            # Files of other rounds are skipped by their statistics.
            latest = store.open(db, table).where((F.col("run") == run) & (F.col("round") == turn) & (F.col("status") == api.OK))
            onward = api.response_links(latest).where("next_url <> ''")
            frontier = new(onward.select("request_id", F.col("next_url").alias("url"), (F.col("page_no") + 1).alias("page_no")).distinct())
            turn += 1
    runs = pages.select("request_id", "page_id", "run")
    return chains.join(runs, ["request_id", "page_id"]), api.chain_endings(chains, requests)
