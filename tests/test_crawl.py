"""Restarted crawls over made-up page chains, stopped at different points."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from martlane.session import new_run_dir
from martlane.sources import api, crawl
from martlane.sources.tables import TableStore

# Chains by request: each page's next link. 'b' loops back, 'c' breaks at an error, 'd' never starts.
CHAINS = {1: ["a1", "a2", "a3", "a4", None], 2: ["b1", "b2", "b0"], 3: ["c1", "c2"], 4: []}
FAILS = {"c2", "d0"}
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PAGE_COLUMNS = "request_id long, page_no long, url string, status long, fetched_at timestamp, body string, page_id long"


def all_pages():
    rows = []
    for request, links in CHAINS.items():
        letter = "abcd"[request - 1]
        for k, after in enumerate(links):
            body = json.dumps({"items": [{"id": f"{letter}{k}"}], "next": after, "total": len(links)})
            rows.append((request, k, f"{letter}{k}", 200, START + dt.timedelta(seconds=len(rows)), body, len(rows)))
    for url in sorted(FAILS):
        rows.append(("abcd".index(url[0]) + 1, int(url[1]), url, 401, START + dt.timedelta(seconds=len(rows)), "{}", len(rows)))
    return rows


@pytest.fixture()
def requests(spark):
    rows = [(k, "episodes", f"{'abcd'[k - 1]}0", f"show{k}") for k in CHAINS]
    return spark.createDataFrame(rows, "request_id long, kind string, url string, show_id string")


# The last case stored later pages of a chain but not the ones between.
@pytest.mark.parametrize("stored", [[], ["a0", "a1", "b0", "b1", "c0"], ["a0", "a2", "a3", "b2"]])
def test_restart_completes_chains_and_asks_only_for_what_is_missing(spark, requests, stored):
    pages = spark.createDataFrame(all_pages(), PAGE_COLUMNS)
    store = TableStore(spark, new_run_dir(spark, "crawl-test"))
    store.ensure("db", "pages", crawl.CRAWLED)
    if stored:
        first = pages.where(F.col("url").isin(stored))
        store.append(first.withColumn("run", F.lit("first")).withColumn("round", F.lit(0)), "db", "pages")
    asked = []

    def ask(frontier):
        asked.extend(r.url for r in frontier.collect())
        return pages.join(frontier.select("request_id", "url"), ["request_id", "url"])

    chains, endings = crawl.resume_crawl(store, "db", "pages", requests, ask, "restart")
    found = {(r.request_id, r.hop): (r.url, r.run) for r in chains.collect()}
    reachable = {(k, n): f"{'abcd'[k - 1]}{n}" for k, links in CHAINS.items() for n in range(len(links))}
    assert found == {at: (url, "first" if url in stored else "restart") for at, url in reachable.items()}
    assert sorted(asked) == sorted((set(reachable.values()) | FAILS) - set(stored))
    assert {r.request_id: (r.ended, r.stop_url) for r in endings.collect()} == {
        1: ("end", None), 2: ("loop", "b0"), 3: ("break", "c2"), 4: ("none", None)
    }
    # Another run asks for the failed pages again, and for nothing else.
    asked.clear()
    crawl.resume_crawl(store, "db", "pages", requests, ask, "third")
    assert sorted(asked) == sorted(FAILS)


def test_live_answers_carry_the_place_in_their_chain(spark):
    frontier = spark.createDataFrame([(7, "u", 3)], "request_id long, url string, page_no long")
    row = crawl.fetch_each(lambda url, headers: (200, '{"next": "v", "items": []}'))(frontier).first()
    assert (row.request_id, row.page_no, row.url, row.status) == (7, 3, "u", api.OK)
    assert row.page_id is not None
