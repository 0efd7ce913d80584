"""API responses here are made up for the tests: page chains with retries, loops and breaks."""

import datetime as dt
import json

import pytest

from martlane.plans.podcasts import episode_records, snapshot_of
from martlane.sources import api

T0 = dt.datetime(2020, 1, 1)


def _page(page_id, rid, page_no, url, status, sec, body):
    return (page_id, rid, page_no, url, status, T0 + dt.timedelta(seconds=sec), body if isinstance(body, str) else json.dumps(body))


def _eps(items, nxt, total=None):
    return {"items": items, "next": nxt, "total": total}


def _ep(i, **kw):
    rec = {"id": f"e{i}", "name": f"t{i}", "description": "d", "release_date": "2020-01-01",
           "duration_ms": 1000, "language": "pt", "explicit": False, "type": "episode", "images": [{"u": 1}]}
    rec.update(kw)
    return rec


@pytest.fixture()
def recorded(spark):
    requests = spark.createDataFrame(
        [
            (1, "episodes", "u", None, "show1", 50, T0),
            (2, "episodes", "u", None, "show2", 50, T0),
            (3, "episodes", "u", None, "show3", 50, T0),
            (4, "episodes", "u", None, "show4", 50, T0),
            (5, "search", "u", "q", None, 50, T0),
        ],
        "request_id bigint, kind string, url string, q string, show_id string, page_limit bigint, requested_at timestamp",
    )
    pages = spark.createDataFrame(
        [
            # request 1: 429 then retry, two pages, ends
            _page(1, 1, 0, "a0", 429, 0, {"error": {"status": 429, "message": "slow down"}}),
            _page(2, 1, 0, "a0", 200, 1, _eps([_ep(1), _ep(2)], "a1", 3)),
            _page(3, 1, 1, "a1", 200, 2, _eps([_ep(3, duration_ms="7", release_date="2021")], "")),
            # request 2: last page links back to the first, which is fetched again
            _page(4, 2, 0, "b0", 200, 3, _eps([_ep(4)], "b1", 2)),
            _page(5, 2, 1, "b1", 200, 4, _eps([_ep(5)], "b0")),
            _page(6, 2, 2, "b0", 200, 5, _eps([_ep(4, description="edited")], "b1")),
            # request 3: chain cut by a 401
            _page(7, 3, 0, "c0", 200, 6, _eps([_ep(6, explicit="yes")], "c1", 9)),
            _page(8, 3, 1, "c1", 401, 7, "not json"),
            # request 4: no successful first page
            _page(9, 4, 0, "d0", 500, 8, {"error": {"message": "boom"}}),
            # search
            _page(10, 5, 0, "s0", 200, 9, {"shows": {"items": [{"id": "show1", "name": "S", "total_episodes": 3}]}}),
        ],
        "page_id bigint, request_id bigint, page_no bigint, url string, status bigint, fetched_at timestamp, body string",
    )
    return pages, requests


def test_chains_end_loop_break_none(spark, recorded):
    pages, requests = recorded
    links = api.episode_links(pages, requests)
    assert sorted(map(tuple, links.collect())) == sorted(
        map(tuple, api.response_links(api.episode_responses(pages, requests)).collect())
    )
    chains = api.follow_chains(spark, links)
    hops = sorted((r["request_id"], r["hop"], r["url"], r["page_id"], r["item_count"]) for r in chains.collect())
    assert hops == [(1, 0, "a0", 2, 2), (1, 1, "a1", 3, 1), (2, 0, "b0", 4, 1), (2, 1, "b1", 5, 1), (3, 0, "c0", 7, 1)]
    ends = {r["request_id"]: (r["ended"], r["stop_url"], r["pages"], r["items"], r["declared_total"])
            for r in api.chain_endings(chains, requests).collect()}
    assert ends == {1: ("end", None, 2, 3, 3), 2: ("loop", "b0", 2, 2, 2), 3: ("break", "c1", 1, 1, 9), 4: ("none", None, 0, 0, None)}


def test_long_chains_and_early_loops(spark):
    # Request 1 has 70 pages in a row; of request 2's 70 pages the third links back to the second.
    rows = [(r * 100 + k, r, k, f"u{k}", "u1" if r == 2 and k == 2 else f"u{k + 1}", T0, 1, 70) for r in (1, 2) for k in range(70)]
    links = spark.createDataFrame(
        rows,
        "page_id bigint, request_id bigint, page_no bigint, url string, next_url string, fetched_at timestamp, item_count bigint, declared_total bigint",
    )
    hops = sorted((r["request_id"], r["hop"], r["url"]) for r in api.follow_chains(spark, links).collect())
    assert hops == [(1, k, f"u{k}") for k in range(70)] + [(2, k, f"u{k}") for k in range(3)]


def test_snapshot_reads_each_url_once_and_quarantines(spark, recorded):
    pages, requests = recorded
    recs = episode_records(pages, requests)
    snap = sorted(r["id"] for r in snapshot_of(recs).collect())
    assert snap == ["e1", "e2", "e4", "e5"]
    bad = sorted((r["id"], r["reason"]) for r in recs.filter("reason IS NOT NULL").collect())
    assert bad == [("e3", "release_date"), ("e6", "explicit")]
    viol = sorted((r["id"], r["field"], r["raw"]) for r in api.field_violations(api.items(api.episode_responses(pages, requests))).collect())
    assert viol == [("e3", "duration_ms", '"7"'), ("e3", "release_date", '"2021"'), ("e6", "explicit", '"yes"')]
    early = sorted((r["id"], r["field"], r["raw"]) for r in api.episode_field_violations(pages, requests).collect())
    assert early == viol


def test_error_pages(spark, recorded):
    pages, requests = recorded
    got = {r["page_id"]: (r["status"], r["message"], r["retried"]) for r in api.error_pages(pages, requests).collect()}
    assert got == {1: (429, "slow down", True), 8: (401, None, False), 9: (500, "boom", False)}


def test_missing_items_array_is_an_error(spark):
    pages = spark.createDataFrame([(1, '{"no_items": []}')], "page_id bigint, body string")
    with pytest.raises(Exception, match="no"):
        api.items(pages).collect()
    empty = spark.createDataFrame([(1, '{"items": []}')], "page_id bigint, body string")
    assert api.items(empty).count() == 0


def test_fetch_pages_follows_next_and_retries(spark):
    # A fake API: each URL answers from this table; "p1" is rate-limited once.
    served = {
        "p0": [(200, json.dumps({"items": [1], "next": "p1"}))],
        "p1": [(429, "{}"), (200, json.dumps({"items": [2], "next": "p0"}))],
        "q0": [(200, json.dumps({"items": [], "next": None}))],
    }

    def fetch(url, headers):
        calls = fetch.calls.setdefault(url, 0)
        fetch.calls[url] = calls + 1
        answers = served[url]
        return answers[min(calls, len(answers) - 1)]

    fetch.calls = {}
    reqs = spark.createDataFrame([(1, "p0"), (2, "q0")], "request_id bigint, url string")
    out = api.fetch_pages(reqs, fetch, backoff_seconds=0.0).collect()
    got = sorted((r["request_id"], r["page_no"], r["url"], r["status"]) for r in out)
    assert got == [(1, 0, "p0", 200), (1, 1, "p1", 200), (1, 1, "p1", 429), (2, 0, "q0", 200)]


def test_fetch_pages_fails_on_an_unreadable_page(spark):
    reqs = spark.createDataFrame([(1, "p0")], "request_id bigint, url string")
    with pytest.raises(Exception, match="p0 is not a JSON object"):
        api.fetch_pages(reqs, lambda url, headers: (200, "<html>")).collect()


def test_live_run_stores_pages_then_builds_mentions(spark, scratch):
    from martlane.plans.podcasts import DB, run_podcasts_live
    from martlane.sources.tables import TableStore

    # A made-up API: one search page and a two-page episode listing.
    served = {
        "/search": {"shows": {"items": [{"id": "s1", "name": "Show", "total_episodes": 3}]}, "next": "/search2"},
        "/eps/0": _eps([_ep(1, name="Vila Ébano hoje"), _ep(2)], "/eps/1", 3),
        "/eps/1": _eps([_ep(3, name="Vila Ébano amanhã")], None, 3),
    }
    requests = spark.createDataFrame(
        [(1, "search", "/search", "q", None, 50, T0), (2, "episodes", "/eps/0", None, "s1", 50, T0)],
        "request_id bigint, kind string, url string, q string, show_id string, page_limit bigint, requested_at timestamp",
    )
    store = TableStore(spark, scratch)
    mentions = run_podcasts_live(store, requests, lambda url, headers: (200, json.dumps(served[url])))
    assert sorted(r["id"] for r in mentions.collect()) == ["e1", "e3"]
    assert store.open(DB, "api_pages").count() == 3
    assert [r["id"] for r in store.open(DB, "shows").collect()] == ["s1"]
