"""Property checks over generated inputs (made up by hypothesis for the tests)."""

import json
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F
from martlane.sources import api


def _fake_api(records, page_size):
    """A paged listing over ``records``: /p/<offset> serves page_size items."""

    def fetch(url, headers):
        offset = int(url.rsplit("/", 1)[1])
        items = records[offset : offset + page_size]
        nxt = f"/p/{offset + page_size}" if offset + page_size < len(records) else None
        return 200, json.dumps({"items": items, "next": nxt, "total": len(records)})

    return fetch


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 40), page_size=st.integers(1, 12))
def test_page_size_does_not_change_records(spark, n, page_size):
    records = [{"id": f"e{i}", "name": f"t{i}"} for i in range(n)]
    reqs = spark.createDataFrame([(1, "/p/0")], "request_id bigint, url string")
    pages = api.fetch_pages(reqs, _fake_api(records, page_size), backoff_seconds=0.0)
    ids = sorted(r["item"].toJson() for r in api.items(pages.withColumn("page_id", pages["page_no"])).collect())
    assert ids == sorted(json.dumps(r, separators=(",", ":")) for r in records)


text = st.text(alphabet=string.ascii_letters + ' ,"\n\r\\çÉ\t;', min_size=1, max_size=30)


def _merge_by_hand(target, source):
    """MERGE on id, updating qty: the brute-force version the operator must equal."""
    matches = {}
    for s in source:
        if s[0] is not None:
            matches.setdefault(s[0], []).append(s)
    if any(t[0] is not None and len(matches.get(t[0], [])) > 1 for t in target):
        return None
    target_ids = {t[0] for t in target if t[0] is not None}
    out = [(t[0], t[1], matches[t[0]][0][2]) if t[0] in matches else t for t in target]
    out += [s for s in source if s[0] is None or s[0] not in target_ids]
    return sorted(out, key=str)


row = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 9)))


@settings(max_examples=16, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=8), source=st.lists(row, max_size=6))
def test_upsert_equals_merge_by_hand(spark, target, source):
    from martlane.operators.upsert import as_duplicate_match, upsert

    schema = "id bigint, label string, qty bigint"
    t, s = spark.createDataFrame(target, schema), spark.createDataFrame(source, schema)
    merged = upsert(t, s, ["id"], ["qty"])
    want = _merge_by_hand(target, source)
    if want is None:
        try:
            merged.collect()
        except Exception as exc:
            assert as_duplicate_match(exc) is not None
        else:
            raise AssertionError("a duplicate match did not fail the merge")
    else:
        assert sorted(map(tuple, merged.collect()), key=str) == want


def _walk_by_hand(links, start):
    out, seen, url = [], set(), start
    while url is not None and url in links and url not in seen:
        seen.add(url)
        out.append(url)
        nxt = links[url]
        url = nxt if nxt else None
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 7), data=st.data())
def test_chain_walk_equals_walk_by_hand(spark, n, data):
    import datetime as dt

    urls = [f"u{i}" for i in range(n)]
    # each page links to another page, to an unknown URL (a break) or nowhere
    targets = st.one_of(st.sampled_from(urls), st.just("gone"), st.none(), st.just(""))
    links = {u: data.draw(targets) for u in urls}
    rows = [(i, 1, 0 if u == "u0" else i, u, links[u]) for i, u in enumerate(urls)]
    df = spark.createDataFrame(rows, "page_id bigint, request_id bigint, page_no bigint, url string, next_url string")
    df = df.withColumn("fetched_at", F.lit(dt.datetime(2020, 1, 1))).withColumn("item_count", F.lit(1).cast("bigint"))
    df = df.withColumn("declared_total", F.lit(None).cast("bigint"))
    chains = api.follow_chains(spark, df)
    got = [r["url"] for r in chains.orderBy("hop").collect()]
    assert got == _walk_by_hand(links, "u0")
    assert [r["hop"] for r in chains.orderBy("hop").collect()] == list(range(len(got)))
