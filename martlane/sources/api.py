"""Paged JSON API responses: fetching page chains and reading recorded ones.

Two inputs share one shape, a table of responses (request_id, page_no,
url, status, fetched_at, body) beside a table of requests (request_id,
kind, url, q, show_id, page_limit):

* :func:`fetch_pages` produces it live: one page chain per request row,
  chains running in parallel across partitions, each following ``next``
  until it ends, loops or fails;
* recorded responses (retries, repeated fetches, error pages) are read by
  the functions below, which choose one response per URL and follow the
  ``next`` links between them.

Bodies are parsed once into Spark variants; only small metadata (URL,
next link, item count) takes part in chain following.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane.functions import jsonfields as J
from martlane.session import shared_root, ship_once

OK = 200
SEARCH = "search"
EPISODES = "episodes"

PAGES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


# -- live fetching ------------------------------------------------------------
def fetch_pages(
    requests: DataFrame,
    fetch: Callable[[str, dict], tuple[int, str]],
    headers: Callable[[], dict] | None = None,
    next_field: str | None = "next",
    max_pages: int | None = None,
    partitions: int | None = None,
    retries: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Fetch one page chain per request row on executors.

    ``requests`` has request_id and url (the full first-page URL).
    ``fetch(url, headers)`` returns (status, body text); ``headers()`` is
    called per request so an expiring token is refreshed and never stored
    in a column. 429 and 5xx responses are retried with backoff; each
    response, retried ones included, is one output row. A chain follows
    ``next_field`` until it is null or empty, a URL repeats, a non-200
    response ends it, or ``max_pages`` pages were read (1 for a search). A
    200 response that is not a JSON object fails the job, since the rest of
    its chain would be lost. Requests are spread over ``partitions`` tasks
    (by default as many as the cluster runs at once), which caps the number
    of chains fetched at once; a task holds one response at a time.
    Persist or write the result before reusing it, or every action fetches
    again.
    """
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    src = requests.select("request_id", "url").repartition(tasks, "request_id")
    columns = PAGES.fieldNames()

    def next_url(url: str, body: str) -> str | None:
        try:
            return json.loads(body).get(next_field)
        except (TypeError, ValueError, AttributeError) as exc:
            raise ValueError(f"the response of {url} is not a JSON object") from exc

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rid, first in zip(pdf["request_id"], pdf["url"]):
                seen, url, page_no = set(), first, 0
                while url and url not in seen and (max_pages is None or page_no < max_pages):
                    seen.add(url)
                    for attempt in range(retries + 1):
                        status, body = fetch(url, headers() if headers else {})
                        yield pd.DataFrame([(rid, page_no, url, status, pd.Timestamp.now(tz="UTC"), body)], columns=columns)
                        if status == 429 or status >= 500:
                            time.sleep(backoff_seconds * (2**attempt))
                            continue
                        break
                    if status != OK or next_field is None:
                        break
                    url = next_url(url, body)
                    page_no += 1

    ship_once(src.sparkSession)
    return src.mapInPandas(run, PAGES)


# -- recorded responses -------------------------------------------------------
def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.filter(F.col("kind") == kind)


def _earliest_per(pages: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("fetched_at", "page_id")
    return pages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def search_first_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request, its earliest successful first-page response.

    Columns: request_id, page_no, url, body, page_id, fetched_at. Later
    pages are never read and error responses are skipped.
    """
    search = requests_of(requests, SEARCH).select("request_id")
    first = pages.filter((F.col("status") == OK) & (F.col("page_no") == 0)).join(search, "request_id", "left_semi")
    return _earliest_per(first, ["request_id"]).select("request_id", "page_no", "url", "body", "page_id", "fetched_at")


def searches_without_first_page(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Search requests that have no successful first page."""
    return requests_of(requests, SEARCH).join(search_first_pages(pages, requests), "request_id", "left_anti")


def episode_responses(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per episode request and URL, its earliest successful response.

    Retries and a chain that loops back to a page are read once. Columns:
    request_id, show_id, url, page_no, page_id, fetched_at, body.
    """
    eps = requests_of(requests, EPISODES).select("request_id", "show_id")
    ok = pages.filter(F.col("status") == OK).join(eps, "request_id")
    return _earliest_per(ok, ["request_id", "url"]).select(
        "request_id", "show_id", "url", "page_no", "page_id", "fetched_at", "body"
    )


def response_links(responses: DataFrame) -> DataFrame:
    """Chain metadata of each response: next link, item count, declared total."""
    keep = ["request_id", "url", "page_no", "page_id", "fetched_at"]
    # Parsed once into its own column; the three fields read it.
    parsed = responses.select(*keep, F.parse_json("body").alias("_v"))
    v = F.col("_v")
    return parsed.select(
        *keep,
        F.try_variant_get(v, "$.next", "string").alias("next_url"),
        F.size(F.try_variant_get(v, "$.items", "array<variant>")).cast("bigint").alias("item_count"),
        F.try_variant_get(v, "$.total", "bigint").alias("declared_total"),
    )


def episode_links(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Chain metadata of each episode request's chosen responses.

    Same rows as ``response_links(episode_responses(...))``, but the next
    link, item count and declared total are read from each body before the
    shuffle that picks each URL's earliest response, so that shuffle moves
    a few narrow columns instead of whole bodies.
    """
    # An inner join stays above the step that reads the bodies; a semi join
    # would be pushed below it and shuffle them.
    eps = requests_of(requests, EPISODES).select("request_id").distinct()
    links = response_links(pages.filter(F.col("status") == OK)).join(eps, "request_id")
    return _earliest_per(links, ["request_id", "url"])


def follow_chains(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Walk each request's chain from its first page along ``next`` links.

    Hop 0 is the response for page_no 0 (the earliest such, ties by smaller
    page_id); each hop follows ``next_url`` to that URL's response in the
    same request. A chain stops when the link is null or empty, the URL was
    already visited (a loop) or has no response (a break).

    All chains are walked at once by doubling: each round joins the responses
    visited so far with jumps as long as the stretch they cover, then doubles
    the jumps. A chain of n pages takes about log2(n) rounds, also when it
    loops, since a round that finds no new URL is the last. Only URLs and hop
    numbers are shuffled, and each round's tables are checkpointed.

    Columns: request_id, hop, url, page_id, item_count, next_url,
    declared_total.
    """
    shared_root(spark)
    links = links.checkpoint()
    here, there = ["request_id", "url"], ["request_id", "to"]
    answered = links.select("request_id", F.col("url").alias("to"))
    jumps = links.where("next_url <> ''").select(*here, F.col("next_url").alias("to")).join(answered, there, "left_semi")
    starts = _earliest_per(links.where("page_no = 0 and request_id is not null"), ["request_id"])
    visited = starts.select(*here, F.lit(0).cast("bigint").alias("hop")).checkpoint()
    reach, known, found = 1, -1, visited.count()
    while found > known:
        further = visited.join(jumps, here).select("request_id", F.col("to").alias("url"), (F.col("hop") + reach).alias("hop"))
        visited = visited.unionByName(further).groupBy(*here).agg(F.min("hop").alias("hop")).checkpoint()
        onward = jumps.select("request_id", F.col("url").alias("to"), F.col("to").alias("end"))
        jumps = jumps.join(onward, there).select(*here, F.col("end").alias("to")).checkpoint()
        reach, known, found = 2 * reach, found, visited.count()
    same = (F.col("v.request_id") == F.col("l.request_id")) & F.col("v.url").eqNullSafe(F.col("l.url"))
    return visited.alias("v").join(links.alias("l"), same).select(
        "l.request_id", "v.hop", "l.url", "l.page_id", "l.item_count", "l.next_url", "l.declared_total"
    )


def chain_endings(chains: DataFrame, requests: DataFrame) -> DataFrame:
    """Per episode request: pages, items, declared total, how the chain ended.

    ended is 'end' (next null or empty), 'loop' (next already visited),
    'break' (no successful response for next) or 'none' (no successful
    first page); stop_url is the link that was not followed.
    """
    per = chains.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("item_count").alias("items"),
        F.max_by("next_url", "hop").alias("stop_url"),
        F.first(F.when(F.col("hop") == 0, F.col("declared_total")), ignorenulls=True).alias("declared_total"),
    )
    visited = chains.select("request_id", F.col("url").alias("stop_url"), F.lit(True).alias("_seen"))
    per = per.join(visited, ["request_id", "stop_url"], "left")
    ended = (
        F.when(F.col("stop_url").isNull() | (F.col("stop_url") == ""), "end")
        .when(F.col("_seen"), "loop")
        .otherwise("break")
    )
    eps = requests_of(requests, EPISODES).select("request_id", "show_id")
    out = eps.join(per.withColumn("ended", ended), "request_id", "left")
    return out.select(
        "request_id",
        "show_id",
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        "declared_total",
        F.coalesce("ended", F.lit("none")).alias("ended"),
        F.when(F.col("ended").isin("loop", "break"), F.col("stop_url")).alias("stop_url"),
    )


def chain_anomalies(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Episode requests whose recorded chain hit an error page or looped back.

    One aggregation over the responses: a request is reported when it has a
    non-200 response, or fetched one URL successfully at two different
    positions of the chain (the last page linked back to an earlier one).
    """
    eps = requests_of(requests, EPISODES).select("request_id")
    per_url = (
        pages.join(eps, "request_id", "left_semi")
        .groupBy("request_id", "url")
        .agg(
            F.count(F.when(F.col("status") != OK, F.lit(1))).alias("errors"),
            F.countDistinct(F.when(F.col("status") == OK, F.col("page_no"))).alias("positions"),
        )
    )
    return (
        per_url.groupBy("request_id")
        .agg(F.sum("errors").alias("error_pages"), F.max("positions").alias("max_positions"))
        .filter((F.col("error_pages") > 0) | (F.col("max_positions") > 1))
        .select("request_id", "error_pages", (F.col("max_positions") > 1).alias("loops_back"))
    )


def error_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Every non-200 response with its error message and whether it was retried.

    retried is true when the same request later got a 200 for the same URL.
    """
    v = F.try_parse_json("body")
    errors = pages.filter(F.col("status") != OK).join(requests.select("request_id", "kind"), "request_id", "left")
    later_ok = pages.filter(F.col("status") == OK).groupBy("request_id", "url").agg(F.max("fetched_at").alias("_last_ok"))
    out = errors.join(later_ok, ["request_id", "url"], "left")
    return out.select(
        "page_id",
        "request_id",
        "kind",
        "page_no",
        "url",
        "status",
        F.try_variant_get(v, "$.error.message", "string").alias("message"),
        F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("retried"),
    )


# -- records ----------------------------------------------------------------
EPISODE_FIELDS = ("id", "name", "description", "release_date", "duration_ms", "language", "explicit", "type")


def items(responses: DataFrame, path: str = "$.items", strict: bool = True) -> DataFrame:
    """One row per element of the array at ``path`` in each body, with ``pos``.

    With ``strict``, a body without that array fails the job (an empty
    array gives no rows). Other columns of ``responses`` except body are kept.
    """
    keep = [c for c in responses.columns if c != "body"]
    # Parse once into its own column; the check and the explode both read it.
    parsed = responses.select(*keep, F.try_variant_get(F.parse_json("body"), path, "array<variant>").alias("_items"))
    arr = F.col("_items")
    if strict:
        # Checked inside the generator's input, not in a filter: the
        # optimiser may push a filter below earlier joins onto rows this
        # step never receives, while the generator input is evaluated only
        # on its own rows and cannot be pruned.
        msg = F.concat(F.lit(f"response has no {path} array: page "), F.col("page_id").cast("string"))
        arr = F.when(arr.isNull(), F.raise_error(msg)).otherwise(arr)
    exploded = parsed.select(*keep, F.posexplode(arr).alias("pos", "item"))
    return exploded.withColumn("pos", F.col("pos").cast("bigint"))


def episode_values(item_rows: DataFrame) -> DataFrame:
    """Typed episode columns and a fit check for each item.

    A record fits when release_date is NULL or a valid YYYY-MM-DD date,
    duration_ms NULL or a JSON integer, and explicit NULL or a JSON boolean.
    reason names the first field that does not fit.
    """
    keep = [c for c in item_rows.columns if c != "item"]
    return item_rows.select(*keep, _typed_item(F.col("item")).alias("_typed")).select(*keep, "_typed.*")


def _typed_item(it: Column) -> Column:
    """One item's episode fields, typed, with the first field that does not fit."""
    reason = (
        F.when(~J.date_fits(it, "release_date"), F.lit("release_date"))
        .when(~J.integer_fits(it, "duration_ms"), F.lit("duration_ms"))
        .when(~J.boolean_fits(it, "explicit"), F.lit("explicit"))
    )
    return F.struct(
        J.text_field(it, "id").alias("id"),
        J.text_field(it, "name").alias("name"),
        J.text_field(it, "description").alias("description"),
        J.date_field(it, "release_date").alias("release_date"),
        J.integer_field(it, "duration_ms").alias("duration_ms"),
        J.text_field(it, "language").alias("language"),
        J.boolean_field(it, "explicit").alias("explicit"),
        J.text_field(it, "type").alias("type"),
        reason.alias("reason"),
    )


def _reduced(pages: DataFrame, meta: list[str], step: Callable[..., Column]) -> DataFrame:
    """Successful responses with ``step`` of each item in place of the body.

    ``_items`` is NULL for a body without an items array, as searches have.
    """
    found = F.try_variant_get(F.try_parse_json("body"), "$.items", "array<variant>")
    return pages.filter(F.col("status") == OK).select(*meta, F.transform(found, step).alias("_items"))


def _present(column: str) -> Column:
    """The array, or an error that names the page when there is none."""
    msg = F.concat(F.lit("response has no $.items array: page "), F.col("page_id").cast("string"))
    return F.when(F.col(column).isNull(), F.raise_error(msg)).otherwise(F.col(column))


def episode_records(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed episode records of each request's chosen responses.

    Same rows as ``episode_values(items(episode_responses(...)))``, planned
    so that bodies are parsed and reduced to the eight typed fields per item
    *before* the shuffle that picks each URL's earliest response: the
    exchange carries compact records, not whole bodies with their nested
    extras. Columns: request_id, show_id, url, page_no, page_id, fetched_at,
    pos, the eight episode columns and reason.
    """
    eps = requests_of(requests, EPISODES).select("request_id", "show_id")
    compact = _reduced(pages, ["request_id", "url", "page_no", "page_id", "fetched_at"], _typed_item)
    chosen = _earliest_per(compact.join(eps, "request_id"), ["request_id", "url"])
    out = chosen.select(
        "request_id", "show_id", "url", "page_no", "page_id", "fetched_at",
        F.posexplode(_present("_items")).alias("pos", "r"),
    )
    return out.select(
        "request_id", "show_id", "url", "page_no", "page_id", "fetched_at",
        F.col("pos").cast("bigint").alias("pos"), "r.*",
    )


def episode_texts(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """The chosen responses' records as text: page_id, pos and the eight episode
    fields, strings as they are, other values as JSON, missing ones NULL."""

    def texts(it: Column) -> Column:
        # A string's text is what it says; of anything else it is the JSON.
        plain = lambda name: F.when(J.json_type(J.field(it, name)) == "STRING", F.try_variant_get(J.field(it, name), "$", "string"))
        return F.struct(*(F.coalesce(plain(name), J.raw_json(it, name)).alias(name) for name in EPISODE_FIELDS))

    eps = requests_of(requests, EPISODES).select("request_id").distinct()
    compact = _reduced(pages, ["request_id", "url", "page_id", "fetched_at"], texts)
    chosen = _earliest_per(compact.join(eps, "request_id"), ["request_id", "url"])
    return chosen.select("page_id", F.posexplode(_present("_items")).alias("pos", "r")).select("page_id", "pos", "r.*")


def _violations_of(it: Column, pos: Column) -> Column:
    """The fields of one item that do not fit, as (pos, id, field, raw) structs."""
    checks = [
        ("release_date", J.date_fits(it, "release_date")),
        ("duration_ms", J.integer_fits(it, "duration_ms")),
        ("explicit", J.boolean_fits(it, "explicit")),
    ]
    found = F.array(
        *[
            F.when(
                ~ok,
                F.struct(
                    pos.cast("bigint").alias("pos"),
                    J.text_field(it, "id").alias("id"),
                    F.lit(name).alias("field"),
                    J.raw_json(it, name).alias("raw"),
                ),
            )
            for name, ok in checks
        ]
    )
    return F.filter(found, lambda x: x.isNotNull())


def episode_field_violations(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Fields of the chosen responses' records that do not fit their types.

    Same rows as ``field_violations(items(episode_responses(...)))``; each
    page's violations are found before the shuffle that picks each URL's
    earliest response, so that shuffle carries only them. Columns: page_id,
    pos, id, field, raw (the field's JSON text).
    """
    eps = requests_of(requests, EPISODES).select("request_id").distinct()
    compact = _reduced(pages, ["request_id", "url", "page_id", "fetched_at"], lambda it, i: _violations_of(it, i))
    chosen = _earliest_per(compact.join(eps, "request_id"), ["request_id", "url"])
    return chosen.select("page_id", F.explode(F.flatten(_present("_items"))).alias("v")).select(
        "page_id", "v.pos", "v.id", "v.field", "v.raw"
    )


def field_violations(item_rows: DataFrame) -> DataFrame:
    """One row per field of each item that does not fit its declared type."""
    bad = _violations_of(F.col("item"), F.col("pos"))
    return item_rows.select("page_id", F.explode(bad).alias("v")).select("page_id", "v.pos", "v.id", "v.field", "v.raw")
