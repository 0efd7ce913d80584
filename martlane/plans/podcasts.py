"""Podcast jobs over recorded API responses (``api_pages``, ``api_requests``).

The show snapshot comes from each search's first successful first page;
the episode snapshot from every episode request's successful responses,
each URL read once. Records that do not fit the declared types go to a
quarantine table instead of the snapshot. Mentions are the snapshot rows
whose title holds the company phrase exactly, merged into the mentions
table by episode id.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlane import schemas
from martlane.functions import jsonfields as J
from martlane.functions.keys import month_start
from martlane.functions.text import COMPANY_PHRASE, contains_folded, contains_phrase
from martlane.operators.analytics import DISTINCT_RSD, QUANTILE_ACCURACY
from martlane.operators.phrases import find_phrases
from martlane.operators.transforms import filter_like, flatten_structs, select_columns, union_by_name
from martlane.plans.marts import merge_into_table
from martlane.reports import store_report
from martlane.session import new_run_dir
from martlane.sources import api, read_input
from martlane.sources.csvfiles import read_csv, write_csv
from martlane.sources.tables import TableStore

log = logging.getLogger("martlane.podcasts")

DB = "podcasts"
EP = schemas.EPISODE_COLUMNS


def _recorded(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "api_pages"), read_input(spark, folder, "api_requests")


# -- building blocks ------------------------------------------------------------
def episode_records(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Every episode record of the chosen responses, typed, with its fit check.

    Columns: request_id, show_id, url, page_no, page_id, fetched_at, pos,
    the eight episode columns and reason (NULL when the record fits).
    """
    return api.episode_records(pages, requests)


def snapshot_of(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def quarantine_of(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNotNull()).select("page_id", "pos", "id", "reason")


def show_records(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Show records of each search's first page, with page_id, fetched_at and pos."""
    rows = api.items(api.search_first_pages(pages, requests), "$.shows.items")
    it = F.col("item")
    return rows.select(
        "request_id",
        "page_id",
        "fetched_at",
        "pos",
        J.text_field(it, "name").alias("name"),
        J.text_field(it, "description").alias("description"),
        J.text_field(it, "id").alias("id"),
        J.integer_field(it, "total_episodes").alias("total_episodes"),
    )


def latest_per_id(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per non-NULL id: the copy with the latest fetched_at, then larger
    page_id, then larger position. ``max_by`` combines partially before the
    shuffle, so an id repeated across many pages is reduced inside tasks."""
    order = F.struct("fetched_at", "page_id", "pos")
    chosen = F.max_by(F.struct(*columns, "fetched_at"), order).alias("r")
    return (
        records.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(chosen, F.count(F.lit(1)).alias("_copies"))
        .select("id", *[F.col(f"r.{c}").alias(c) for c in columns if c != "id"], F.col("r.fetched_at").alias("fetched_at"), "_copies")
    )


def filter_title(episodes: DataFrame, phrase: str = COMPANY_PHRASE) -> DataFrame:
    """Rows whose name holds ``phrase`` exactly; NULL names never match."""
    return filter_like(episodes, "name", phrase)


def _report_chains(pages: DataFrame, requests: DataFrame) -> None:
    """Store the episode requests whose chain hit an error page or looped back."""
    store_report(api.chain_anomalies(pages, requests), "episode_chain_anomalies")


# -- scans ------------------------------------------------------------------
def api_search_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each search request's first successful first-page response."""
    pages, requests = _recorded(spark, folder)
    store_report(api.searches_without_first_page(pages, requests), "searches_without_first_page")
    return api.search_first_pages(pages, requests).select("request_id", "page_no", "url", "body")


def api_paged_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each episode request's chain of responses along next links."""
    pages, requests = _recorded(spark, folder)
    chains = api.follow_chains(spark, api.episode_links(pages, requests))
    endings = api.chain_endings(chains, requests).filter(F.col("ended").isin("loop", "break"))
    store_report(endings, "unfinished_chains")
    return chains.select("request_id", "hop", "url", "page_id", "item_count")


def page_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per episode request: how its chain ended and whether it was complete."""
    pages, requests = _recorded(spark, folder)
    chains = api.follow_chains(spark, api.episode_links(pages, requests))
    e = api.chain_endings(chains, requests)
    complete = F.col("ended").isin("end", "loop") & F.coalesce(F.col("items") == F.col("declared_total"), F.lit(False))
    return e.select("request_id", "show_id", "pages", "items", "declared_total", "ended", complete.alias("complete"))


def api_error_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-success response with its status, message and whether it was retried."""
    return api.error_pages(*_recorded(spark, folder))


def json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every successful episode response, repeated fetches included."""
    pages, requests = _recorded(spark, folder)
    eps = api.requests_of(requests, api.EPISODES).select("request_id")
    ok = pages.filter(F.col("status") == api.OK).join(eps, "request_id", "left_semi")
    it = F.col("item")
    rd = J.field(it, "release_date")
    release_text = F.when(J.json_type(rd) == "STRING", F.try_variant_get(rd, "$", "string")).otherwise(
        J.raw_json(it, "release_date")
    )
    return api.items(ok.select("page_id", "body")).select(
        "page_id",
        "pos",
        J.text_field(it, "id").alias("id"),
        J.text_field(it, "name").alias("name"),
        release_text.alias("release_date_text"),
        J.raw_json(it, "duration_ms").alias("duration_text"),
    )


EPISODE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
        T.StructField("show", T.StructType([T.StructField("id", T.StringType())])),
        T.StructField(
            "images",
            T.ArrayType(
                T.StructType(
                    [T.StructField("height", T.LongType()), T.StructField("url", T.StringType()), T.StructField("width", T.LongType())]
                )
            ),
        ),
    ]
)

EPISODE_ITEM_COLUMNS = ["page_id", "pos", "id", "name", "type", "external_urls.web", "show.id", "images"]


def episode_items_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Episode records with their nested objects flattened into dotted columns.

    Each record of the chosen responses is read with a declared nested
    schema, nested objects (external links, the owning show) become
    ``external_urls.web`` and ``show.id``, and the images array stays an
    array. Useful to link episodes to shows by the id the API embeds.
    """
    pages, requests = _recorded(spark, folder)
    rows = api.items(api.episode_responses(pages, requests))
    typed = F.try_variant_get("item", "$", EPISODE_ITEM_SCHEMA.simpleString())
    nested = rows.select("page_id", "pos", typed.alias("r")).select("page_id", "pos", "r.*")
    return select_columns(flatten_structs(nested), EPISODE_ITEM_COLUMNS)


def episode_field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Episode record fields that do not fit their declared types, with raw JSON."""
    return api.episode_field_violations(*_recorded(spark, folder))


# -- snapshots ------------------------------------------------------------------
def write_shows(store: TableStore, pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace the shows table with one row per show record returned."""
    store_report(api.error_pages(pages, requests).filter(F.col("kind") == api.SEARCH), "search_error_pages")
    return store.overwrite(show_records(pages, requests).select(*schemas.SHOW_COLUMNS), DB, "shows", schemas.SHOWS)


def write_episodes(store: TableStore, pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Replace the episodes table; store non-fitting records in quarantine.

    Records are parsed once and written to a staging table, from which both
    the snapshot and the quarantine are written.
    """
    _report_chains(pages, requests)
    records = episode_records(pages, requests)
    staged = store.overwrite(records, DB, "episode_records_staging")
    store.overwrite(quarantine_of(staged), DB, "episodes_quarantine")
    return store.overwrite(snapshot_of(staged).select(*EP), DB, "episodes", schemas.EPISODES)


def shows_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the shows table from the recorded search responses."""
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    return write_shows(store, *_recorded(spark, folder))


def episodes_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the episodes table from the recorded episode-page chains."""
    pages, requests = _recorded(spark, folder)
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    return write_episodes(store, pages, requests)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Store the episode snapshot, then replace it with the English episodes only."""
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    pages, requests = _recorded(spark, folder)
    write_episodes(store, pages, requests)
    current = store.open(DB, "episodes")
    store.overwrite(current.filter(F.col("language") == "en"), DB, "episodes")
    return TableStore(spark.newSession(), store.root).open(DB, "episodes")


# -- episode reports ----------------------------------------------------------------
def _records(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_of(episode_records(*_recorded(spark, folder)))


def episode_dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per episode id, the most recently fetched copy winning."""
    return latest_per_id(_records(spark, folder), EP).drop("_copies")


def shows_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per show id from the latest search response, with its appearances."""
    cols = ["id", "name", "description", "total_episodes"]
    out = latest_per_id(show_records(*_recorded(spark, folder)), cols)
    return out.select(*cols, F.col("_copies").alias("appearances"))


def episode_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of episode length per language."""
    latest = episode_dedup_latest(spark, folder).filter(F.col("duration_ms").isNotNull())
    q = F.percentile_approx("duration_ms", [0.5, 0.9], QUANTILE_ACCURACY)
    return latest.groupBy("language").agg(F.count(F.lit(1)).alias("episodes"), q.alias("q")).select(
        "language", "episodes", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms")
    )


def episodes_per_language_month(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes and total length by language and release month."""
    latest = episode_dedup_latest(spark, folder).filter(F.col("release_date").isNotNull())
    return latest.groupBy("language", month_start("release_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("duration_ms").alias("duration_ms")
    )


def approx_distinct_episodes_per_show(spark: SparkSession, folder: str) -> DataFrame:
    """Records and approximate distinct episode ids fetched per show."""
    recs = _records(spark, folder).filter(F.col("id").isNotNull())
    return recs.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("episodes"),
    )


def show_episode_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Declared episode count per show against distinct episodes fetched."""
    pages, requests = _recorded(spark, folder)
    shows = (
        show_records(pages, requests)
        .filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("show_id"))
        .agg(F.max("total_episodes").alias("declared"))
    )
    fetched = (
        snapshot_of(episode_records(pages, requests))
        .filter(F.col("id").isNotNull())
        .select("show_id", "id")
        .distinct()
        .groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("fetched"))
    )
    out = shows.join(fetched, "show_id", "left")
    f = F.coalesce("fetched", F.lit(0)).cast("bigint")
    return out.select("show_id", "declared", f.alias("fetched"), (F.col("declared") - f).alias("gap"))


# -- phrase filter and mentions ----------------------------------------------------
def title_phrase_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose title holds the company phrase exactly."""
    return filter_title(_records(spark, folder).select(*EP))


def title_phrase_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes naming the phrase only in a form the exact filter misses."""
    latest = episode_dedup_latest(spark, folder)
    exact = F.coalesce(contains_phrase("name", COMPANY_PHRASE), F.lit(False))
    out = latest.select(
        "id",
        "name",
        exact.alias("exact"),
        contains_folded("name", COMPANY_PHRASE).alias("folded"),
        contains_folded("description", COMPANY_PHRASE).alias("in_description"),
    )
    return out.filter(~F.col("exact") & (F.col("folded") | F.col("in_description")))


def episodes_naming_shows(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes whose title contains a show's name, for all shows at once."""
    names = show_records(*_recorded(spark, folder)).select("name")
    titles = episode_dedup_latest(spark, folder).select("id", F.col("name").alias("title"))
    return find_phrases(titles, "title", names).select(F.col("phrase").alias("show_name"), "id", "title")


def mentions_by_show(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes naming the company phrase, per show and release month.

    Snapshot records whose title holds the phrase exactly, tied to a show by
    their request's show id; per (show_id, month_start): distinct episode
    ids and their total length (each id counted once, from its latest
    copy). Undated episodes form a NULL month.
    """
    recs = filter_title(_records(spark, folder)).filter(F.col("id").isNotNull())
    latest = recs.groupBy("show_id", "id").agg(
        F.max_by(F.struct("release_date", "duration_ms"), F.struct("fetched_at", "page_id", "pos")).alias("r")
    )
    return latest.groupBy("show_id", month_start("r.release_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("r.duration_ms").alias("duration_ms")
    )


def stale_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Saved mentions a refresh keeps unchanged: no longer served or no longer matching.

    The snapshot is reduced in one aggregation to one row per served id with
    a flag for whether any copy still matches, then joined to the saved rows.
    """
    saved = read_input(spark, folder, "saved_mentions").filter(F.col("id").isNotNull())
    snap = _records(spark, folder).filter(F.col("id").isNotNull())
    served = snap.groupBy("id").agg(
        F.bool_or(F.coalesce(contains_phrase("name", COMPANY_PHRASE), F.lit(False))).alias("_matching")
    )
    out = saved.join(served, "id", "left").filter(~F.coalesce(F.col("_matching"), F.lit(False)))
    reason = F.when(F.col("_matching").isNull(), "not_served").otherwise("no_longer_matches")
    return out.select("id", "name", reason.alias("reason"))


def refresh_mentions(store: TableStore, episodes: DataFrame, phrase: str = COMPANY_PHRASE) -> str | None:
    """Merge the episodes whose title holds ``phrase`` into the mentions table.

    The table is created if absent. Returns the conflicting id when the merge
    fails on a duplicate match; the table then keeps its previous rows.
    """
    return merge_into_table(store, DB, "mentions", schemas.EPISODES, filter_title(episodes, phrase), ["id"])


def _seeded_mentions(spark: SparkSession, folder: str) -> TableStore:
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    store.overwrite(read_input(spark, folder, "saved_mentions"), DB, "mentions", schemas.EPISODES)
    return store


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all snapshot rows into the saved mentions by id, replacing every field."""
    store = _seeded_mentions(spark, folder)
    snap = _records(spark, folder).select(*EP)
    merge_into_table(store, DB, "mentions", schemas.EPISODES, snap, ["id"])
    return store.open(DB, "mentions")


def episode_mentions_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the phrase-matching snapshot rows into the saved mentions table."""
    store = _seeded_mentions(spark, folder)
    refresh_mentions(store, _records(spark, folder).select(*EP))
    return store.open(DB, "mentions")


def run_podcasts(store: TableStore, pages: DataFrame, requests: DataFrame, phrase: str = COMPANY_PHRASE) -> DataFrame:
    """Snapshot shows and episodes, then refresh mentions from the new episodes."""
    write_shows(store, pages, requests)
    episodes = write_episodes(store, pages, requests)
    key = refresh_mentions(store, episodes, phrase)
    if key is not None:
        log.warning("mentions refresh failed on id %s; mentions keep their previous rows", key)
    return store.open(DB, "mentions")


def run_podcasts_live(
    store: TableStore,
    requests: DataFrame,
    fetch,
    headers=None,
    phrase: str = COMPANY_PHRASE,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every request's pages, store them, then run the podcast job on them.

    Search requests read their first page only; episode requests follow
    ``next`` links. The responses are written as the raw ``api_pages``
    table first (with a page id), so later steps never fetch again.
    """
    search = api.requests_of(requests, api.SEARCH)
    episodes = api.requests_of(requests, api.EPISODES)
    fetched = api.fetch_pages(search, fetch, headers, max_pages=1, partitions=partitions).unionByName(
        api.fetch_pages(episodes, fetch, headers, partitions=partitions)
    )
    pages = fetched.withColumn("page_id", F.monotonically_increasing_id())
    stored = store.overwrite(pages, DB, "api_pages")
    return run_podcasts(store, stored, requests, phrase)


def podcast_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """The full podcast job from an empty start; returns the mentions table."""
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    return run_podcasts(store, *_recorded(spark, folder))


def podcast_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The full podcast job twice over the same responses; returns mentions after the second."""
    store = TableStore(spark, new_run_dir(spark, "podcasts"))
    pages, requests = _recorded(spark, folder)
    run_podcasts(store, pages, requests)
    return run_podcasts(store, pages, requests)


# -- exports ------------------------------------------------------------------------
def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the episode snapshot as CSV, then read it back with the same schema."""
    path = new_run_dir(spark, "episodes-csv")
    write_csv(_records(spark, folder).select(*EP), path)
    return read_csv(spark, path, schemas.EPISODES)


def union_pages(spark: SparkSession, folder: str) -> DataFrame:
    """API snapshot rows and CSV export rows stacked by column name."""
    from martlane.plans.landing import episode_export_load

    snap = _records(spark, folder).select(*EP)
    exports = episode_export_load(spark, folder).drop("file", "language")
    return union_by_name([snap, exports]).select(*EP)
