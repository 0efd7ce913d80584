"""Jobs over the sf0.01 tables: reference SQL in DuckDB, round trips and sketch accuracy."""

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from martlane.plans import clean_marts, podcasts, podcasts_sql, sales, sales_sql

TABLES = ["sales_raw", "saved_brand_month", "input_manifest", "landing_files", "landing_history", "api_pages", "api_requests", "saved_mentions"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def test_quarantine_and_clean_rows_make_the_input(spark, folder):
    from martlane.operators.quality import split_quarantine
    from martlane.sources import read_input

    facts = read_input(spark, folder, "sales_raw")
    clean, bad = split_quarantine(facts)
    assert _bag(clean.unionByName(bad.drop("reason")).collect()) == _bag(facts.collect())


def test_reload_dedup_is_idempotent(spark, folder):
    from martlane.operators.quality import reload_dedup
    from martlane.sources import read_input

    once = reload_dedup(read_input(spark, folder, "sales_raw"))
    assert _bag(reload_dedup(once).collect()) == _bag(once.collect())


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_quantiles_have_bounded_rank_error(spark, folder, duck):
    out = sales.approx_qty_quantiles_by_line(spark, folder).collect()
    for r in out:
        vals = [x[0] for x in duck.execute(
            f"SELECT qty FROM sales_raw WHERE line_id = {r['line_id']} AND qty IS NOT NULL").fetchall()]
        assert r["rows"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q)


def test_distinct_sketches_within_five_percent(spark, folder, duck):
    exact = dict(duck.execute(
        "SELECT brand_id, COUNT(DISTINCT regexp_extract(source_file, 'Store (\\d{6})', 1)) FROM sales_raw "
        "WHERE brand_id IS NOT NULL GROUP BY 1").fetchall())
    for r in sales.approx_distinct_stores_by_brand(spark, folder).collect():
        assert abs(r["stores"] - exact[r["brand_id"]]) <= 0.05 * exact[r["brand_id"]]
    recs = podcasts.episode_records(*podcasts._recorded(spark, folder)).filter("reason IS NULL AND id IS NOT NULL")
    exact_eps = {r[0]: r[1] for r in recs.groupBy("show_id").agg(F.countDistinct("id")).collect()}
    for r in podcasts.approx_distinct_episodes_per_show(spark, folder).collect():
        assert abs(r["episodes"] - exact_eps[r["show_id"]]) <= 0.05 * exact_eps[r["show_id"]]


def test_csv_round_trip_equals_snapshot(spark, folder):
    snap = podcasts.snapshot_of(podcasts.episode_records(*podcasts._recorded(spark, folder))).select(*podcasts.EP)
    assert _bag(podcasts.csv_round_trip(spark, folder).collect()) == _bag(snap.collect())


def test_mentions_from_empty_start_are_the_filtered_snapshot(spark, folder):
    snap = podcasts.snapshot_of(podcasts.episode_records(*podcasts._recorded(spark, folder))).select(*podcasts.EP)
    want = _bag(snap.filter(F.col("name").contains("Vila Ébano")).collect())
    assert _bag(podcasts.podcast_end_to_end(spark, folder).collect()) == want
    assert _bag(podcasts.podcast_rerun(spark, folder).collect()) == want


def test_table_append_equals_input(spark, folder, duck):
    got = sales.table_append(spark, folder).collect()
    assert _bag(got) == _bag(duck.execute(sales_sql.TABLE_APPEND_SQL).fetchall())


def test_mentions_by_show_matches_brute_force(spark, folder):
    recs = podcasts.snapshot_of(podcasts.episode_records(*podcasts._recorded(spark, folder))).collect()
    latest = {}
    for r in recs:
        if r["id"] is None or r["name"] is None or "Vila Ébano" not in r["name"]:
            continue
        key, order = (r["show_id"], r["id"]), (r["fetched_at"], r["page_id"], r["pos"])
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r["release_date"], r["duration_ms"])
    want = {}
    for (show, _), (_, d, ms) in latest.items():
        month = d.replace(day=1) if d else None
        n, total = want.get((show, month), (0, None))
        want[(show, month)] = (n + 1, total if ms is None else (total or 0) + ms)
    got = {(r["show_id"], r["month_start"]): (r["mentions"], r["duration_ms"])
           for r in podcasts.mentions_by_show(spark, folder).collect()}
    assert got == want


def test_stale_mentions_matches_brute_force(spark, folder):
    from martlane.sources import read_input

    snap = podcasts.snapshot_of(podcasts.episode_records(*podcasts._recorded(spark, folder))).collect()
    served = {r["id"] for r in snap}
    matching = {r["id"] for r in snap if r["name"] is not None and "Vila Ébano" in r["name"]}
    want = Counter(
        (r["id"], r["name"], "not_served" if r["id"] not in served else "no_longer_matches")
        for r in read_input(spark, folder, "saved_mentions").collect()
        if r["id"] is not None and r["id"] not in matching
    )
    assert _bag(podcasts.stale_mentions(spark, folder).collect()) == want


def _exports_by_hand(duck, prefix, columns):
    """Typed rows and per-file checks of CSV exports, parsed in plain Python."""
    import csv
    import datetime as dt
    import io
    import re

    def parse(v, kind):
        if v == "":
            return True, None
        if kind == "bigint":
            return (True, int(v)) if re.fullmatch(r"-?[0-9]+", v) else (False, None)
        if kind == "date":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                return False, None
            try:
                return True, dt.date.fromisoformat(v)
            except ValueError:
                return False, None
        if kind == "boolean":
            return (True, v.lower() == "true") if v.lower() in ("true", "false") else (False, None)
        return True, v

    rows, checks = [], {}
    for path, content in duck.execute(
        f"SELECT path, content FROM landing_files WHERE starts_with(path, '{prefix}')"
    ).fetchall():
        records = list(csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline="")))[1:]
        first_bad, bad_col, typed = None, None, []
        for no, rec in enumerate(records, start=1):
            values = []
            for i, (name, kind) in enumerate(columns):
                ok, val = parse(rec[i], kind) if i < len(rec) else (False, None)
                if not ok and first_bad is None:
                    first_bad, bad_col = no, name
                values.append(val)
            typed.append((path, *values))
        checks[path] = (len(records), "ok" if first_bad is None else "failed", first_bad, bad_col)
        if first_bad is None:
            rows.extend(typed)
    return Counter(rows), checks


EPISODE_CSV = [("id", "string"), ("name", "string"), ("description", "string"), ("release_date", "date"),
               ("duration_ms", "bigint"), ("language", "string"), ("explicit", "boolean"), ("type", "string")]
SHOW_CSV = [("name", "string"), ("description", "string"), ("id", "string"), ("total_episodes", "bigint")]


def test_union_pages_is_snapshot_plus_exports(spark, folder, duck):
    eps_rows, _ = _exports_by_hand(duck, "landing/exports/episodes/", EPISODE_CSV)
    exports = Counter()
    for r, n in eps_rows.items():
        _, id_, name, desc, rd, dur, _, expl, typ = r
        exports[(id_, name, desc, rd, dur, None, expl, typ)] += n
    want = _bag(duck.execute(podcasts_sql.EPISODES_SNAPSHOT_SQL).fetchall()) + exports
    assert _bag(podcasts.union_pages(spark, folder).collect()) == want


def test_duration_quantiles_have_bounded_rank_error(spark, folder, duck):
    latest = duck.execute(podcasts_sql.EPISODE_DEDUP_LATEST_SQL).fetchall()
    by_language = {}
    for row in latest:
        if row[4] is not None:
            by_language.setdefault(row[5], []).append(row[4])
    out = podcasts.episode_duration_quantiles(spark, folder).collect()
    assert {r["language"] for r in out} == set(by_language)
    for r in out:
        values = by_language[r["language"]]
        assert r["episodes"] == len(values)
        assert _rank_ok(values, r["p50_ms"], 0.5) and _rank_ok(values, r["p90_ms"], 0.9)
