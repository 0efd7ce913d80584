"""Reference SQL (DuckDB dialect) for the podcast jobs, used to test them.

Views are named after the input tables (``api_pages``, ``api_requests``).
JSON is read with DuckDB's own functions, independently of the Spark
variant parsing: ``json_type`` tells a JSON integer (UBIGINT/BIGINT) from
a string, and ``CAST(json AS VARCHAR)`` gives a value's JSON text.
"""

from martlane.plans.sales_sql import merge_sql

# Every item of every successful episode response, repeated fetches included.
_EPISODE_ITEMS = """
SELECT p.request_id, r.show_id, p.url, p.page_id, p.fetched_at,
       UNNEST(json_extract(p.body, '$.items[*]')) AS item,
       UNNEST(range(CAST(json_array_length(p.body, '$.items') AS BIGINT))) AS pos
FROM {pages} p JOIN api_requests r USING (request_id)
WHERE p.status = 200 AND r.kind = 'episodes'
"""

# Per episode request and URL, the earliest successful response.
_CHOSEN_PAGES = """
SELECT * FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.request_id, p.url ORDER BY p.fetched_at, p.page_id) AS rn
  FROM api_pages p JOIN api_requests r USING (request_id)
  WHERE p.status = 200 AND r.kind = 'episodes'
) WHERE rn = 1
"""

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

# Typed episode records of the chosen responses that fit the declared types.
EPISODE_RECORDS_SQL = f"""
WITH items AS ({_EPISODE_ITEMS.format(pages="(" + _CHOSEN_PAGES + ")")}),
t AS (
  SELECT *, json_type(item, '$.release_date') AS rd_t, json_extract_string(item, '$.release_date') AS rd_s,
         json_type(item, '$.duration_ms') AS du_t, json_type(item, '$.explicit') AS ex_t
  FROM items
), fit AS (
  SELECT * FROM t
  WHERE (rd_t IS NULL OR rd_t = 'NULL'
         OR (rd_t = 'VARCHAR' AND regexp_full_match(rd_s, {_ISO}) AND TRY_CAST(rd_s AS DATE) IS NOT NULL))
    AND (du_t IS NULL OR du_t IN ('NULL', 'UBIGINT', 'BIGINT'))
    AND (ex_t IS NULL OR ex_t IN ('NULL', 'BOOLEAN'))
)
SELECT request_id, show_id, page_id, fetched_at, pos,
       json_extract_string(item, '$.id') AS id,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.description') AS description,
       CASE WHEN rd_t = 'VARCHAR' THEN TRY_CAST(rd_s AS DATE) END AS release_date,
       CASE WHEN du_t IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.duration_ms') AS BIGINT) END AS duration_ms,
       json_extract_string(item, '$.language') AS language,
       CASE WHEN ex_t = 'BOOLEAN' THEN CAST(json_extract(item, '$.explicit') AS BOOLEAN) END AS explicit,
       json_extract_string(item, '$.type') AS type
FROM fit
"""

_EPISODE_COLUMNS = "id, name, description, release_date, duration_ms, language, explicit, type"

EPISODES_SNAPSHOT_SQL = f"SELECT {_EPISODE_COLUMNS} FROM ({EPISODE_RECORDS_SQL})"

ENGLISH_EPISODES_SQL = f"SELECT * FROM ({EPISODES_SNAPSHOT_SQL}) WHERE language = 'en'"

TITLE_PHRASE_FILTER_SQL = f"SELECT * FROM ({EPISODES_SNAPSHOT_SQL}) WHERE contains(name, 'Vila Ébano')"

EPISODE_DEDUP_LATEST_SQL = f"""
SELECT {_EPISODE_COLUMNS}, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM ({EPISODE_RECORDS_SQL}) WHERE id IS NOT NULL
) WHERE rn = 1
"""

JSON_RECORDS_SQL = f"""
SELECT page_id, pos,
       json_extract_string(item, '$.id') AS id,
       json_extract_string(item, '$.name') AS name,
       CASE WHEN json_type(item, '$.release_date') IS NULL OR json_type(item, '$.release_date') = 'NULL' THEN NULL
            WHEN json_type(item, '$.release_date') = 'VARCHAR' THEN json_extract_string(item, '$.release_date')
            ELSE CAST(json_extract(item, '$.release_date') AS VARCHAR) END AS release_date_text,
       CASE WHEN json_type(item, '$.duration_ms') IS NULL OR json_type(item, '$.duration_ms') = 'NULL' THEN NULL
            ELSE CAST(json_extract(item, '$.duration_ms') AS VARCHAR) END AS duration_text
FROM ({_EPISODE_ITEMS.format(pages="api_pages")})
"""

API_SEARCH_SCAN_SQL = """
SELECT request_id, page_no, url, body FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.request_id ORDER BY p.fetched_at, p.page_id) AS rn
  FROM api_pages p JOIN api_requests r USING (request_id)
  WHERE r.kind = 'search' AND p.status = 200 AND p.page_no = 0
) WHERE rn = 1
"""

API_ERROR_PAGES_SQL = """
SELECT p.page_id, p.request_id, r.kind, p.page_no, p.url, p.status,
       CASE WHEN json_valid(p.body) THEN json_extract_string(p.body, '$.error.message') END AS message,
       EXISTS (SELECT 1 FROM api_pages q
               WHERE q.request_id = p.request_id AND q.url = p.url AND q.status = 200
                 AND q.fetched_at > p.fetched_at) AS retried
FROM api_pages p LEFT JOIN api_requests r USING (request_id)
WHERE p.status <> 200
"""

# -- shows ------------------------------------------------------------------
_SHOW_RECORDS = """
SELECT request_id, page_id, fetched_at,
       UNNEST(json_extract(body, '$.shows.items[*]')) AS item,
       UNNEST(range(CAST(json_array_length(body, '$.shows.items') AS BIGINT))) AS pos
FROM (
  SELECT p.*, row_number() OVER (PARTITION BY p.request_id ORDER BY p.fetched_at, p.page_id) AS rn
  FROM api_pages p JOIN api_requests r USING (request_id)
  WHERE r.kind = 'search' AND p.status = 200 AND p.page_no = 0
) WHERE rn = 1
"""

SHOW_RECORDS_SQL = f"""
SELECT request_id, page_id, fetched_at, pos,
       json_extract_string(item, '$.name') AS name,
       json_extract_string(item, '$.description') AS description,
       json_extract_string(item, '$.id') AS id,
       CASE WHEN json_type(item, '$.total_episodes') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(item, '$.total_episodes') AS BIGINT) END AS total_episodes
FROM ({_SHOW_RECORDS})
"""

SHOWS_SNAPSHOT_SQL = f"SELECT name, description, id, total_episodes FROM ({SHOW_RECORDS_SQL})"

SHOWS_DEDUP_SQL = f"""
SELECT id, name, description, total_episodes, appearances FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn,
         COUNT(*) OVER (PARTITION BY id) AS appearances
  FROM ({SHOW_RECORDS_SQL}) WHERE id IS NOT NULL
) WHERE rn = 1
"""

SHOW_EPISODE_COMPLETENESS_SQL = f"""
WITH s AS (SELECT id AS show_id, MAX(total_episodes) AS declared FROM ({SHOW_RECORDS_SQL})
           WHERE id IS NOT NULL GROUP BY id),
     e AS (SELECT show_id, COUNT(DISTINCT id) AS fetched FROM ({EPISODE_RECORDS_SQL})
           WHERE id IS NOT NULL GROUP BY show_id)
SELECT s.show_id, s.declared, COALESCE(e.fetched, 0) AS fetched, s.declared - COALESCE(e.fetched, 0) AS gap
FROM s LEFT JOIN e USING (show_id)
"""

# -- episode reports ------------------------------------------------------------
EPISODES_PER_LANGUAGE_MONTH_SQL = f"""
SELECT language, CAST(date_trunc('month', release_date) AS DATE) AS month_start,
       COUNT(*) AS episodes, CAST(SUM(duration_ms) AS BIGINT) AS duration_ms
FROM ({EPISODE_DEDUP_LATEST_SQL}) WHERE release_date IS NOT NULL GROUP BY 1, 2
"""

EPISODE_FIELD_VIOLATIONS_SQL = f"""
WITH items AS ({_EPISODE_ITEMS.format(pages="(" + _CHOSEN_PAGES + ")")}),
t AS (
  SELECT page_id, pos, json_extract_string(item, '$.id') AS id, item,
         json_type(item, '$.release_date') AS rd_t, json_extract_string(item, '$.release_date') AS rd_s,
         json_type(item, '$.duration_ms') AS du_t, json_type(item, '$.explicit') AS ex_t
  FROM items
)
SELECT page_id, pos, id, 'release_date' AS field, CAST(json_extract(item, '$.release_date') AS VARCHAR) AS raw FROM t
WHERE NOT (rd_t IS NULL OR rd_t = 'NULL'
           OR (rd_t = 'VARCHAR' AND regexp_full_match(rd_s, {_ISO}) AND TRY_CAST(rd_s AS DATE) IS NOT NULL))
UNION ALL
SELECT page_id, pos, id, 'duration_ms', CAST(json_extract(item, '$.duration_ms') AS VARCHAR) FROM t
WHERE NOT (du_t IS NULL OR du_t IN ('NULL', 'UBIGINT', 'BIGINT'))
UNION ALL
SELECT page_id, pos, id, 'explicit', CAST(json_extract(item, '$.explicit') AS VARCHAR) FROM t
WHERE NOT (ex_t IS NULL OR ex_t IN ('NULL', 'BOOLEAN'))
"""

# -- mentions ----------------------------------------------------------------
STALE_MENTIONS_SQL = f"""
WITH snap AS ({EPISODES_SNAPSHOT_SQL})
SELECT m.id, m.name,
       CASE WHEN m.id NOT IN (SELECT id FROM snap WHERE id IS NOT NULL) THEN 'not_served'
            ELSE 'no_longer_matches' END AS reason
FROM saved_mentions m
WHERE m.id IS NOT NULL
  AND m.id NOT IN (SELECT id FROM snap WHERE id IS NOT NULL AND contains(name, 'Vila Ébano'))
"""

_MENTION_COLUMNS = ["id", "name", "description", "release_date", "duration_ms", "language", "explicit", "type"]

UPSERT_ROWS_SQL = merge_sql(
    "SELECT * FROM saved_mentions", EPISODES_SNAPSHOT_SQL, _MENTION_COLUMNS, _MENTION_COLUMNS[1:]
)

EPISODE_MENTIONS_REFRESH_SQL = merge_sql(
    "SELECT * FROM saved_mentions", TITLE_PHRASE_FILTER_SQL, _MENTION_COLUMNS, _MENTION_COLUMNS[1:]
)

MENTIONS_BY_SHOW_SQL = f"""
SELECT show_id, CAST(date_trunc('month', release_date) AS DATE) AS month_start,
       COUNT(*) AS mentions, CAST(SUM(duration_ms) AS BIGINT) AS duration_ms
FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id, id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM ({EPISODE_RECORDS_SQL}) WHERE id IS NOT NULL AND contains(name, 'Vila Ébano')
) WHERE rn = 1
GROUP BY 1, 2
"""

# The mentions a stream keeps: per id, the latest fitting copy whose title
# holds the phrase, over every successful episode page as it arrives.
MENTIONS_STREAM_SQL = f"""
WITH items AS ({_EPISODE_ITEMS.format(pages="api_pages")}),
t AS (
  SELECT *, json_type(item, '$.release_date') AS rd_t, json_extract_string(item, '$.release_date') AS rd_s,
         json_type(item, '$.duration_ms') AS du_t, json_type(item, '$.explicit') AS ex_t
  FROM items
), rec AS (
  SELECT page_id, fetched_at, pos,
         json_extract_string(item, '$.id') AS id,
         json_extract_string(item, '$.name') AS name,
         json_extract_string(item, '$.description') AS description,
         CASE WHEN rd_t = 'VARCHAR' THEN TRY_CAST(rd_s AS DATE) END AS release_date,
         CASE WHEN du_t IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.duration_ms') AS BIGINT) END AS duration_ms,
         json_extract_string(item, '$.language') AS language,
         CASE WHEN ex_t = 'BOOLEAN' THEN CAST(json_extract(item, '$.explicit') AS BOOLEAN) END AS explicit,
         json_extract_string(item, '$.type') AS type
  FROM t
  WHERE (rd_t IS NULL OR rd_t = 'NULL'
         OR (rd_t = 'VARCHAR' AND regexp_full_match(rd_s, {_ISO}) AND TRY_CAST(rd_s AS DATE) IS NOT NULL))
    AND (du_t IS NULL OR du_t IN ('NULL', 'UBIGINT', 'BIGINT'))
    AND (ex_t IS NULL OR ex_t IN ('NULL', 'BOOLEAN'))
)
SELECT {_EPISODE_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
  FROM rec WHERE id IS NOT NULL AND contains(name, 'Vila Ébano')
) WHERE rn = 1
"""

# -- page chains ----------------------------------------------------------------
_CHAIN = f"""
WITH RECURSIVE links AS (
  SELECT request_id, url, page_id, page_no, fetched_at,
         json_extract_string(body, '$.next') AS next_url,
         CAST(json_array_length(body, '$.items') AS BIGINT) AS item_count,
         CAST(json_extract(body, '$.total') AS BIGINT) AS declared_total
  FROM ({_CHOSEN_PAGES})
), starts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, page_id) AS rn
    FROM links WHERE page_no = 0
  ) WHERE rn = 1
), chain(request_id, hop, url, page_id, item_count, next_url, declared_total, seen) AS (
  SELECT request_id, CAST(0 AS BIGINT), url, page_id, item_count, next_url, declared_total, [url] FROM starts
  UNION ALL
  SELECT c.request_id, c.hop + 1, l.url, l.page_id, l.item_count, l.next_url, c.declared_total,
         list_append(c.seen, l.url)
  FROM chain c JOIN links l ON l.request_id = c.request_id AND l.url = c.next_url
  WHERE NOT list_contains(c.seen, l.url)
)
"""

API_PAGED_SCAN_SQL = _CHAIN + "SELECT request_id, hop, url, page_id, item_count FROM chain"

PAGE_CHAIN_AUDIT_SQL = _CHAIN + """
, last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY hop DESC) AS rn FROM chain) WHERE rn = 1
), per AS (
  SELECT c.request_id, COUNT(*) AS pages, CAST(SUM(c.item_count) AS BIGINT) AS items,
         MAX(CASE WHEN c.hop = 0 THEN c.declared_total END) AS declared_total
  FROM chain c GROUP BY c.request_id
), ended AS (
  SELECT l.request_id,
         CASE WHEN l.next_url IS NULL OR l.next_url = '' THEN 'end'
              WHEN list_contains(l.seen, l.next_url) THEN 'loop' ELSE 'break' END AS ended
  FROM last l
)
SELECT r.request_id, r.show_id, COALESCE(p.pages, 0) AS pages, COALESCE(p.items, 0) AS items,
       p.declared_total, COALESCE(e.ended, 'none') AS ended,
       COALESCE(e.ended IN ('end', 'loop') AND p.items = p.declared_total, false) AS complete
FROM api_requests r LEFT JOIN per p USING (request_id) LEFT JOIN ended e USING (request_id)
WHERE r.kind = 'episodes'
"""

# Episodes naming the phrase only in a form the exact filter misses; the fold
# is DuckDB's strip_accents then lower.
TITLE_PHRASE_VARIANTS_SQL = f"""
SELECT id, name, exact, folded, in_description FROM (
  SELECT id, name,
         COALESCE(contains(name, 'Vila Ébano'), false) AS exact,
         COALESCE(contains(lower(strip_accents(name)), 'vila ebano'), false) AS folded,
         COALESCE(contains(lower(strip_accents(description)), 'vila ebano'), false) AS in_description
  FROM ({EPISODE_DEDUP_LATEST_SQL})
) WHERE NOT exact AND (folded OR in_description)
"""

EPISODES_NAMING_SHOWS_SQL = f"""
SELECT s.name AS show_name, e.id, e.name AS title
FROM (SELECT DISTINCT name FROM ({SHOWS_SNAPSHOT_SQL}) WHERE name <> '') s
JOIN ({EPISODE_DEDUP_LATEST_SQL}) e ON contains(e.name, s.name)
"""
