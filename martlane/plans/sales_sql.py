"""Reference SQL (DuckDB dialect) for the sales reports, used to test them.

Each constant computes the same rows as the job of the same name, over
views named after the input tables (``sales_raw``, ``saved_brand_month``,
``input_manifest``, ``landing_files``). DuckDB's integer SUM is HUGEINT, so
sums are cast back to BIGINT; ``||`` is used for concatenation because it
keeps NULL (DuckDB's ``concat`` skips NULLs).
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(strftime(sale_date, '%m%Y') AS BIGINT) AS id,
       CAST(SUM(qty) AS BIGINT) AS qty,
       CAST(month(sale_date) AS BIGINT) AS sale_month,
       CAST(year(sale_date) AS BIGINT) AS sale_year
FROM sales_raw GROUP BY 1, 3, 4
"""

SALES_BY_LINE_BRAND_SQL = """
SELECT CAST(CAST(line_id AS VARCHAR) || CAST(brand_id AS VARCHAR) AS BIGINT) AS id,
       line_id, line, brand_id, brand, CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_raw GROUP BY 1, 2, 3, 4, 5
"""

SALES_BY_BRAND_MONTH_SQL = """
SELECT CAST(CAST(brand_id AS VARCHAR) || strftime(sale_date, '%m%Y') AS BIGINT) AS id,
       brand_id, brand,
       CAST(month(sale_date) AS BIGINT) AS sale_month,
       CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_raw GROUP BY 1, 2, 3, 4, 5
"""

SALES_BY_LINE_MONTH_SQL = """
SELECT CAST(CAST(line_id AS VARCHAR) || strftime(sale_date, '%m%Y') AS BIGINT) AS id,
       line_id, line,
       CAST(month(sale_date) AS BIGINT) AS sale_month,
       CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(SUM(qty) AS BIGINT) AS qty
FROM sales_raw GROUP BY 1, 2, 3, 4, 5
"""

SALES_ROW_KEYS_SQL = """
SELECT source_file, sheet_row, loaded_at,
       CAST(month(sale_date) AS BIGINT) AS sale_month,
       CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(strftime(sale_date, '%m%Y') AS BIGINT) AS month_key,
       CAST(CAST(line_id AS VARCHAR) || CAST(brand_id AS VARCHAR) AS BIGINT) AS pair_key,
       CAST(CAST(brand_id AS VARCHAR) || strftime(sale_date, '%m%Y') AS BIGINT) AS brand_month_key,
       CAST(CAST(line_id AS VARCHAR) || strftime(sale_date, '%m%Y') AS BIGINT) AS line_month_key
FROM sales_raw
"""

BRAND_LABEL_CONFLICTS_SQL = """
SELECT brand_id, brand, COUNT(*) AS rows FROM sales_raw
WHERE brand_id IS NOT NULL AND brand IS NOT NULL
  AND brand_id IN (SELECT brand_id FROM sales_raw WHERE brand IS NOT NULL
                   GROUP BY brand_id HAVING COUNT(DISTINCT brand) > 1)
GROUP BY 1, 2
"""

LINE_LABEL_CONFLICTS_SQL = """
SELECT line_id, line, COUNT(*) AS rows FROM sales_raw
WHERE line_id IS NOT NULL AND line IS NOT NULL
  AND line_id IN (SELECT line_id FROM sales_raw WHERE line IS NOT NULL
                  GROUP BY line_id HAVING COUNT(DISTINCT line) > 1)
GROUP BY 1, 2
"""

MART_KEY_COLLISIONS_SQL = f"""
SELECT 'by_month' AS mart, id, COUNT(*) AS groups FROM ({SALES_BY_MONTH_SQL})
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'by_line_brand', id, COUNT(*) FROM ({SALES_BY_LINE_BRAND_SQL})
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'by_brand_month', id, COUNT(*) FROM ({SALES_BY_BRAND_MONTH_SQL})
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'by_line_month', id, COUNT(*) FROM ({SALES_BY_LINE_MONTH_SQL})
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

REPEATED_LOADS_SQL = """
WITH per_line AS (
  SELECT source_file, sheet_row, COUNT(*) AS copies FROM sales_raw GROUP BY 1, 2
), per_file AS (
  SELECT source_file, COUNT(DISTINCT loaded_at) AS loads, COUNT(*) AS rows,
         MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
  FROM sales_raw GROUP BY 1
)
SELECT f.source_file, f.loads, f.rows, m.max_copies, f.first_loaded_at, f.last_loaded_at
FROM per_file f
JOIN (SELECT source_file, MAX(copies) AS max_copies FROM per_line GROUP BY 1) m USING (source_file)
WHERE m.max_copies > 1
"""

SALES_RELOAD_DEDUP_SQL = """
SELECT source_file, sheet_row, brand_id, brand, line_id, line, sale_date, qty, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, sheet_row ORDER BY loaded_at DESC) AS rn
  FROM sales_raw
) WHERE rn = 1
"""

SALES_QUALITY_REPORT_SQL = """
SELECT source_file,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE brand_id IS NULL) AS null_brand_id,
       COUNT(*) FILTER (WHERE brand IS NULL) AS null_brand,
       COUNT(*) FILTER (WHERE line_id IS NULL) AS null_line_id,
       COUNT(*) FILTER (WHERE sale_date IS NULL) AS null_sale_date,
       COUNT(*) FILTER (WHERE qty IS NULL) AS null_qty,
       COUNT(*) FILTER (WHERE qty < 0) AS negative_qty,
       COUNT(*) FILTER (WHERE date_trunc('month', sale_date) <
           make_date(CAST(regexp_extract(source_file, 'landing/sales/(\\d{4})/(\\d{2})/', 1) AS INT),
                     CAST(regexp_extract(source_file, 'landing/sales/(\\d{4})/(\\d{2})/', 2) AS INT), 1)) AS late_rows,
       COUNT(DISTINCT loaded_at) AS loads
FROM sales_raw GROUP BY 1
"""

SALES_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN brand_id IS NULL OR line_id IS NULL THEN 'null_id'
                 WHEN sale_date IS NULL THEN 'null_date'
                 WHEN qty IS NULL THEN 'null_qty'
                 WHEN qty < 0 THEN 'negative_qty' END AS reason
  FROM sales_raw
) WHERE reason IS NOT NULL
"""

MONTHLY_RUNNING_TOTALS_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, CAST(SUM(qty) AS BIGINT) AS qty
  FROM sales_raw WHERE sale_date IS NOT NULL GROUP BY 1
)
SELECT month_start, qty,
       CAST(SUM(qty) OVER (PARTITION BY year(month_start) ORDER BY month_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_qty,
       CAST(SUM(qty) OVER (ORDER BY month_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_qty
FROM m
"""

BRAND_YEAR_GROWTH_SQL = """
WITH y AS (
  SELECT brand_id, CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(SUM(qty) AS BIGINT) AS qty
  FROM sales_raw WHERE brand_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.brand_id, a.sale_year, a.qty, b.qty AS prev_qty,
       CASE WHEN a.qty IS NOT NULL AND b.qty IS NOT NULL AND b.qty <> 0
            THEN CAST(a.qty - b.qty AS DOUBLE) / CAST(b.qty AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.brand_id = b.brand_id AND b.sale_year = a.sale_year - 1
"""

TOP_BRANDS_PER_MONTH_SQL = """
SELECT sale_year, sale_month, rank, brand_id, qty FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sale_year, sale_month
                                    ORDER BY qty DESC NULLS LAST, brand_id) AS BIGINT) AS rank
  FROM (
    SELECT CAST(year(sale_date) AS BIGINT) AS sale_year, CAST(month(sale_date) AS BIGINT) AS sale_month,
           brand_id, CAST(SUM(qty) AS BIGINT) AS qty
    FROM sales_raw WHERE brand_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2, 3
  )
) WHERE rank <= 5
"""

LINE_BRAND_SHARE_SQL = """
WITH p AS (
  SELECT line_id, brand_id, CAST(SUM(qty) AS BIGINT) AS qty
  FROM sales_raw WHERE line_id IS NOT NULL AND brand_id IS NOT NULL GROUP BY 1, 2
), l AS (SELECT *, CAST(SUM(qty) OVER (PARTITION BY line_id) AS BIGINT) AS line_qty FROM p)
SELECT line_id, brand_id, qty, line_qty,
       CASE WHEN qty IS NOT NULL AND line_qty IS NOT NULL AND line_qty <> 0
            THEN CAST(qty AS DOUBLE) / CAST(line_qty AS DOUBLE) END AS share
FROM l
"""

STORE_MONTH_TOTALS_SQL = f"""
SELECT CAST(NULLIF(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), 'Store (\\d{{6}})', 1), '') AS BIGINT) AS store,
       CAST(year(sale_date) AS BIGINT) AS sale_year,
       CAST(month(sale_date) AS BIGINT) AS sale_month,
       COUNT(*) AS rows, CAST(SUM(qty) AS BIGINT) AS qty
FROM ({SALES_RELOAD_DEDUP_SQL}) GROUP BY 1, 2, 3
"""

LATE_FILE_LOADS_SQL = """
WITH f AS (
  SELECT source_file, MIN(loaded_at) AS first_loaded_at,
         make_date(CAST(regexp_extract(source_file, 'landing/sales/(\\d{4})/(\\d{2})/', 1) AS INT),
                   CAST(regexp_extract(source_file, 'landing/sales/(\\d{4})/(\\d{2})/', 2) AS INT), 1)
           + INTERVAL 1 MONTH AS month_end
  FROM sales_raw GROUP BY 1
)
SELECT source_file, CAST(year(month_end - INTERVAL 1 MONTH) AS BIGINT) AS file_year,
       CAST(month(month_end - INTERVAL 1 MONTH) AS BIGINT) AS file_month, first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at) - epoch_us(CAST(month_end AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS days_late
FROM f
WHERE epoch_us(first_loaded_at) - epoch_us(CAST(month_end AS TIMESTAMP)) > 30 * 86400000000
"""

WORKBOOK_LOAD_LATENCY_SQL = """
SELECT path, modification_time, first_loaded_at,
       CAST(floor((epoch_us(first_loaded_at) - epoch_us(modification_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM (
  SELECT path, MIN(modification_time) AS modification_time
  FROM (SELECT path, modification_time FROM landing_files UNION ALL SELECT path, modification_time FROM landing_history)
  WHERE suffix(path, '.xlsx') GROUP BY 1
) LEFT JOIN (SELECT source_file AS path, MIN(loaded_at) AS first_loaded_at FROM sales_raw GROUP BY 1) USING (path)
"""

MERGE_MATCH_CHECK_SQL = f"""
WITH s AS (SELECT id, COUNT(*) AS source_rows FROM ({SALES_BY_BRAND_MONTH_SQL}) WHERE id IS NOT NULL
           GROUP BY id HAVING COUNT(*) > 1),
     t AS (SELECT id, COUNT(*) AS target_rows FROM saved_brand_month WHERE id IS NOT NULL GROUP BY id)
SELECT t.id, t.target_rows, s.source_rows FROM t JOIN s USING (id)
"""

MART_DIFF_SQL = f"""
WITH o AS (SELECT id, COUNT(*) AS old_rows, CAST(SUM(qty) AS BIGINT) AS old_qty
           FROM saved_brand_month WHERE id IS NOT NULL GROUP BY id),
     n AS (SELECT id, COUNT(*) AS new_rows, CAST(SUM(qty) AS BIGINT) AS new_qty
           FROM ({SALES_BY_BRAND_MONTH_SQL}) WHERE id IS NOT NULL GROUP BY id)
SELECT COALESCE(o.id, n.id) AS id, COALESCE(old_rows, 0) AS old_rows, COALESCE(new_rows, 0) AS new_rows,
       old_qty, new_qty,
       CASE WHEN n.id IS NULL THEN 'only_old' WHEN o.id IS NULL THEN 'only_new'
            WHEN old_qty IS NOT DISTINCT FROM new_qty THEN 'same' ELSE 'changed' END AS status
FROM o FULL JOIN n ON o.id = n.id
"""

def merge_sql(target_sql: str, source_sql: str, columns: list[str], update: list[str]) -> str:
    """Rows of a target after merging a source on ``id``, as a MERGE would leave them.

    A target id matching one source row takes its ``update`` columns; NULL
    ids never match; unmatched source rows are inserted; when some target id
    matches two or more source rows the target is returned unchanged.
    """
    t_cols = ", ".join(
        f"CASE WHEN s.id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" if c in update else f"t.{c} AS {c}"
        for c in columns
    )
    cols = ", ".join(columns)
    return f"""
    WITH t AS ({target_sql}), s AS ({source_sql}),
         bad AS (SELECT 1 FROM t WHERE t.id IS NOT NULL AND (SELECT COUNT(*) FROM s WHERE s.id = t.id) > 1),
         merged AS (
           SELECT {t_cols} FROM t LEFT JOIN s ON t.id = s.id
           UNION ALL
           SELECT {cols} FROM s WHERE s.id IS NULL OR s.id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
         )
    SELECT {cols} FROM merged WHERE NOT EXISTS (SELECT 1 FROM bad)
    UNION ALL
    SELECT {cols} FROM t WHERE EXISTS (SELECT 1 FROM bad)
    """


_BRAND_MONTH_COLUMNS = ["id", "brand_id", "brand", "sale_month", "sale_year", "qty"]

# The saved brand-by-month mart after merging the fresh rollup (qty only).
UPSERT_MEASURES_SQL = merge_sql(
    "SELECT * FROM saved_brand_month", SALES_BY_BRAND_MONTH_SQL, _BRAND_MONTH_COLUMNS, ["qty"]
)

_MART_COLUMNS = {
    "by_month": (SALES_BY_MONTH_SQL, ["id", "qty", "sale_month", "sale_year"]),
    "by_line_brand": (SALES_BY_LINE_BRAND_SQL, ["id", "line_id", "line", "brand_id", "brand", "qty"]),
    "by_brand_month": (SALES_BY_BRAND_MONTH_SQL, _BRAND_MONTH_COLUMNS),
    "by_line_month": (SALES_BY_LINE_MONTH_SQL, ["id", "line_id", "line", "sale_month", "sale_year", "qty"]),
}
_STACKED = ["id", "line_id", "line", "brand_id", "brand", "sale_month", "sale_year", "qty"]


def _stacked(mart: str, sql: str, columns: list[str]) -> str:
    picks = ", ".join(c if c in columns else f"NULL AS {c}" for c in _STACKED)
    return f"SELECT '{mart}' AS mart, {picks} FROM ({sql})"


# Four marts after a second load of the same rows and a second refresh: the
# doubled rollups are merged into the first-run marts (qty only).
SALES_RERUN_SQL = "\nUNION ALL\n".join(
    _stacked(
        mart,
        merge_sql(sql, f"SELECT * REPLACE (qty * 2 AS qty) FROM ({sql})", cols, ["qty"]),
        cols,
    )
    for mart, (sql, cols) in _MART_COLUMNS.items()
)

MISSING_INPUTS_SQL = """
SELECT DISTINCT path FROM input_manifest
WHERE path IS NOT NULL AND path NOT IN (SELECT path FROM landing_files)
"""

SALES_MARTS_REFRESH_SQL = f"""
SELECT 'by_month' AS mart, id, NULL::BIGINT AS line_id, NULL::VARCHAR AS line, NULL::BIGINT AS brand_id,
       NULL::VARCHAR AS brand, sale_month, sale_year, qty FROM ({SALES_BY_MONTH_SQL})
UNION ALL
SELECT 'by_line_brand', id, line_id, line, brand_id, brand, NULL, NULL, qty FROM ({SALES_BY_LINE_BRAND_SQL})
UNION ALL
SELECT 'by_brand_month', id, NULL, NULL, brand_id, brand, sale_month, sale_year, qty FROM ({SALES_BY_BRAND_MONTH_SQL})
UNION ALL
SELECT 'by_line_month', id, line_id, line, NULL, NULL, sale_month, sale_year, qty FROM ({SALES_BY_LINE_MONTH_SQL})
"""

TABLE_APPEND_SQL = """
SELECT source_file, sheet_row, brand_id, brand, line_id, line, sale_date, qty, loaded_at FROM sales_raw
"""

SALES_MONTH_COMPLETENESS_SQL = """
WITH line AS (
  SELECT arg_min({'d': sale_date, 'q': qty}, loaded_at) AS v, min(loaded_at) AS loaded
  FROM sales_raw GROUP BY source_file, sheet_row
), per AS (
  SELECT year(v.d) AS y, month(v.d) AS m, (year(loaded) - year(v.d)) * 12 + month(loaded) - month(v.d) AS later, sum(v.q) AS qty
  FROM line WHERE v.d IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, sum(qty) OVER (PARTITION BY y, m ORDER BY later) AS so_far, sum(qty) OVER (PARTITION BY y, m) AS total FROM per
)
SELECT y, m, later, qty::BIGINT, so_far::BIGINT, so_far::DOUBLE / nullif(total, 0)::DOUBLE FROM running
"""
