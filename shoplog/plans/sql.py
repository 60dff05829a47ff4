"""Reference SQL (DuckDB dialect) of the queries, over the stored tables
registered as views under their own names.  Tests run these and compare them
with the Spark queries; they restate each result independently of the
DataFrame code."""

from __future__ import annotations

# --- shared fragments -------------------------------------------------------

# The current lines of every '*.txt' log file: latest delivery per file, copies
# taken once.
PROCESSED_LOG_SQL = """
WITH txt AS (
    SELECT file_path, line_no, value, landed_at
    FROM log_lines
    WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt')
      AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')
      AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
), latest AS (
    SELECT file_path, max(landed_at) AS latest_landed_at FROM txt GROUP BY file_path
)
SELECT t.file_path, t.line_no, any_value(t.value) AS value
FROM txt t JOIN latest l ON t.file_path = l.file_path AND t.landed_at = l.latest_landed_at
GROUP BY t.file_path, t.line_no
"""

_TS = """CASE WHEN regexp_matches(substr(value, 1, 19),
        '^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
     THEN try_strptime(substr(value, 1, 19), '%Y/%m/%d %H:%M:%S') END"""

_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse(source: str) -> str:
    """Typed fields and parse_error of every line of ``source``."""
    return f"""
SELECT s.*, ts, pieces[2] AS action, pieces[3] AS agent, pieces[4] AS product,
       CASE WHEN regexp_matches(pieces[5], {_NUMBER})
            THEN TRY_CAST(pieces[5] AS DECIMAL(18,2)) END AS price,
       pieces[6] AS route,
       CASE WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN len(pieces) <> 6 THEN 'field_count'
            WHEN NOT coalesce(regexp_matches(pieces[5], {_NUMBER}), false)
                 OR TRY_CAST(pieces[5] AS DECIMAL(18,2)) IS NULL THEN 'bad_price'
       END AS parse_error
FROM (SELECT *, {_TS} AS ts, string_split(substr(value, 20), '|') AS pieces
      FROM ({source}) x) s
"""


PARSED_SQL = f"SELECT * EXCLUDE (pieces) FROM ({_parse(PROCESSED_LOG_SQL)})"

_DIMS = f"""
SELECT *, strftime(ts, '%Y/%m/%d %H') AS hour, split_part(route, ' ', 1) AS category
FROM ({PARSED_SQL}) WHERE action = 'BUY' AND ts IS NOT NULL
"""

_HOURLY_OF = """
SELECT hour, product, category, CAST(sum(price) AS DECIMAL(28,2)) AS total_price
FROM ({dims}) GROUP BY hour, product, category
"""

# --- the processed log and its checks ---------------------------------------

PROCESSED_LOG_QUERY_SQL = PROCESSED_LOG_SQL

LOG_SCAN_SQL = f"SELECT * FROM ({PROCESSED_LOG_SQL}) WHERE starts_with(file_path, 'logs/')"

PARSE_EVENTS_SQL = f"""
SELECT file_path, line_no, value, ts, action, agent, product, price, route, parse_error
FROM ({PARSED_SQL})
"""

PARSE_ERROR_SUMMARY_SQL = f"""
SELECT parse_error, count(*) AS lines FROM ({PARSED_SQL}) GROUP BY parse_error
"""

PURCHASE_EVENTS_SQL = f"""
SELECT file_path, line_no, value, ts, action, agent, product, price, route, parse_error
FROM ({PARSED_SQL}) WHERE action = 'BUY'
"""

SALES_DIMENSIONS_SQL = f"""
SELECT file_path, line_no, ts, product, price, route, hour, category FROM ({_DIMS})
"""

MISFILED_LINES_SQL = f"""
SELECT file_path, line_no, value, folder_hour, line_hour FROM (
    SELECT file_path, line_no, value,
           regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS folder_hour,
           strftime(ts, '%Y%m%d%H') AS line_hour
    FROM ({PARSED_SQL}) WHERE ts IS NOT NULL)
WHERE folder_hour <> line_hour
"""

DUPLICATE_DELIVERIES_SQL = """
WITH d AS (
    SELECT file_path, landed_at, count(DISTINCT line_no) AS lines
    FROM log_lines GROUP BY file_path, landed_at
)
SELECT file_path, count(*) AS deliveries, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at, arg_min(lines, landed_at) AS first_lines,
       arg_max(lines, landed_at) AS last_lines
FROM d GROUP BY file_path HAVING count(*) > 1
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_path, line_no, value, parse_error FROM ({PARSED_SQL}) WHERE parse_error IS NOT NULL
"""

# --- hourly sales -----------------------------------------------------------

HOURLY_SALES_SQL = _HOURLY_OF.format(dims=_DIMS)

HOURLY_SALES_DOUBLE_SQL = f"""
SELECT hour, product, category, sum(price) AS total_price FROM (
    SELECT strftime(ts, '%Y/%m/%d %H') AS hour, pieces[4] AS product,
           split_part(pieces[6], ' ', 1) AS category,
           CASE WHEN regexp_matches(pieces[5], {_NUMBER})
                  OR regexp_matches(pieces[5], '^(NaN|-?Infinity)$')
                THEN TRY_CAST(pieces[5] AS DOUBLE) END AS price
    FROM ({_parse(PROCESSED_LOG_SQL)}) WHERE pieces[2] = 'BUY' AND ts IS NOT NULL)
GROUP BY hour, product, category
"""

HOURLY_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hour NULLS FIRST, product NULLS FIRST,
                                        category NULLS FIRST) AS INTEGER) AS rank,
       hour, product, category, total_price
FROM ({HOURLY_SALES_SQL})
ORDER BY hour NULLS FIRST, product NULLS FIRST, category NULLS FIRST LIMIT 5
"""

_AS_OF_PROCESSED = PROCESSED_LOG_SQL.replace(
    "FROM log_lines",
    "FROM log_lines WHERE landed_at <= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND",
).replace("AND\n    WHERE", "AND")

HOURLY_SALES_AS_OF_SQL = _HOURLY_OF.format(
    dims=f"""SELECT *, strftime(ts, '%Y/%m/%d %H') AS hour, split_part(route, ' ', 1) AS category
FROM ({_parse(_AS_OF_PROCESSED)}) WHERE action = 'BUY' AND ts IS NOT NULL"""
)

LATE_SALES_CORRECTIONS_SQL = f"""
WITH txt AS (
    SELECT DISTINCT ON (file_path, landed_at, line_no) file_path, line_no, value, landed_at
    FROM log_lines
    WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.txt')
      AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '.')
      AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
), deliveries AS (
    SELECT file_path, landed_at,
           lead(landed_at) OVER (PARTITION BY file_path ORDER BY landed_at) AS next_landed_at
    FROM (SELECT DISTINCT file_path, landed_at FROM txt)
), lines AS (
    SELECT t.*, d.next_landed_at FROM txt t JOIN deliveries d USING (file_path, landed_at)
), dims AS (
    SELECT *, strftime(ts, '%Y/%m/%d %H') AS hour, split_part(route, ' ', 1) AS category,
           date_trunc('hour', ts) + INTERVAL 1 HOUR AS cutoff
    FROM ({_parse("SELECT * FROM lines")}) WHERE action = 'BUY' AND ts IS NOT NULL
), first_r AS (
    SELECT hour, product, category, CAST(sum(price) AS DECIMAL(28,2)) AS total_price
    FROM dims
    WHERE landed_at <= timezone('UTC', cutoff)
      AND (next_landed_at IS NULL OR next_landed_at > timezone('UTC', cutoff))
    GROUP BY ALL
), final_r AS (
    SELECT hour, product, category, CAST(sum(price) AS DECIMAL(28,2)) AS total_price
    FROM dims WHERE next_landed_at IS NULL GROUP BY ALL
)
SELECT coalesce(f.hour, l.hour) AS hour,
       CASE WHEN f.hour IS NOT NULL THEN f.product ELSE l.product END AS product,
       CASE WHEN f.hour IS NOT NULL THEN f.category ELSE l.category END AS category,
       f.total_price AS first_total, l.total_price AS final_total,
       f.hour IS NOT NULL AS in_first, l.hour IS NOT NULL AS in_final
FROM first_r f FULL OUTER JOIN final_r l
  ON f.hour IS NOT DISTINCT FROM l.hour AND f.product IS NOT DISTINCT FROM l.product
 AND f.category IS NOT DISTINCT FROM l.category
WHERE (f.hour IS NULL) <> (l.hour IS NULL) OR f.total_price IS DISTINCT FROM l.total_price
"""

RANGE_TOTALS_FROM_LOGS_SQL = f"""
SELECT product, category, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM ({HOURLY_SALES_SQL})
WHERE TRY_CAST(replace(substr(hour, 1, 10), '/', '-') AS DATE)
      BETWEEN DATE '2024-11-08' AND DATE '2024-11-14'
GROUP BY product, category
ORDER BY product NULLS FIRST, category NULLS FIRST
"""

HOURLY_SALES_JOB_SQL = f"""
SELECT hour, product, category, total_price,
       CAST(strptime(substr(hour, 1, 10), '%Y/%m/%d') AS DATE) AS report_date,
       replace(replace(hour, '/', ''), ' ', '') AS hour_key
FROM ({HOURLY_SALES_SQL})
ORDER BY hour NULLS FIRST, product NULLS FIRST, category NULLS FIRST
"""

STORE_RANGE_REPORT_SQL = RANGE_TOTALS_FROM_LOGS_SQL

_WEEK_DIMS = _DIMS + " AND CAST(ts AS DATE) BETWEEN DATE '2024-11-24' AND DATE '2024-11-30'"

REPORT_OVERWRITE_SQL = f"""
WITH run1 AS ({HOURLY_SALES_AS_OF_SQL}),
     run2 AS ({_HOURLY_OF.format(dims=_WEEK_DIMS)}),
     store AS (
        SELECT * FROM run2
        UNION ALL
        SELECT * FROM run1 WHERE hour NOT IN (SELECT hour FROM run2)
     )
SELECT CAST(strptime(substr(hour, 1, 10), '%Y/%m/%d') AS DATE) AS report_date,
       replace(replace(hour, '/', ''), ' ', '') AS hour_key,
       hour, product, category, total_price
FROM store
"""

# --- archived report files --------------------------------------------------

_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

REPORT_SCAN_SQL = """
SELECT file_path, line_no, value, report_date FROM (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name,
           CASE WHEN regexp_matches(left(regexp_extract(file_path, '[^/]*$'), 8), '^[0-9]{8}$')
                THEN CAST(try_strptime(left(regexp_extract(file_path, '[^/]*$'), 8), '%Y%m%d') AS DATE)
           END AS report_date
    FROM report_lines)
WHERE ends_with(name, '.txt') AND report_date IS NOT NULL
"""


def _report_fields(source: str, keep: str) -> str:
    return f"""
SELECT {keep}, f[1] AS hour, f[2] AS product, f[3] AS category,
       CASE WHEN regexp_matches(f[4], {_NUMBER}) THEN TRY_CAST(f[4] AS DECIMAL(28,2)) END AS total_price
FROM (SELECT *, string_split(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '|') AS f
      FROM ({source}) s)
WHERE len(f) = 4
"""


PARSE_REPORT_LINES_SQL = _report_fields("SELECT * FROM report_lines", "file_path, line_no")

_DATED_ROWS = _report_fields(REPORT_SCAN_SQL, "file_path, line_no, report_date")

DATE_RANGE_FILTER_SQL = f"""
SELECT file_path, line_no, report_date, hour, product, category, total_price
FROM ({_DATED_ROWS}) WHERE report_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-30'
"""

DATE_RANGE_REPORT_JOB_SQL = f"""
SELECT product, category, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM ({DATE_RANGE_FILTER_SQL}) GROUP BY product, category ORDER BY product, category
"""

SALES_TOTALS_SQL = f"""
SELECT product, category, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM ({_DATED_ROWS}) GROUP BY product, category ORDER BY product, category
"""

SALES_CATEGORIES_SQL = f"SELECT DISTINCT category FROM ({DATE_RANGE_REPORT_JOB_SQL})"

CATEGORY_SERIES_SQL = f"""
SELECT category,
       list(struct_pack(product := product, total_price := total_price,
                        label := CAST(total_price AS VARCHAR)) ORDER BY product) AS points
FROM ({DATE_RANGE_REPORT_JOB_SQL}) GROUP BY category
"""

IMPORT_REPORT_ARCHIVE_SQL = f"""
SELECT report_date, hour, product, category,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price,
       replace(replace(hour, '/', ''), ' ', '') AS hour_key
FROM ({_DATED_ROWS}) GROUP BY report_date, hour, product, category
"""

# --- collector request bodies -------------------------------------------------

_SCALAR_KINDS = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')"


def _scalar(name: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.{name}') IN {_SCALAR_KINDS} "
        f"THEN json_extract_string(body, '$.{name}') END"
    )


_OBJECT_BODIES = """
SELECT received_at, body FROM payloads
WHERE body IS NOT NULL AND NOT regexp_matches(body, '^\\s*$')
  AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

DECODE_PAYLOADS_SQL = f"""
SELECT received_at, date_trunc('second', received_at) AS ts,
       {_scalar('action')} AS action, {_scalar('agent')} AS agent,
       {_scalar('product')} AS product,
       CASE WHEN regexp_matches({_scalar('price')}, {_NUMBER})
            THEN TRY_CAST({_scalar('price')} AS DECIMAL(18,2)) END AS price,
       {_scalar('route')} AS route
FROM ({_OBJECT_BODIES})
"""

PAYLOAD_VALIDATION_SQL = """
SELECT * FROM (
    SELECT received_at, body,
           CASE WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'missing'
                WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM payloads)
WHERE reason IS NOT NULL
"""

PAYLOAD_HOURLY_SALES_SQL = f"""
SELECT strftime(ts, '%Y/%m/%d %H') AS hour, product, split_part(route, ' ', 1) AS category,
       CAST(sum(price) AS DECIMAL(28,2)) AS total_price
FROM ({DECODE_PAYLOADS_SQL}) WHERE action = 'BUY'
GROUP BY ALL
"""

COLLECT_EVENTS_JOB_SQL = f"""
SELECT received_at, ts, action, agent, product, price, route, strftime(ts, '%Y%m%d%H') AS hour_key
FROM ({DECODE_PAYLOADS_SQL})
"""

EVENT_LOG_RANGE_SQL = f"""
SELECT * FROM ({COLLECT_EVENTS_JOB_SQL}) WHERE hour_key BETWEEN '2024112000' AND '2024112523'
"""

# --- page interactions -----------------------------------------------------------

_BROWSER = """CASE WHEN contains(user_agent, 'Chrome') THEN 'Chrome'
     WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
     WHEN contains(user_agent, 'Safari') THEN 'Safari'
     WHEN contains(user_agent, 'MSIE') OR contains(user_agent, 'Trident') THEN 'Internet Explorer'
     ELSE 'Unknown' END"""

BROWSER_FAMILY_SQL = f"""
SELECT user_agent, {_BROWSER} AS agent, count(*) AS interactions
FROM interactions GROUP BY user_agent
"""

_BUILT = f"""
SELECT received_at,
       CASE kind WHEN 'hover' THEN 'HOVER' WHEN 'list_buy' THEN 'BUY'
                 WHEN 'card_click' THEN 'ENTER_PRODUCT_DETAILS' ELSE 'BUY' END AS action,
       product, price,
       section || ' ' || CASE WHEN kind IN ('hover', 'list_buy') THEN 'home' ELSE 'details' END AS route,
       {_BROWSER} AS agent
FROM interactions WHERE kind IN ('hover', 'list_buy', 'card_click', 'detail_buy')
"""

BUILD_PAYLOADS_SQL = f"""
SELECT *, CAST(json_object('action', action, 'product', product, 'price', price,
                           'route', route, 'agent', agent) AS VARCHAR) AS body
FROM ({_BUILT})
"""

INTERACTION_HOURLY_SALES_SQL = f"""
SELECT strftime(received_at, '%Y/%m/%d %H') AS hour, product, split_part(route, ' ', 1) AS category,
       CAST(sum(price) AS DECIMAL(28,2)) AS total_price
FROM ({_BUILT}) WHERE action = 'BUY'
GROUP BY ALL
"""

_SHORT_PRICE = """CASE WHEN price IS NULL THEN 'null' WHEN price = 0 THEN '0'
     ELSE rtrim(rtrim(CAST(price AS VARCHAR), '0'), '.') END"""

TRACK_INTERACTIONS_JOB_SQL = f"""
SELECT received_at, strftime(date_trunc('second', received_at), '%Y%m%d%H') AS hour_key,
       strftime(date_trunc('second', received_at), '%Y%m%d%H%M%S') || '.txt' AS file_name,
       concat_ws('|', strftime(date_trunc('second', received_at), '%Y/%m/%d %H:%M:%S'),
                 coalesce(action, 'null'), coalesce(agent, 'null'), coalesce(product, 'null'),
                 {_SHORT_PRICE}, coalesce(route, 'null')) AS line
FROM ({_BUILT})
"""

# --- catalogue feeds ----------------------------------------------------------------

_NUMERIC = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _string(doc: str, name: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{name}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{name}') END"


_GOOD = "body IS NOT NULL AND NOT regexp_matches(body, '^\\s*$') AND json_valid(body)"

FLAT_CATALOG_SQL = f"""
WITH d AS (
    SELECT doc_id, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
    FROM product_feeds WHERE {_GOOD} AND json_type(body) = 'ARRAY'
), e AS (SELECT doc_id, pos, json_extract(body, '$[' || pos || ']') AS e FROM d)
SELECT doc_id, CAST(pos AS INTEGER) AS position, 'Clothes' AS category,
       {_string('e', 'title')} AS title,
       CASE WHEN json_type(e, '$.price') IN {_NUMERIC}
            THEN TRY_CAST(json_extract_string(e, '$.price') AS DECIMAL(18,2)) END AS price,
       {_string('e', 'image')} AS image, CAST(NULL AS VARCHAR) AS cover,
       {_string('e', 'description')} AS description
FROM e
"""

NESTED_CATALOG_SQL = f"""
WITH d AS (
    SELECT doc_id, json_extract(body, '$.works') AS works,
           unnest(range(CAST(json_array_length(json_extract(body, '$.works')) AS BIGINT))) AS pos
    FROM subject_feeds
    WHERE {_GOOD} AND json_type(body) = 'OBJECT' AND json_type(body, '$.works') = 'ARRAY'
), w AS (SELECT doc_id, pos, json_extract(works, '$[' || pos || ']') AS w FROM d)
SELECT doc_id, CAST(pos AS INTEGER) AS position, 'Books' AS category,
       {_string('w', 'title')} AS title, CAST(NULL AS DECIMAL(18,2)) AS price,
       CAST(NULL AS VARCHAR) AS image,
       CASE WHEN json_type(w, '$.cover_id') IN {_NUMERIC}
                 AND json_extract_string(w, '$.cover_id') <> '0'
            THEN 'https://covers.example.org/b/id/' || json_extract_string(w, '$.cover_id') || '-L.jpg'
            ELSE '' END AS cover,
       CAST(NULL AS VARCHAR) AS description
FROM w
"""

CATALOG_LISTING_SQL = f"""
SELECT category, doc_id, position, title,
       CASE WHEN image IS NOT NULL AND image <> '' THEN image ELSE cover END AS image_url,
       CASE WHEN description IS NOT NULL AND description <> '' THEN description
            ELSE 'No description available' END AS description,
       CASE WHEN price IS NOT NULL AND price <> 0 THEN '$' || CAST(price AS VARCHAR)
            ELSE 'No price available' END AS list_price,
       CASE WHEN price IS NOT NULL AND price <> 0 THEN CAST(price AS VARCHAR) ELSE 'N/A' END AS detail_price
FROM (SELECT * FROM ({FLAT_CATALOG_SQL}) UNION ALL SELECT * FROM ({NESTED_CATALOG_SQL}))
"""

CATALOG_JOB_SQL = CATALOG_LISTING_SQL

CATALOG_DOC_VALIDATION_SQL = """
SELECT * FROM (
    SELECT 'products' AS feed, doc_id,
           CASE WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'missing'
                WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body) <> 'ARRAY' THEN 'wrong_shape' END AS reason
    FROM product_feeds
    UNION ALL
    SELECT 'subjects' AS feed, doc_id,
           CASE WHEN body IS NULL OR regexp_matches(body, '^\\s*$') THEN 'missing'
                WHEN NOT json_valid(body) THEN 'invalid_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'wrong_shape'
                WHEN coalesce(json_type(body, '$.works'), '') <> 'ARRAY' THEN 'wrong_shape' END AS reason
    FROM subject_feeds)
WHERE reason IS NOT NULL
"""

# --- report text files ------------------------------------------------------------------

REPORT_TEXT_LINES_SQL = f"""
SELECT replace(replace(hour, '/', ''), ' ', '') || '.txt' AS file_name,
       concat_ws('|', coalesce(hour, 'None'), coalesce(product, 'None'), coalesce(category, 'None'),
                 CASE WHEN total_price IS NULL THEN 'None'
                      WHEN ends_with(rtrim(CAST(total_price AS VARCHAR), '0'), '.')
                      THEN rtrim(CAST(total_price AS VARCHAR), '0') || '0'
                      ELSE rtrim(CAST(total_price AS VARCHAR), '0') END) AS line
FROM ({HOURLY_SALES_SQL})
"""

REPORT_ROUNDTRIP_SQL = _report_fields(
    f"SELECT file_name, line AS value FROM ({REPORT_TEXT_LINES_SQL})", "file_name"
)


# --- products ---------------------------------------------------------------------

_ALL_PRODUCTS = f"""
SELECT title AS product, category FROM ({FLAT_CATALOG_SQL}) WHERE title IS NOT NULL
UNION ALL SELECT title, category FROM ({NESTED_CATALOG_SQL}) WHERE title IS NOT NULL
"""

PRODUCT_FUNNEL_SQL = f"""
WITH logged AS (
    SELECT product, category, count(*) FILTER (action = 'HOVER') AS hovers,
           count(*) FILTER (action = 'ENTER_PRODUCT_DETAILS') AS details,
           count(*) FILTER (action = 'BUY') AS purchases,
           sum(price) FILTER (action = 'BUY') AS total_price
    FROM (SELECT *, split_part(route, ' ', 1) AS category FROM ({PARSED_SQL}))
    WHERE ts IS NOT NULL AND action IN ('HOVER', 'ENTER_PRODUCT_DETAILS', 'BUY')
    GROUP BY product, category
), listed AS (SELECT DISTINCT product, category, true AS there FROM ({_ALL_PRODUCTS}))
SELECT CASE WHEN there THEN c.product ELSE l.product END AS product,
       CASE WHEN there THEN c.category ELSE l.category END AS category,
       coalesce(there, false) AS in_catalog, coalesce(hovers, 0) AS hovers, coalesce(details, 0) AS details,
       coalesce(purchases, 0) AS purchases, CAST(total_price AS DECIMAL(38,2)) AS total_price
FROM logged l FULL JOIN listed c
  ON l.product IS NOT DISTINCT FROM c.product AND l.category IS NOT DISTINCT FROM c.category
"""

SOLD_PRICE_CHECK_SQL = f"""
WITH listings AS (
    SELECT c.title, c.position, c.price, c.doc_id, f.fetched_at
    FROM ({FLAT_CATALOG_SQL}) c JOIN product_feeds f USING (doc_id) WHERE c.title IS NOT NULL
), matched AS (
    SELECT s.file_path, s.line_no, s.ts, s.product, s.price, l.price AS listed_price, l.doc_id,
           row_number() OVER (PARTITION BY s.file_path, s.line_no
                              ORDER BY l.fetched_at DESC, l.doc_id DESC, l.position DESC) AS place
    FROM ({SALES_DIMENSIONS_SQL}) s JOIN listings l ON l.title = s.product AND l.fetched_at <= s.ts
)
SELECT * EXCLUDE (place) FROM matched
WHERE place = 1 AND listed_price <> 0 AND price IS DISTINCT FROM listed_price
"""

WEEKLY_BESTSELLERS_SQL = f"""
WITH weeks AS (
    SELECT CAST(date_trunc('week', strptime(hour[:10], '%Y/%m/%d')) AS DATE) AS week_start, category, product,
           CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
    FROM ({HOURLY_SALES_SQL}) GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start, category
                                      ORDER BY total_price DESC, product NULLS FIRST) AS INT) AS rank
    FROM weeks WHERE total_price IS NOT NULL
)
SELECT r.week_start, r.category, r.rank, r.product, r.total_price, b.rank AS previous_rank
FROM ranked r LEFT JOIN ranked b
  ON b.week_start = r.week_start - 7 AND b.category IS NOT DISTINCT FROM r.category
 AND b.product IS NOT DISTINCT FROM r.product
WHERE r.rank <= 10
"""

TITLE_VARIANTS_SQL = f"""
WITH spelt AS (
    SELECT product, trim(lower(regexp_replace(product, '{_WS}+', ' ', 'g')), ' ') AS title,
           count(*) AS purchases, sum(price) AS total_price
    FROM ({SALES_DIMENSIONS_SQL}) WHERE product IS NOT NULL GROUP BY product
)
SELECT s.product, (SELECT m.product FROM spelt m WHERE m.title = s.title ORDER BY m.purchases DESC, m.product LIMIT 1) AS main_product,
       purchases, CAST(total_price AS DECIMAL(38,2)) AS total_price
FROM spelt s WHERE (SELECT count(*) FROM spelt o WHERE o.title = s.title) > 1
"""
