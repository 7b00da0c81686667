"""The landing-line jobs stated as DuckDB SQL over the ``raw_lines`` view.

DuckDB's JSON functions tokenise; the feed's rules are spelled out on top.
(DuckDB also accepts NaN and rewrites floats in string fields; the feed's
lines hold neither, so on them the statements and the jobs agree exactly.)
"""

_WS = r"[ \t\n\x0B\f\r]*"
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _text(field: str) -> str:
    return f"""CASE json_type(j, '$.{field}') WHEN 'VARCHAR' THEN json_extract_string(j, '$.{field}')
            WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.{field}')::VARCHAR END"""


# One row per line with its JSON object (j, null when malformed) and the readable timestamp and price.
LANDING_LINES_SQL = f"""
SELECT file_name, line_no, line, arrival_ts,
       regexp_full_match(line, '{_WS}') AS blank,
       obj AS is_object,
       j,
       json_type(j, '$.timestamp') AS ts_type,
       json_type(j, '$.price') AS price_type,
       CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT') THEN to_timestamp(json_extract(j, '$.timestamp')::BIGINT)
            WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '{_ISO}')
            THEN try_cast(CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'), '{_ZONE}') THEN json_extract_string(j, '$.timestamp')
                               ELSE json_extract_string(j, '$.timestamp') || 'Z' END AS TIMESTAMPTZ) END AS ts,
       CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, '$.price')::DOUBLE END AS price
FROM (SELECT *, CASE WHEN obj THEN line END AS j
      FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj FROM raw_lines))
"""

_BAD_TS = "(ts_type IS NOT NULL AND ts_type <> 'NULL' AND ts IS NULL)"
_BAD_PRICE = "(price_type IS NOT NULL AND price_type <> 'NULL' AND price IS NULL)"

_TYPED = f"""
SELECT file_name, line_no, {_text('user_id')} AS user_id, {_text('event_type')} AS event_type, ts AS "timestamp",
       {_text('product_id')} AS product_id, {_text('category')} AS category, price@EXTRA@
FROM ({LANDING_LINES_SQL}) WHERE NOT blank @WHERE@
"""


def _typed(extra: str, where: str) -> str:
    return _TYPED.replace("@EXTRA@", extra).replace("@WHERE@", where)


LANDING_JSON_PARSE_SQL = _typed("", "")

# Parsed lines with their arrival time: the input of the raw-line streams.
LANDING_EVENTS_SQL = _typed(", arrival_ts", "")

LANDING_INGEST_DROP_MALFORMED_SQL = _typed("", f"AND is_object AND NOT {_BAD_TS} AND NOT {_BAD_PRICE}")

LANDING_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN blank THEN 'blank' WHEN NOT is_object THEN 'malformed'
            WHEN {_BAD_TS} OR {_BAD_PRICE} THEN 'bad_value' ELSE 'ok' END AS status,
       CASE WHEN NOT blank AND is_object THEN list_filter([CASE WHEN {_BAD_PRICE} THEN 'price' END, CASE WHEN {_BAD_TS} THEN 'timestamp' END], lambda x: x IS NOT NULL)
            ELSE []::VARCHAR[] END AS bad_fields
FROM ({LANDING_LINES_SQL})
"""

LANDING_WINDOW_SUMMARY_SQL = f"""
WITH timed AS (SELECT *, epoch_us("timestamp") // 300000000 * 300000000 AS start FROM ({LANDING_INGEST_DROP_MALFORMED_SQL}) WHERE "timestamp" IS NOT NULL),
users AS (SELECT start, user_id, count(*) AS n, sum(price) FILTER (WHERE event_type = 'purchase') AS spent, list(event_type) AS types FROM timed GROUP BY ALL)
SELECT make_timestamp(start) AS window_start, make_timestamp(start + 300000000) AS window_end,
       sum(n)::BIGINT AS event_count, coalesce(sum(spent), 0.0) AS revenue,
       count(*) FILTER (WHERE list_contains(types, 'purchase')) AS buyers,
       count(*) FILTER (WHERE list_contains(types, 'cart') AND NOT list_contains(types, 'purchase')) AS cart_abandoners,
       count(*) FILTER (WHERE list_contains(types, 'view') AND NOT list_has_any(types, ['cart', 'purchase'])) AS lurkers,
       count(*) FILTER (WHERE NOT coalesce(list_has_any(types, ['view', 'cart', 'purchase']), false)) AS unknown
FROM users GROUP BY start
"""
