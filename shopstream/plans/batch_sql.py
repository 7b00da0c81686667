"""The batch jobs' results stated as DuckDB SQL over the same tables.

Each constant is the SQL of the job of the same name, over views named after
the tables (``shop_events`` ...).  Windows use epoch arithmetic on microseconds,
so they do not depend on any time zone.  Tests compare the jobs with these.
"""

PURCHASE_FILTER_SQL = """
SELECT user_id, event_type, "timestamp", product_id, category, price, file_name, arrival_ts
FROM shop_events WHERE event_type = 'purchase'
"""

EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY event_type
"""

USER_EVENT_COUNTS_SQL = """
SELECT user_id, count(*) AS event_count FROM shop_events GROUP BY user_id
"""

TUMBLING_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 300000000 * 300000000 + 300000000) AS window_end,
       event_type, count(*) AS event_count
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

CATEGORY_WINDOW_COUNTS_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 300000000 * 300000000 + 300000000) AS window_end,
       category, count(*) AS event_count
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

SLIDING_WINDOW_COUNTS_SQL = """
SELECT make_timestamp((epoch_us("timestamp") // 60000000 - i) * 60000000) AS window_start,
       make_timestamp((epoch_us("timestamp") // 60000000 - i) * 60000000 + 300000000) AS window_end,
       event_type, count(*) AS event_count
FROM shop_events, range(5) r(i) WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

_SEGMENTS_TEMPLATE = """
SELECT make_timestamp(epoch_us("timestamp") // {w} * {w}) AS window_start,
       make_timestamp(epoch_us("timestamp") // {w} * {w} + {w}) AS window_end,
       user_id,
       coalesce(list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))), []::VARCHAR[]) AS event_types,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'Buyer'
            WHEN bool_or(event_type = 'cart') THEN 'Cart abandoner'
            WHEN bool_or(event_type = 'view') THEN 'Lurker'
            ELSE 'Unknown' END AS segment
FROM shop_events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_WINDOW_SEGMENTS_SQL = _SEGMENTS_TEMPLATE.format(w=300000000)

CUSTOMER_DAILY_SEGMENTS_SQL = _SEGMENTS_TEMPLATE.format(w=86400000000)

SEGMENT_COUNTS_PER_WINDOW_SQL = f"""
SELECT window_start, window_end, segment, count(*) AS users
FROM ({CUSTOMER_WINDOW_SEGMENTS_SQL}) GROUP BY ALL
"""

JSON_ROUND_TRIP_SQL = """
SELECT user_id, event_type, "timestamp", product_id, category, price FROM shop_events
"""

PRICE_WINDOW_STATS_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us("timestamp") // 300000000 * 300000000 + 300000000) AS window_end,
       category, count(*) AS purchase_count, coalesce(sum(price), 0.0) AS revenue
FROM shop_events WHERE event_type = 'purchase' AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3
"""

ABANDONED_CARTS_SQL = """
SELECT user_id, product_id, max("timestamp") AS last_cart_at FROM shop_events c
WHERE event_type = 'cart' AND user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_events p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id
                  AND p.product_id = c.product_id AND p."timestamp" >= c."timestamp")
GROUP BY user_id, product_id
"""

CUSTOMER_SESSION_SEGMENTS_SQL = """
WITH timed AS (SELECT user_id, event_type, "timestamp" AS t,
                      lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") AS before
               FROM shop_events WHERE "timestamp" IS NOT NULL),
numbered AS (SELECT *, sum((before IS NULL OR epoch_us(t) - epoch_us(before) > 300000000)::INT)
                       OVER (PARTITION BY user_id ORDER BY t) AS session FROM timed)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS event_count,
       coalesce(list_sort(list_distinct(list(event_type) FILTER (WHERE event_type IS NOT NULL))), []::VARCHAR[]) AS event_types,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'Buyer' WHEN bool_or(event_type = 'cart') THEN 'Cart abandoner'
            WHEN bool_or(event_type = 'view') THEN 'Lurker' ELSE 'Unknown' END AS segment
FROM numbered GROUP BY user_id, session
"""

PRODUCT_FUNNEL_SQL = """
WITH known AS (SELECT DISTINCT user_id, product_id, event_type, "timestamp" AS t FROM shop_events
               WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "timestamp" IS NOT NULL),
viewed AS (SELECT user_id, product_id, min(t) AS t FROM known WHERE event_type = 'view' GROUP BY ALL),
carted AS (SELECT user_id, product_id, min(k.t) AS t FROM known k JOIN viewed v USING (user_id, product_id)
           WHERE event_type = 'cart' AND k.t >= v.t GROUP BY ALL),
bought AS (SELECT DISTINCT user_id, product_id FROM known k JOIN carted c USING (user_id, product_id)
           WHERE event_type = 'purchase' AND k.t >= c.t)
SELECT v.product_id, count(*) AS viewers, count(c.user_id) AS cart_users, count(b.user_id) AS buyers, count(b.user_id) / count(*) AS conversion
FROM viewed v LEFT JOIN carted c USING (user_id, product_id) LEFT JOIN bought b USING (user_id, product_id) GROUP BY v.product_id
"""

DAILY_SALES_REPORT_SQL = r"""
WITH first AS (SELECT DISTINCT ON (event_seq) * FROM sequenced_events ORDER BY event_seq, arrival_ts, file_name),
bare AS (SELECT *, translate(regexp_replace(event_type, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'),
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind,
                translate(regexp_replace(category, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS class FROM first)
SELECT make_timestamp(epoch_us("timestamp"))::DATE AS day,
       CASE WHEN class IN ('electronics', 'books', 'fashion', 'home', 'sports') THEN class END AS category,
       count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'cart') AS carts,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases, count(DISTINCT user_id) FILTER (WHERE kind = 'purchase') AS buyers,
       coalesce(sum(price) FILTER (WHERE kind = 'purchase'), 0.0) AS revenue
FROM bare WHERE "timestamp" IS NOT NULL AND kind IN ('view', 'cart', 'purchase') GROUP BY 1, 2
"""
