"""Common table expressions and query fragments shared by the plans' SQL definitions."""

from datetime import datetime

# ``history``: the valid shop events, with timezone-naive UTC timestamps.
HISTORY = """
history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_ts)) AS event_ts)
    FROM shop_events
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)"""

# ``history`` plus ``history_as_text``: the same events cast to the decoded message schema.
HISTORY_AS_TEXT = f"""{HISTORY},
history_as_text AS (
    SELECT user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, category, event_type,
           price, event_ts, store_id, store_type, city, province
    FROM history
)"""

# ``objects`` and ``decoded``: all messages. ``sent``: messages that contain a valid event.
MESSAGES = r"""
objects AS MATERIALIZED (
    SELECT topic, partition_no, offset_no, make_timestamp(epoch_us(broker_ts)) AS broker_ts,
           octet_length(payload) AS payload_bytes,
           CASE WHEN json_valid(raw) AND regexp_matches(raw, '^\s*\{') THEN raw END AS body
    FROM (SELECT *, try(decode(payload)) AS raw FROM topic_messages)
),
fields AS (
    SELECT * EXCLUDE (body), body IS NOT NULL AS is_object,
           body->>'user_id' AS user_id, body->>'product_id' AS product_id,
           body->>'category' AS category, body->>'event_type' AS event_type,
           CASE WHEN json_type(body, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (body->>'price')::DOUBLE END AS price,
           body->>'timestamp' AS timestamp_text,
           body->>'store_id' AS store_id, body->>'store_type' AS store_type,
           body->>'city' AS city, body->>'province' AS province
    FROM objects
),
decoded AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
        THEN try_cast(timestamp_text AS TIMESTAMP)
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
        THEN make_timestamp(epoch_us(try_cast(timestamp_text AS TIMESTAMPTZ))) END AS event_ts
    FROM fields
),
sent AS (
    SELECT * FROM decoded
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
)"""

EVENT_COLUMNS = (
    "user_id, product_id, category, event_type, price, event_ts, "
    "store_id, store_type, city, province"
)
IS_SHOP_EVENT_TYPE = "event_type IN ('page_view', 'add_to_cart', 'purchase')"
ARCHIVE_NAME = (
    "CASE event_type WHEN 'purchase' THEN 'orders' WHEN 'page_view' THEN 'views' "
    "WHEN 'add_to_cart' THEN 'cart' END"
)
TOPIC_NAME = (
    "CASE event_type WHEN 'page_view' THEN 'page_views' WHEN 'add_to_cart' THEN 'cart_events' "
    "ELSE 'orders' END"
)
TYPE_COUNTS = """count(*) FILTER (event_type = 'page_view') AS views_count,
       count(*) FILTER (event_type = 'add_to_cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS total_orders"""


def received_after(start: datetime) -> str:
    """Build the ``received`` CTE: valid events after each partition's end offset at ``start``."""
    return f"""
received AS (
    SELECT * FROM sent WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT topic, partition_no, max(offset_no) AS end_offset FROM objects
                       WHERE broker_ts < '{start:%Y-%m-%d %H:%M:%S}' GROUP BY ALL) ends
        WHERE ends.topic = sent.topic AND ends.partition_no = sent.partition_no
          AND ends.end_offset >= sent.offset_no)
)"""


def minute_sales(table: str) -> str:
    """Build a query for per-minute sales from a table of valid events."""
    return f"""
SELECT date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       sum(price) AS total_sales, count(*) AS total_orders
FROM {table} WHERE event_type = 'purchase' GROUP BY ALL"""


def product_minute_sales(table: str) -> str:
    """Build a query for sales per product and minute from a table of valid events."""
    return f"""
SELECT product_id, date_trunc('minute', event_ts) AS window_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS orders_count, sum(price) AS product_revenue
FROM {table} WHERE event_type = 'purchase' GROUP BY ALL"""


def avg_tickets(table: str) -> str:
    """Build a query for average order value per buyer from a table of valid events."""
    return f"""
SELECT user_id, avg(price) AS avg_ticket FROM {table} WHERE event_type = 'purchase' GROUP BY ALL"""


def view_counts(table: str, key: str) -> str:
    """Build a query for page view counts grouped by ``key`` from a table of valid events."""
    return f"""
SELECT {key}, count(*) AS views_count FROM {table} WHERE event_type = 'page_view' GROUP BY ALL"""


def top_products(table: str) -> str:
    """Build a query for the five most viewed products in a table of valid events."""
    return f"""
SELECT row_number() OVER (ORDER BY views_count DESC, product_id NULLS LAST)::INT AS place, *
FROM ({view_counts(table, "product_id")}) QUALIFY place <= 5"""


def followed_by(table: str, event_type: str, alias: str) -> str:
    """Build a predicate: ``event_type`` follows within 20 minutes for the same user and product."""
    return f"""EXISTS (
    SELECT 1 FROM {table} later
    WHERE later.event_type = '{event_type}' AND later.user_id = {alias}.user_id
      AND later.product_id = {alias}.product_id
      AND later.event_ts BETWEEN {alias}.event_ts AND {alias}.event_ts + INTERVAL 20 MINUTE)"""


def cart_pairs(table: str) -> str:
    """Build a query for all cart-to-purchase pairs in a table of valid events."""
    return f"""
SELECT user_id, product_id, c.event_ts AS cart_ts, p.event_ts AS purchase_ts
FROM {table} c JOIN {table} p USING (user_id, product_id)
WHERE c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
  AND p.event_ts - c.event_ts BETWEEN INTERVAL 0 MINUTE AND INTERVAL 20 MINUTE"""


def panel_figures(table: str, label_column: str, ticket_label: str) -> str:
    """Union the four dashboard panel queries as ``label_column``, ``item``, ``n``, ``amount``."""
    return f"""
SELECT 'sales_per_minute' AS {label_column}, strftime(window_start, '%Y-%m-%d %H:%M') AS item,
       total_orders AS n, total_sales AS amount FROM ({minute_sales(table)})
UNION ALL SELECT '{ticket_label}', user_id, NULL, avg_ticket FROM ({avg_tickets(table)})
UNION ALL SELECT 'views_by_category', *, NULL FROM ({view_counts(table, "category")})
UNION ALL SELECT 'top_products', product_id, views_count, NULL FROM ({top_products(table)})"""


def sessions(table: str) -> str:
    """Build a query that sessionizes a table of valid events, adding a per-user ``session_no``."""
    return f"""
SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
          OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
FROM (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
      FROM {table})"""
