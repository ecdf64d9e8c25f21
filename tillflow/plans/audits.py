"""Data quality audits of the event history, retained topics and changelogs."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import quality
from tillflow.analytics.directories import get_majority_labels
from tillflow.events import PURCHASE, to_decoded_schema
from tillflow.operators.rows import stacked
from tillflow.plans import sql
from tillflow.sources.tables import (
    read_history,
    read_table,
    read_retained_events,
    retained_topics,
    shop_events,
)

_LOG_KEYS = {
    "minute_sales_log": "minute_window",
    "avg_ticket_log": "user_id",
    "category_views_log": "category",
}


def event_quality_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per store, across both valid and invalid rows.

    A row can fail several checks. ``repeats`` counts exact duplicates after the first occurrence.
    """
    return quality.audit_store_quality(shop_events(spark, data_dir))


EVENT_QUALITY_BY_STORE_SQL = f"""
SELECT store_id, count(*) AS event_count,
       count(*) FILTER (user_id IS NULL OR event_type IS NULL OR event_ts IS NULL) AS invalid,
       count(*) FILTER (NOT {sql.IS_SHOP_EVENT_TYPE}) AS unknown_type,
       count(*) - count(product_id) AS no_product, count(*) - count(category) AS no_category,
       count(*) - count(price) AS no_price, count(*) FILTER (price <= 0) AS bad_price,
       count(*) - count(geo.lat + geo.lon) AS no_position,
       count(*) - count(DISTINCT shop_events) AS repeats
FROM shop_events GROUP BY store_id"""


def reconcile_history_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile valid events between the history and the topics, by event date.

    Row counts include duplicates; the other columns count distinct events.
    """
    history_df = to_decoded_schema(read_history(spark, data_dir))
    return quality.reconcile_events(history_df, read_retained_events(spark, data_dir))


RECONCILE_HISTORY_WITH_TOPICS_SQL = f"""WITH {sql.HISTORY_AS_TEXT}, {sql.MESSAGES},
stored AS (SELECT ({sql.EVENT_COLUMNS}) AS event, event_ts, count(*) AS h
           FROM history_as_text GROUP BY ALL),
retained AS (SELECT ({sql.EVENT_COLUMNS}) AS event, event_ts, count(*) AS t FROM sent GROUP BY ALL)
SELECT event_ts::DATE AS event_date, coalesce(sum(h), 0)::BIGINT AS history_rows,
       coalesce(sum(t), 0)::BIGINT AS topic_rows, count(h + t) AS in_both,
       count(*) - count(t) AS only_history, count(*) - count(h) AS only_topics,
       count(*) FILTER (h <> t) AS copies_differ
FROM stored FULL JOIN retained USING (event, event_ts) GROUP BY ALL"""


def topic_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by topic and event type to detect producers writing to the wrong topic.

    A misrouted event of a known type still reaches its output, because jobs route on the payload.
    """
    return quality.audit_routing(read_retained_events(spark, data_dir))


TOPIC_ROUTING_AUDIT_SQL = f"""WITH {sql.MESSAGES}
SELECT topic, event_type, {sql.TOPIC_NAME} AS expected_topic, count(*) AS messages,
       topic <> expected_topic AS misrouted, {sql.IS_SHOP_EVENT_TYPE} AS reaches_output,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM sent GROUP BY topic, event_type"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset range, gaps and share of its topic to detect loss and skew.

    All messages are counted, regardless of payload.
    """
    return quality.audit_offsets(read_table(spark, data_dir, "topic_messages"))


TOPIC_OFFSET_AUDIT_SQL = """WITH stepped AS (
    SELECT *, coalesce(offset_no - 1 - lag(offset_no)
                       OVER (PARTITION BY topic, partition_no ORDER BY offset_no), 0) AS gap
    FROM topic_messages
)
SELECT topic, partition_no, count(*) AS messages, min(offset_no) AS first_offset,
       max(offset_no) AS last_offset, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM stepped GROUP BY topic, partition_no"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each top-level payload field and JSON type, with when it was first and last seen.

    The decoder drops undeclared fields and may null unexpected types, so new rows here are the
    first sign of schema drift in a producer.
    """
    return quality.profile_schema_drift(retained_topics(spark, data_dir).read())


PAYLOAD_FIELD_DRIFT_SQL = f"""WITH {sql.MESSAGES}
SELECT field_name,
       CASE json_type(body, '/' || field_name)
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       field_name IN ('user_id', 'product_id', 'category', 'event_type', 'price', 'timestamp',
                      'store_id', 'store_type', 'city', 'province') AS declared
FROM (SELECT body, broker_ts, unnest(list_distinct(json_keys(body))) AS field_name FROM objects)
GROUP BY ALL"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-to-broker latency in seconds per store to detect slow links and clock skew.

    Counts messages that exceed each of the two lateness thresholds. ``ahead`` counts those
    timestamped more than a second after their arrival. The quantiles are exact.
    """
    return quality.compute_arrival_delays(read_retained_events(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""WITH {sql.MESSAGES}
SELECT store_id, count(*) AS messages, count(*) FILTER (delay < -1) AS ahead,
       count(*) FILTER (delay > 120) AS over_2_min, count(*) FILTER (delay > 1800) AS over_30_min,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.99) AS p99_delay,
       max(delay) AS max_delay
FROM (SELECT store_id, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM sent)
GROUP BY store_id"""


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late purchases dropped from one-minute windows under six watermark delays.

    The delays range from zero to a day. Assumes the worst case, where the watermark advances after
    every message. Use this to choose the watermark delay for the sales stream.
    """
    return quality.estimate_watermark_losses(
        read_retained_events(spark, data_dir, PURCHASE)
    )


LATENESS_ALLOWANCE_LOSS_SQL = f"""WITH {sql.MESSAGES},
purchases AS (
    SELECT price, date_trunc('minute', event_ts) AS minute_start,
           max(event_ts) OVER (ORDER BY epoch_us(broker_ts)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM sent WHERE event_type = 'purchase'
)
SELECT allowance_minutes, count(minute_start) AS lost_orders,
       coalesce(sum(price), 0) AS lost_sales, count(DISTINCT minute_start) AS minutes_affected,
       count(minute_start) / (SELECT nullif(count(*), 0) FROM purchases) AS lost_share
FROM (SELECT unnest([0, 2, 10, 30, 120, 1440]) AS allowance_minutes)
LEFT JOIN purchases ON newest >= minute_start + (allowance_minutes + 1) * INTERVAL 1 MINUTE
GROUP BY allowance_minutes"""


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long after an event its duplicates arrive, and the orders and revenue they add."""
    return quality.compute_duplicate_delays(read_retained_events(spark, data_dir))


RESEND_DELAY_PROFILE_SQL = f"""WITH {sql.MESSAGES},
copies AS (
    SELECT *, broker_ts - first(broker_ts) OVER sendings AS delay FROM sent
    WINDOW sendings AS (PARTITION BY {sql.EVENT_COLUMNS} ORDER BY broker_ts)
    QUALIFY row_number() OVER sendings > 1
)
SELECT [m FOR m IN [1, 10, 60, 360, 1440] IF delay <= m * INTERVAL 1 MINUTE][1] AS within_minutes,
       count(*) AS copies, count(*) FILTER (event_type = 'purchase') AS extra_orders,
       coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS extra_sales
FROM copies GROUP BY 1"""


def changelog_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each changelog's duplicated batches and the share of rows compaction would remove."""
    summaries = {
        name: quality.summarize_changelog(read_table(spark, data_dir, name), [key])
        for name, key in _LOG_KEYS.items()
    }
    return stacked(summaries, "log_name")


CHANGELOG_HEALTH_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS log_name, count(*) AS stored_rows, count(DISTINCT [{key}]) AS live_keys,
       count(DISTINCT batch_id) AS batches,
       count(DISTINCT batch_id) FILTER (copies > 1) AS retried_batches,
       1 - live_keys / nullif(stored_rows, 0) AS stale_share
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, {key}) AS copies FROM {name})"""
    for name, key in _LOG_KEYS.items()
)


def _majority_labels_sql(key: str, fields: str) -> str:
    return f"""WITH {sql.HISTORY},
spellings AS (
    SELECT {key}, field_name, label, count(*) AS n,
           sum(n) OVER (PARTITION BY {key}, field_name) AS labelled, sum(n) OVER meaning AS agreeing
    FROM (UNPIVOT history ON {fields} INTO NAME field_name VALUE label)
    WHERE {key} IS NOT NULL AND trim(label, ' ') <> '' GROUP BY 1, 2, 3
    WINDOW meaning AS (PARTITION BY {key}, field_name, nfc_normalize(lower(trim(label, ' '))))
    QUALIFY row_number() OVER (meaning ORDER BY n DESC, label) = 1
)
SELECT {key}, field_name, label, labelled::BIGINT AS labelled, (agreeing - n)::BIGINT AS respelled,
       (labelled - agreeing)::BIGINT AS conflicting
FROM spellings
QUALIFY row_number() OVER (PARTITION BY {key}, field_name ORDER BY agreeing DESC, label) = 1"""


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's most frequent type, city and province, with mismatch counts."""
    return get_majority_labels(
        read_history(spark, data_dir), "store_id", ["store_type", "city", "province"]
    )


STORE_DIRECTORY_SQL = _majority_labels_sql("store_id", "store_type, city, province")


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most frequent category, with spelling variant and conflict counts."""
    return get_majority_labels(
        read_history(spark, data_dir), "product_id", ["category"]
    )


PRODUCT_CATEGORIES_SQL = _majority_labels_sql("product_id", "category")
