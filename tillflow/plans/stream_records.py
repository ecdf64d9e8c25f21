"""Streaming jobs that persist events, messages and activity records from the retained topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.events import to_decoded_schema
from tillflow.plans import sql
from tillflow.sources.tables import read_history, retained_topics
from tillflow.storage.scratch import scratch_path
from tillflow.streaming.activity import CustomerTable, SilentStores, UserSessions
from tillflow.streaming.console import TopicTail
from tillflow.streaming.intake import Archiving, Deduplication, Quarantine

TAIL_START = datetime(2025, 4, 1, tzinfo=UTC)
HANDOVER = datetime(2025, 3, 30, tzinfo=UTC)


def stream_daily_archives(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive the stream for downstream batch jobs and return the archived rows.

    Events are routed to an archive by type and partitioned by event date. Duplicates are not
    removed, and unknown event types are left to the quarantine job.
    """
    job = Archiving(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_DAILY_ARCHIVES_SQL = f"""WITH {sql.MESSAGES}
SELECT {sql.ARCHIVE_NAME} AS archive, event_ts::DATE AS event_date, {sql.EVENT_COLUMNS}
FROM sent WHERE {sql.IS_SHOP_EVENT_TYPE}"""


def stream_tail_from_latest(
    spark: SparkSession, data_dir: str, start: datetime = TAIL_START
) -> DataFrame:
    """Tail the topics from ``start`` for debugging, printing and returning the new messages.

    Earlier messages are skipped based on each partition's offset at ``start``, not on event time.
    """
    subscription = retained_topics(spark, data_dir).from_latest(as_of=start)
    return TopicTail(spark, scratch_path(spark)).run(subscription).read()


STREAM_TAIL_FROM_LATEST_SQL = f"""WITH {sql.MESSAGES}, {sql.received_after(TAIL_START)}
SELECT topic, partition_no, offset_no, user_id, product_id, event_type, price, event_ts
FROM received"""


def stream_deduplicate_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate valid events so that consumers do not double-count resends.

    Duplicates match on all ten decoded fields, regardless of topic, offset or JSON formatting.
    """
    job = Deduplication(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read().drop("event_date")


STREAM_DEDUPLICATE_EVENTS_SQL = (
    f"WITH {sql.MESSAGES} SELECT DISTINCT {sql.EVENT_COLUMNS} FROM sent"
)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be archived, so that their producers can be fixed.

    Each row has the first matching rejection reason. The stored table also holds the raw payload.
    """
    job = Quarantine(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read().drop("payload")


QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {sql.MESSAGES}
SELECT topic, partition_no, offset_no, broker_ts, payload_bytes,
       CASE WHEN coalesce(payload_bytes, 0) = 0 THEN 'no_payload'
            WHEN NOT is_object THEN 'not_json_object'
            WHEN event_type IS NULL THEN 'missing_event_type'
            WHEN user_id IS NULL THEN 'missing_user_id'
            WHEN timestamp_text IS NULL THEN 'missing_timestamp'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            WHEN NOT {sql.IS_SHOP_EVENT_TYPE} THEN 'unknown_event_type' END AS reason
FROM decoded WHERE reason IS NOT NULL"""


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = HANDOVER,
) -> DataFrame:
    """Build lifetime customer records from historical and streaming events.

    Events before ``since`` come from the history and the rest from the topics, so overlapping days
    are counted once. ``last_city`` is the latest non-null city by event time.
    """
    job = CustomerTable(spark, root or scratch_path(spark), since=since)
    job.seed(to_decoded_schema(read_history(spark, data_dir)))
    return job.run(retained_topics(spark, data_dir)).fold().read()


STREAM_CUSTOMER_UPSERT_SQL = f"""WITH {sql.HISTORY_AS_TEXT}, {sql.MESSAGES}
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen,
       count(*) FILTER (event_type = 'purchase') AS total_orders,
       avg(price) FILTER (event_type = 'purchase') AS avg_ticket,
       first(city ORDER BY event_ts DESC, city) FILTER (city IS NOT NULL) AS last_city
FROM (FROM history_as_text WHERE event_ts < '{HANDOVER:%F}'
      UNION ALL SELECT {sql.EVENT_COLUMNS} FROM sent WHERE event_ts >= '{HANDOVER:%F}')
GROUP BY ALL"""


def stream_user_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None, finish: bool = True
) -> DataFrame:
    """Sessionize each user's events at gaps of over 30 minutes and aggregate each session.

    ``finish`` marks the end of the input, which closes any open sessions and finalizes ``root``.
    """
    job = UserSessions(spark, root or scratch_path(spark))
    return (job.finish if finish else job.run)(retained_topics(spark, data_dir)).read()


STREAM_USER_SESSIONS_SQL = f"""WITH {sql.MESSAGES}
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS event_count, {sql.TYPE_COUNTS},
       sum(price) FILTER (event_type = 'purchase') AS total_sales
FROM ({sql.sessions("sent")}) GROUP BY user_id, session_no"""


def stream_silent_stores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect outages as gaps of over two hours, in broker time, between a store's messages.

    ``silent_until`` is null for an ongoing gap. Hours when a store is closed are not excluded.
    """
    job = SilentStores(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_SILENT_STORES_SQL = f"""WITH {sql.MESSAGES}
SELECT store_id, broker_ts AS silent_from,
       lead(broker_ts) OVER (PARTITION BY store_id ORDER BY broker_ts) AS silent_until,
       (epoch_us(coalesce(silent_until, max(broker_ts) OVER ())) - epoch_us(broker_ts)) / 1e6
           AS silent_seconds
FROM sent WHERE store_id IS NOT NULL QUALIFY silent_seconds > 7200"""
