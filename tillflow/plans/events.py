"""Encoding, publishing, decoding and splitting events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from tillflow.events import (
    CART_ADD,
    EVENT_FIELDS,
    PURCHASE,
    VIEW,
    is_valid,
    with_event_date,
)
from tillflow.messages import POSITION_COLUMNS, decode
from tillflow.plans import sql
from tillflow.sources.tables import (
    read_retained_events,
    retained_topics,
    shop_events_to_publish,
)
from tillflow.sources.topics import StoredTopics
from tillflow.storage.scratch import scratch_path

_PUBLISHED_FIELDS = (
    "user_id bigint, product_id bigint, category string, event_type string, price double, "
    "timestamp string, store_id string, store_type string, city string, province string, "
    "location struct<lat: double, lon: double>"
)


def publish_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the shop events as topic messages for the streaming jobs to consume.

    The producer does not validate or deduplicate. Returns each stored message with the values
    parsed from its payload, which match the source row.
    """
    topics = StoredTopics(spark, f"{root or scratch_path(spark)}/topics")
    topics.publish(shop_events_to_publish(spark, data_dir))
    return (
        topics.read()
        .select("topic", col("payload").cast("string"))
        .select("*", inline(array(from_json("payload", _PUBLISHED_FIELDS))))
        .select("*", "location.*")
        .drop("location")
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each retained message into topic, partition, offset, event fields and a validity flag.

    Unparseable fields become null instead of raising errors, so check this output when an event is
    missing from a metric.
    """
    decoded_df = decode(retained_topics(spark, data_dir).read())
    return decoded_df.select(
        *POSITION_COLUMNS, *EVENT_FIELDS, is_valid().alias("is_valid")
    )


DECODE_MESSAGES_SQL = f"""WITH {sql.MESSAGES}
SELECT topic, partition_no, offset_no, {sql.EVENT_COLUMNS},
       user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL AS is_valid
FROM decoded"""


def _dated_events(spark: SparkSession, data_dir: str, *types: str) -> DataFrame:
    return with_event_date(
        read_retained_events(spark, data_dir, *types).select(*EVENT_FIELDS)
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retained events that have a user, type and valid timestamp, with their UTC date."""
    return _dated_events(spark, data_dir)


VALID_EVENTS_SQL = f"""WITH {sql.MESSAGES}
SELECT {sql.EVENT_COLUMNS}, event_ts::DATE AS event_date FROM sent"""


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchases from all topics, with their UTC date."""
    return _dated_events(spark, data_dir, PURCHASE)


PURCHASE_EVENTS_SQL = f"{VALID_EVENTS_SQL} WHERE event_type = 'purchase'"


def view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid page views from all topics, with their UTC date."""
    return _dated_events(spark, data_dir, VIEW)


VIEW_EVENTS_SQL = f"{VALID_EVENTS_SQL} WHERE event_type = 'page_view'"


def cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid cart adds from all topics, with their UTC date."""
    return _dated_events(spark, data_dir, CART_ADD)


CART_EVENTS_SQL = f"{VALID_EVENTS_SQL} WHERE event_type = 'add_to_cart'"
