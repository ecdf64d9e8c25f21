"""Readers for the input tables in a data directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.events import is_type, is_valid
from tillflow.messages import valid_events
from tillflow.session import get_message_task_count
from tillflow.sources.topics import StoredTopics

SHOP_EVENT_SCHEMA = (
    "user_id bigint, product_id bigint, category string, event_type string, price double, "
    "event_ts timestamp, store_id string, store_type string, city string, province string, "
    "geo struct<lat: double, lon: double>"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unvalidated shop events."""
    return spark.read.schema(SHOP_EVENT_SCHEMA).parquet(
        f"{data_dir}/shop_events.parquet"
    )


def shop_events_to_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop events, range-partitioned by event time if a task count is configured."""
    events = shop_events(spark, data_dir)
    num_tasks = get_message_task_count(spark)
    return events.repartitionByRange(num_tasks, "event_ts") if num_tasks else events


def read_history(spark: SparkSession, data_dir: str, *event_types: str) -> DataFrame:
    """Read the valid shop events, optionally filtered by event type."""
    events = shop_events(spark, data_dir).where(is_valid())
    return events.where(is_type(*event_types)) if event_types else events


def retained_topics(spark: SparkSession, data_dir: str) -> StoredTopics:
    """Return a source for the messages retained in the broker's topics."""
    return StoredTopics(spark, f"{data_dir}/topic_messages.parquet")


def read_retained_events(
    spark: SparkSession, data_dir: str, *event_types: str
) -> DataFrame:
    """Read the valid events from the retained messages as a batch DataFrame."""
    return valid_events(retained_topics(spark, data_dir).read(), *event_types)
