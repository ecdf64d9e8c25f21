"""Topic sources backed by Kafka or Parquet files, with a common message schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from tillflow.messages import ALL_TOPICS, encode, valid_events
from tillflow.operators.rows import empty_dataframe
from tillflow.session import get_message_task_count, with_unsorted_writes
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import scratch_path

# The topic comes last because it may be a partition column.
MESSAGE_SCHEMA = "partition_no int, offset_no bigint, broker_ts timestamp, payload binary, topic string"

# Kafka partitions are few and skewed, so split them into offset ranges that decode in seconds.
_MESSAGES_PER_TASK = 200_000

# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Each open file buffers one row group, and a row group is the smallest unit a task can decode.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.block.row.count.limit": 20_000,
}


class Topics(ABC):
    """A subscription to a comma-separated list of topics."""

    topics: str
    batch_limit: int | None

    @property
    def names(self) -> list[str]:
        return [name.strip() for name in self.topics.split(",")]

    @abstractmethod
    def messages(self) -> DataFrame:
        """Return the messages as a streaming DataFrame with ``MESSAGE_SCHEMA``."""

    @abstractmethod
    def publish(self, shop_events: DataFrame) -> None:
        """Publish each shop event to the topic for its event type."""

    def events(self, *event_types: str) -> DataFrame:
        """Return a stream of valid events, optionally filtered by event type."""
        return valid_events(self.messages(), *event_types)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match ``MESSAGE_SCHEMA``."""
    return records.select(
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("broker_ts"),
        col("value").alias("payload"),
        "topic",
    )


def to_kafka_records(shop_events: DataFrame) -> DataFrame:
    """Encode shop events as keyless Kafka records, which the connector routes by ``topic``."""
    return encode(shop_events).withColumnRenamed("payload", "value")


def append_messages(messages: DataFrame, path: str, partition_col: str) -> None:
    """Append messages without sorting them, partitioned by a low-cardinality column."""
    df = empty_dataframe(
        with_unsorted_writes(messages.sparkSession), messages.schema
    ).union(messages)
    df.write.mode("append").options(**_ROW_GROUP_OPTIONS).partitionBy(
        partition_col
    ).parquet(path)


@dataclass(frozen=True)
class BrokerTopics(Topics):
    """Topics on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package.

    ``batch_limit`` caps the messages per batch. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    topics: str = ALL_TOPICS
    starting_offsets: str = "latest"
    batch_limit: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscription(self) -> dict[str, str]:
        read_options = {
            "subscribe": ",".join(self.names),
            "startingOffsets": self.starting_offsets,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }
        if self.batch_limit is not None:
            read_options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return read_options | self.connection()

    def messages(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.subscription())
        )

    def publish(self, shop_events: DataFrame) -> None:
        to_kafka_records(shop_events).write.save(
            format="kafka", mode="append", **self.connection()
        )


@dataclass(frozen=True)
class StoredTopics(Topics):
    """Topics backed by a Parquet file or directory; new files are read as new messages.

    ``batch_limit`` caps the files per batch. If unset, the backlog is read as a single batch.
    """

    spark: SparkSession
    path: str
    topics: str = ALL_TOPICS
    batch_limit: int | None = None
    skipped: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the currently stored messages as a batch DataFrame."""
        return self._subscribed(
            self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
        )

    def messages(self) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        if self.batch_limit is not None:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        path = self.path
        if Folder(self.spark, path).is_file():
            # The file stream source rejects a file path but accepts a glob matching only that file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self._subscribed(reader.parquet(path))

    def publish(self, shop_events: DataFrame) -> None:
        """Append events to one directory per topic. Each write task acts as a topic partition."""
        first_offset = self._reserve_offsets(shop_events.count())
        messages = encode(shop_events).withColumns(
            {
                "partition_no": spark_partition_id(),
                "offset_no": monotonically_increasing_id() % _ROWS_PER_TASK
                + first_offset,
                "broker_ts": current_timestamp(),
            }
        )
        append_messages(messages, self.path, "topic")

    def from_latest(self, as_of: datetime | None = None) -> StoredTopics:
        """Subscribe from the end of each partition, either now or at the time ``as_of``."""
        messages = (
            self.read()
            if as_of is None
            else self.read().where(col("broker_ts") < as_of)
        )
        end_offsets = messages.groupBy("topic", "partition_no").agg(
            F.max("offset_no").alias("end_offset")
        )
        path = f"{scratch_path(self.spark)}/end_offsets"
        end_offsets.write.parquet(path)
        return replace(
            self, skipped=self.spark.read.schema(end_offsets.schema).parquet(path)
        )

    def _reserve_offsets(self, count: int) -> int:
        """Reserve ``count`` offsets and return the first. Scan topics only if no counter exists."""
        offsets_dir = Folder(self.spark, self.path).create() / "_offsets"
        first_offset = offsets_dir.last_number("next=", default=None)
        if first_offset is None:
            messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)
            (first_offset,) = messages.agg(zeroifnull(F.max("offset_no") + 1)).first()
        offsets_dir.raise_number("next=", first_offset + count)
        return first_offset

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        messages = messages.where(col("topic").isin(self.names))
        if self.skipped is not None:
            is_new = col("end_offset").isNull() | (col("offset_no") > col("end_offset"))
            joined_df = messages.join(self.skipped, ["topic", "partition_no"], "left")
            messages = joined_df.where(is_new).select(*messages.columns)
        if num_tasks := get_message_task_count(self.spark):
            offset_bucket = shiftright("offset_no", 10)
            return messages.repartition(
                num_tasks, "topic", "partition_no", offset_bucket
            )
        return messages
