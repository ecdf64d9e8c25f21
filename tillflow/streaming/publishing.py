"""Continuously publish incoming shop events to topics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.sources.topics import Topics
from tillflow.streaming.job import trigger_options


def start_publishing(
    shop_events: DataFrame,
    topics: Topics,
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish a stream of shop events, resuming from a checkpoint.

    Delivery is at-least-once: topic writes cannot be rolled back, so a batch interrupted by a
    crash is resent. The deduplication job removes the resulting duplicates.
    """
    return (
        shop_events.writeStream.foreachBatch(
            lambda batch_df, _: topics.publish(batch_df)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(interval))
        .start()
    )
