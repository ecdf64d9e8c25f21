"""Sessionization: split each key's events into sessions by an inactivity gap.

A session cannot break within a time slot as wide as the gap. Events are therefore pre-aggregated
per key and slot before the shuffle, and only the resulting spans are sorted. The number of spans
per key is bounded by the time range, however many events the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillflow.functions.time import to_micros, micros_between, time_slot_index


def activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    *aggs: Column,
    ts: str = "event_ts"
) -> DataFrame:
    """Aggregate events per key and ``slot`` into ``first_ts``, ``last_ts`` and ``aggs``."""
    return events.groupBy(*keys, time_slot_index(ts, gap).alias("slot")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"), *aggs
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to possibly overlapping spans. Only gaps over ``gap`` end a session."""
    key_window = Window.partitionBy(*keys).orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(previous_end, "first_ts") <= to_micros(gap)
    with_starts = spans.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("first_ts"))
    )
    return with_starts.withColumn(
        "session_start", F.max("session_start").over(key_window)
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge spans into one row per session, with ``first_ts``, ``last_ts`` and ``aggs``."""
    return (
        with_session_start(spans, keys, gap)
        .groupBy(*keys, "session_start")
        .agg(F.max("last_ts").alias("last_ts"), *aggs)
        .withColumnRenamed("session_start", "first_ts")
    )
