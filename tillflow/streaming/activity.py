"""Streaming jobs for customer records, user sessions and store inactivity."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    session_window,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tillflow.events import (
    BEHAVIOUR_LATENESS,
    PURCHASE,
    SESSION_GAP,
    is_type,
    purchase_price,
    type_counts,
)
from tillflow.functions.aggregates import sums
from tillflow.functions.time import interval_text, seconds_between
from tillflow.operators.event_time import with_watermark_clock
from tillflow.operators.sessions import activity_spans, merge_spans
from tillflow.sources.topics import Topics
from tillflow.storage.plain import PlainTable
from tillflow.streaming.job import BatchJob, EventSource, TimeoutJob, UpsertJob


@dataclass(kw_only=True)
class CustomerTable(UpsertJob):
    """Maintains a lifetime record per user, from history before ``since`` and the stream after."""

    name = "customers"
    since: datetime

    def seed(self, history: DataFrame) -> None:
        """Backfill the table from historical events, unless it already exists."""
        if not self.table.folded.exists():
            backfill_df = history.where(col("event_ts") < self.since)
            self.table.folded.replace(self.combined(self._as_records(backfill_df)))

    def results(self, source: EventSource) -> DataFrame:
        return self._as_records(source.events().where(col("event_ts") >= self.since))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "user_id",
            "first_seen",
            "last_seen",
            "total_orders",
            try_divide("total_sales", "priced_orders").alias("avg_ticket"),
            col("last_place.city").alias("last_city"),
        )

    @staticmethod
    def _as_records(events: DataFrame) -> DataFrame:
        """Convert each event to a partial customer record for aggregation."""
        # The minimum of this struct is the latest event, with ties broken by city name.
        location = struct((-unix_micros("event_ts")).alias("age"), "city")
        return events.select(
            "user_id",
            col("event_ts").alias("first_seen"),
            col("event_ts").alias("last_seen"),
            is_type(PURCHASE).cast("bigint").alias("total_orders"),
            purchase_price().isNotNull().cast("bigint").alias("priced_orders"),
            purchase_price().alias("total_sales"),
            when(col("city").isNotNull(), location).alias("last_place"),
        )

    @staticmethod
    def combined(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *sums("total_orders", "priced_orders", "total_sales"),
            F.min("last_place").alias("last_place"),
        )


@dataclass(kw_only=True)
class UserSessions(TimeoutJob):
    """Sessionizes each user's events and writes a session once no late event can extend it."""

    name = "user_sessions"
    # Merging before the shuffle reduces a shared account to a few partial sessions per task.
    required_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    gap: timedelta = SESSION_GAP
    lateness: timedelta = BEHAVIOUR_LATENESS

    def results(self, source: EventSource) -> DataFrame:
        return (
            with_watermark_clock(self.events_until_end(source), self.lateness)
            .groupBy("user_id", session_window("clock", interval_text(self.gap)))
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
                count("*").alias("event_count"),
                *type_counts(),
                F.sum(purchase_price()).alias("total_sales"),
            )
            .drop("session_window")
        )


@dataclass(kw_only=True)
class SilentStores(BatchJob):
    """Detects gaps longer than ``silence`` in each store's messages, measured in broker time.

    The table holds each store's continuous activity spans and the gap after each one. The last gap
    is open-ended and is measured up to the latest message from any store.
    """

    name = "silent_stores"
    silence: timedelta = timedelta(hours=2)

    @cached_property
    def table(self) -> PlainTable:
        return PlainTable(self.spark, self.path)

    def results(self, source: Topics) -> DataFrame:
        return (
            source.events()
            .where(col("store_id").isNotNull())
            .select("store_id", "broker_ts")
        )

    def prepare(self, results: DataFrame) -> None:
        self.table.declare(
            StructType.fromDDL(
                "store_id string, first_ts timestamp, last_ts timestamp, "
                "silent_until timestamp, silent_seconds double"
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = activity_spans(batch_df, ["store_id"], self.silence, ts="broker_ts")
        self.table.merge(spans, self._runs, batch_id)

    def read(self) -> DataFrame:
        gaps = self.table.read().where(
            col("silent_seconds") > self.silence.total_seconds()
        )
        gap_start = col("last_ts").alias("silent_from")
        return gaps.select("store_id", gap_start, "silent_until", "silent_seconds")

    def _runs(self, spans: DataFrame) -> DataFrame:
        (max_ts_micros,) = spans.agg(unix_micros(F.max("last_ts"))).first()
        next_start = lead("first_ts").over(
            Window.partitionBy("store_id").orderBy("first_ts")
        )
        gap_end = coalesce("silent_until", timestamp_micros(lit(max_ts_micros)))
        return (
            merge_spans(spans, ["store_id"], self.silence)
            .withColumn("silent_until", next_start)
            .withColumn("silent_seconds", seconds_between("last_ts", gap_end))
        )
