"""Ingestion jobs that land, archive, deduplicate or quarantine incoming messages."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from tillflow.analytics.quality import get_rejected_messages
from tillflow.events import EVENT_FIELDS, SHOP_TYPES, is_type, with_event_date
from tillflow.sources.topics import Topics
from tillflow.storage.archives import Archives
from tillflow.storage.declared import DeclaredTable
from tillflow.storage.folder import Folder
from tillflow.storage.plain import PlainTable
from tillflow.streaming.job import AppendJob, BatchJob, EventSource


@dataclass(kw_only=True)
class LandingJob(AppendJob):
    """Decodes each message once into a short-lived landing table for downstream streaming jobs.

    Those jobs read the file sink's metadata log on every trigger. Files older than ``retention``
    expire from the log, after which a storage lifecycle rule may delete them. Consumers must not
    lag by more than that. Only events of the given ``types`` are written; if empty, all valid ones.

    Output is unpartitioned, since partitioning by type would make each task sort all its rows. A
    topic holds mostly one type, so Parquet statistics still let readers skip most other events.
    """

    name = "landing"

    retention: timedelta = timedelta(days=3)
    types: tuple[str, ...] = SHOP_TYPES

    @property
    def partition_by(self) -> tuple[str, ...]:
        """Preserve existing partitioning by event type, as Spark cannot read a mixed layout."""
        return (
            ("event_type",)
            if Folder(self.spark, self.path).names("event_type=")
            else ()
        )

    def results(self, source: EventSource) -> DataFrame:
        events = (
            source.events().where(is_type(*self.types))
            if self.types
            else source.events()
        )
        # A file stream needs its partition column last.
        return events.select(*events.drop("event_type").columns, "event_type")

    def writer(self, results: DataFrame) -> DataStreamWriter:
        retention_ms = self.retention // timedelta(milliseconds=1)
        return super().writer(results).option("retention", f"{retention_ms}ms")

    def events(self, *types: str) -> DataFrame:
        """Read the landing table as a stream, optionally filtered by event type."""
        schema = DeclaredTable(self.spark, self.path).schema()
        events = self.spark.readStream.schema(schema).parquet(self.path)
        return events.where(is_type(*types)) if types else events


class Archiving(BatchJob):
    """Splits the valid events into the three daily archives."""

    name = "archives"

    @cached_property
    def table(self) -> Archives:
        return Archives(self.spark, self.path)

    def results(self, source: EventSource) -> DataFrame:
        return source.events().select(*EVENT_FIELDS)

    def prepare(self, results: DataFrame) -> None:
        self.table.declare(self.table.schema())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class Deduplication(BatchJob):
    """Deduplicates events, regardless of how far apart the duplicates arrive.

    There is no event id, so state is keyed on all ten fields and never expires. It tracks the
    timestamps of the first and latest batch containing each event, which is new if they are equal.
    Partial aggregation collapses bursts of duplicates within each task before the shuffle.
    """

    name = "distinct_events"

    @cached_property
    def table(self) -> PlainTable:
        return PlainTable(self.spark, self.path, ["event_date"])

    def results(self, source: EventSource) -> DataFrame:
        events = source.events().withColumn("batch_ts", current_timestamp())
        is_new = (F.min("batch_ts") == F.max("batch_ts")).alias("is_new")
        distinct_events = events.groupBy(*EVENT_FIELDS).agg(is_new)
        return with_event_date(distinct_events.where("is_new").drop("is_new"))

    def prepare(self, results: DataFrame) -> None:
        self.table.declare(results.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class Quarantine(AppendJob):
    """Stores each message excluded from the archives, with its raw payload and rejection reason."""

    name = "quarantine"

    def results(self, source: Topics) -> DataFrame:
        # Rejections are rare, so rebalance to avoid a nearly empty file per decoding task.
        return get_rejected_messages(source.messages()).hint("rebalance")
