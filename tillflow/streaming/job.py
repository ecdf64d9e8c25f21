"""Base classes for streaming jobs. Each job stores its output and checkpoint under one root.

Batch IDs reset with a new checkpoint, so an output must stay paired with its checkpoint.
"""

from __future__ import annotations

import json
import time
import zlib
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar, Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.events import is_valid
from tillflow.operators.event_time import CLOCK_OFFSET
from tillflow.session import preferred_settings, settings
from tillflow.sources.replay import Replay
from tillflow.sources.topics import Topics
from tillflow.storage.changelog import Changelog, get_latest_versions
from tillflow.storage.declared import DeclaredTable
from tillflow.storage.folder import Folder
from tillflow.storage.plain import PlainTable
from tillflow.storage.upserts import UpsertTable

# A date in the year 11476, later than any timestamp a message can represent.
_FAR_FUTURE_SECONDS = 300_000_000_000
_YEAR_10001 = timedelta(days=2_933_263)

AS_FAST_AS_POSSIBLE = timedelta(0)


class EventSource(Protocol):
    """A streaming source of events, either topics or their landing table."""

    def events(self, *event_types: str) -> DataFrame: ...


def trigger_options(interval: timedelta | None) -> dict:
    """Return options for a processing-time trigger, or ``availableNow`` if ``interval`` is None."""
    if interval is None:
        return {"availableNow": True}
    return {"processingTime": f"{interval // timedelta(milliseconds=1)} milliseconds"}


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the started queries and stop them on exit, or if any query fails to start."""
    with ExitStack() as stack:
        started = []
        for query in queries:
            stack.callback(query.stop)
            started.append(query)
        yield started


def await_queries(
    queries: Iterable[StreamingQuery], poll_seconds: float = 0.02
) -> None:
    """Wait for all queries to terminate. On the first failure, stop the rest and raise it."""
    with running(queries) as pending:
        while pending:
            time.sleep(poll_seconds)
            for query in [query for query in pending if not query.isActive]:
                query.awaitTermination()
                pending.remove(query)


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available data."""
    # The first call may return based on a source poll that began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


@dataclass
class StreamJob(ABC):
    """A single streaming query. Restarting with the same root resumes from its checkpoint."""

    name: ClassVar[str]
    needs_idle_batches: ClassVar[bool] = False
    required_settings: ClassVar[dict[str, str]] = {}

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/{self.name}"

    @abstractmethod
    def results(self, source: EventSource) -> DataFrame:
        """Build the streaming DataFrame of this job's results."""

    @abstractmethod
    def writer(self, results_df: DataFrame) -> DataStreamWriter:
        """Configure the stream writer for the results."""

    @abstractmethod
    def holds_batches(self) -> bool:
        """Return whether any batch has been committed to the output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current output. Safe to call from any session while the job is running."""

    def start(
        self,
        source: EventSource,
        interval: timedelta | None = None,
        idle_batches: bool = False,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, or by default process only the backlog.

        ``idle_batches`` enables no-data micro-batches so the watermark can evict state while no
        data arrives. They are always enabled for jobs whose output waits on the watermark.
        """
        if not Folder(self.spark, self.checkpoint).exists() and self.holds_batches():
            raise ValueError(
                f"{self.path} has lost its checkpoint and would ignore new batches"
            )
        writer = (
            self.writer(self.results(source))
            .queryName(f"{self.name}-{zlib.crc32(self.path.encode()):08x}")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options(interval))
        )
        conf = preferred_settings(self.spark) | self.required_settings
        enable_idle_batches = idle_batches or self.needs_idle_batches
        conf["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            enable_idle_batches
        ).lower()
        with settings(self.spark, conf):
            return writer.start()

    def run(self, source: EventSource) -> Self:
        """Process all available data, then stop."""
        await_queries([self.start(source)])
        return self

    def replay(self, replay: Replay, before: str | None = None) -> Self:
        """Process one batch per delivery, up to but excluding the label ``before``."""
        deque(run_replay([self], replay, before), maxlen=0)
        return self


def run_replay(
    jobs: Sequence[StreamJob],
    replay: Replay,
    before: str | None = None,
    through: StreamJob | None = None,
) -> Iterator[str]:
    """Run jobs concurrently, one batch per delivery, yielding each label after its batch commits.

    ``through`` is an optional upstream job that is also an ``EventSource``, such as a landing
    table. If given, only that job decodes the messages, and the other jobs stream from it.
    """
    stages = [(jobs, replay.topics)]
    if through is not None:
        stages = [([through], replay.topics), (jobs, through)]
    if replay.delivered:
        for stage, source in stages:
            await_queries(job.start(source) for job in stage)
    started = (
        job.start(source, AS_FAST_AS_POSSIBLE)
        for stage, source in stages
        for job in stage
    )
    with running(started) as queries:
        for label in replay.deliveries(before):
            for query in queries:
                catch_up(query)
            yield label


@dataclass
class AppendJob(StreamJob):
    """Appends final rows through Spark's file sink, which commits each batch exactly once."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    def writer(self, results_df: DataFrame) -> DataStreamWriter:
        DeclaredTable(self.spark, self.path).declare(results_df.schema)
        writer = results_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(*self.partition_by)

    def holds_batches(self) -> bool:
        return Folder(self.spark, self.path).has_streamed_batches()

    def read(self) -> DataFrame:
        return DeclaredTable(self.spark, self.path).read()


@dataclass
class TimeoutJob(AppendJob):
    """An append job whose rows become final only when the watermark passes them."""

    needs_idle_batches = True

    @property
    def _end_signal(self) -> Folder:
        return Folder(self.spark, f"{self.checkpoint}-end")

    def events_until_end(self, source: EventSource, *event_types: str) -> DataFrame:
        """Return the source events, plus an end-of-input marker once ``finish`` is called.

        The marker advances the watermark past all events but not past itself, so it is never
        emitted. Any further valid event fails the job rather than being dropped as late data.
        """
        events = source.events(*event_types)
        if self.is_finished():
            error_message = (
                f"{self.path} was finished and takes no further events; use a new root"
            )
            events = events.where(assert_true(~is_valid(), error_message).isNull())
        end_markers = self.spark.readStream.text(self._end_signal.create().path).select(
            col("value").alias("user_id"),
            col("value").alias("product_id"),
            timestamp_seconds(lit(_FAR_FUTURE_SECONDS)).alias("event_ts"),
        )
        return events.unionByName(end_markers, allowMissingColumns=True)

    def is_finished(self) -> bool:
        """Return whether the checkpointed watermark is past every possible event time."""
        commits_dir = Folder(self.spark, f"{self.checkpoint}/commits")
        if not (
            batch_ids := [int(name) for name in commits_dir.names() if name.isdecimal()]
        ):
            return False
        commit = json.loads(commits_dir.read_text(str(max(batch_ids))).splitlines()[-1])
        return (
            timedelta(milliseconds=commit["nextBatchWatermarkMs"]) - CLOCK_OFFSET
            > _YEAR_10001
        )

    def finish(self, source: Topics) -> Self:
        """Process all available data and signal end of input to flush pending rows.

        This is irreversible. Use ``run`` if more data may arrive.
        """
        if source.batch_limit is not None:
            self.run(source)
        if not self._end_signal.names("end"):
            self._end_signal.write_text("end.txt", "end of input")
        return self.run(source)


@dataclass
class BatchJob(StreamJob):
    """Writes each micro-batch's updated rows via ``foreachBatch``, idempotently by batch ID."""

    @property
    @abstractmethod
    def table(self) -> PlainTable | UpsertTable:
        """The output table, which tracks its committed batches."""

    @abstractmethod
    def prepare(self, results_df: DataFrame) -> None:
        """Initialize the output so it is readable before the first batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch to the output atomically."""

    def writer(self, results_df: DataFrame) -> DataStreamWriter:
        self.prepare(results_df)
        return results_df.writeStream.outputMode("update").foreachBatch(
            self._store_once
        )

    def holds_batches(self) -> bool:
        return self.table.has_batch(0)

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The batch was written before a crash, but must still run to rebuild streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)


@dataclass(kw_only=True)
class ChangelogJob(BatchJob):
    """Appends each batch's updated rows to a changelog, then passes them to ``on_stored``."""

    on_stored: Callable[[DataFrame, int], None] | None = None

    @cached_property
    def table(self) -> Changelog:
        return Changelog(self.spark, self.path)

    def prepare(self, results_df: DataFrame) -> None:
        self.table.declare(results_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_batch(batch_df, batch_id)
        if self.on_stored is not None:
            self.on_stored(self.table.read_batch(batch_id), batch_id)


class AggregateJob(ChangelogJob):
    """Stores a running aggregate as a changelog. Reads return the latest version of each key."""

    keys: ClassVar[tuple[str, ...]]
    values: ClassVar[tuple[str, ...]]

    def fold(self) -> None:
        """Compact the changelog so reads scan two batches. The job can continue running."""
        self.table.fold(self.keys, self.values)

    def read(self) -> DataFrame:
        return get_latest_versions(self.table.read(), self.keys, self.values)


class UpsertJob(BatchJob):
    """Maintains a keyed table by upserting only the keys that changed in each batch."""

    @staticmethod
    @abstractmethod
    def combined(df: DataFrame) -> DataFrame:
        """Reduce any number of stream or table rows to the current rows for each key."""

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(self.spark, self.path, self.combined)

    def prepare(self, results_df: DataFrame) -> None:
        self.table.declare(results_df.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.combined(batch_df), batch_id)

    def fold(self) -> Self:
        """Compact the output to only the current rows for external readers. Stop the job first."""
        self.table.fold()
        return self
