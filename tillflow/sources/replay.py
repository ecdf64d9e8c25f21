"""Replay stored messages in arrival order to simulate or reprocess a stream."""

from collections import deque
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillflow.functions.time import utc_date
from tillflow.sources.topics import StoredTopics, append_messages
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import scratch_path


class Replay:
    """Stages messages and releases them to ``topics`` one delivery at a time.

    By default, messages are grouped into deliveries by the date of ``broker_ts``; any expression
    whose string value sorts in arrival order also works. A delivery may have any number of files.
    They are published in one atomic rename, so a stream reads them as a single micro-batch.
    """

    def __init__(self, messages: DataFrame, delivery_key: Column | None = None):
        spark = messages.sparkSession
        work_dir = Folder(spark, scratch_path(spark, "replay"))
        self._held = work_dir / "held"
        self._inbox = work_dir / "inbox"
        # The glob below must match at least one path before the first delivery.
        (self._inbox / "empty").create()
        self.topics = StoredTopics(spark, f"{self._inbox.path}/*")

        labelled_df = messages.withColumn(
            "delivery",
            utc_date(col("broker_ts")) if delivery_key is None else delivery_key,
        )
        append_messages(labelled_df, self._held.path, "delivery")
        self.delivered: list[str] = []
        self.pending = deque(
            name.partition("=")[2] for name in self._held.names("delivery=")
        )

    def deliver(self) -> str:
        """Release the next delivery and return its label."""
        label = self.pending.popleft()
        (self._held / f"delivery={label}").move_to(self._inbox / label)
        self.delivered.append(label)
        return label

    def deliveries(self, before: str | None = None) -> Iterator[str]:
        """Lazily release deliveries up to ``before`` (exclusive), yielding each label."""
        while self.pending and (before is None or self.pending[0] < before):
            yield self.deliver()

    def deliver_all(self, before: str | None = None) -> None:
        """Release all pending deliveries up to the label ``before`` (exclusive)."""
        deque(self.deliveries(before), maxlen=0)
