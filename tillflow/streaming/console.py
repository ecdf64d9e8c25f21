"""Console output for streaming queries."""

import gzip
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tillflow.messages import POSITION_COLUMNS
from tillflow.storage.scratch import cached, scratch_folder, scratch_path
from tillflow.streaming.job import ChangelogJob, EventSource, trigger_options

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class ConsoleFeed:
    """Prints each micro-batch under a named header, with one line of untruncated JSON per row.

    Spark's console sink collects the whole batch on the driver. Here the tasks instead write
    compressed scratch files of at most ``chunk_rows`` rows, which are printed one at a time. Set
    ``limit`` to cap the number of rows printed per batch.
    """

    name: str
    limit: int | None = None
    chunk_rows: int = 10_000

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        output_df = batch_df if self.limit is None else batch_df.limit(self.limit)
        json_df = output_df.select(to_json(struct("*"), _JSON_TIMESTAMP_OPTIONS))
        with scratch_folder(batch_df.sparkSession) as chunk_dir:
            writer = json_df.write.option("maxRecordsPerFile", self.chunk_rows)
            writer.text(chunk_dir.path, compression="gzip")
            print(f"--- {self.name}, batch {batch_id} ---")
            for name in chunk_dir.names("part-"):
                print(gzip.decompress(chunk_dir.read_bytes(name)).decode(), end="")

    def start(
        self,
        stream: DataFrame,
        output_mode: str = "update",
        interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Start a query that prints a stream without storing it, always with a new checkpoint."""

        def print_batch(batch_df: DataFrame, batch_id: int) -> None:
            # count() evaluates every partition, which a stateful stream needs to commit its state.
            with cached(batch_df):
                if batch_df.count():
                    self(batch_df, batch_id)

        return (
            stream.writeStream.queryName(self.name)
            .outputMode(output_mode)
            .foreachBatch(print_batch)
            .option("checkpointLocation", scratch_path(stream.sparkSession, "console"))
            .trigger(**trigger_options(interval))
            .start()
        )


@dataclass(kw_only=True)
class TopicTail(ChangelogJob):
    """Prints incoming valid events to the console and records them in a changelog."""

    name = "tail"
    on_stored: ConsoleFeed = ConsoleFeed("new events")

    def results(self, source: EventSource) -> DataFrame:
        display_columns = ("user_id", "product_id", "event_type", "price", "event_ts")
        return source.events().select(*POSITION_COLUMNS, *display_columns)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
