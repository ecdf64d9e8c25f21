"""Maintenance jobs for the daily archives. Run one at a time; the stream can keep running."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, lit

from tillflow.functions.aggregates import sums
from tillflow.storage.archives import COLUMNS, PARTITION_COLUMNS, Archives, with_archive
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import cached

TARGET_FILE_BYTES = 256 * 1024 * 1024
PARTITIONS_PER_COMMIT = 32

_MAX_CONCURRENT_COMPACTIONS = 8


class RowCountMismatch(Exception):
    """Raised when compacted files have a different row count from the files they would replace."""


def merge_new_events(archives: Archives, events: DataFrame) -> None:
    """Deduplicate events and append those not yet archived, reading only the affected dates.

    Events are duplicates if all ten fields match under null-safe equality.
    """
    with cached(with_archive(events).select(*COLUMNS)) as incoming:
        existing = archives.read(archives.partitions_of(incoming))
        # Unlike an anti-join, grouping the union collapses heavy duplication before the shuffle.
        combined = incoming.withColumn("is_new", lit(True)).unionByName(
            existing.withColumn("is_new", lit(False))
        )
        deduplicated = combined.groupBy(*COLUMNS).agg(every("is_new").alias("is_new"))
        archives.append(deduplicated.where("is_new"))


def compact(table: PlainTable, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files into evenly sized files of up to about ``target_bytes``.

    Each partition is listed, rewritten, validated and committed independently, so an interrupted
    run keeps its completed partitions and leaves the rest unchanged. The data is read once; input
    and output row counts come from the Parquet footers.
    """

    @inheritable_thread_target(table.spark)
    def compact_partition(partition: str) -> None:
        file_sizes = table.files([partition])
        small_files = {
            name: size for name, size in file_sizes.items() if size < target_bytes
        }
        num_output_files = math.ceil(sum(small_files.values()) / target_bytes)
        if num_output_files >= len(small_files):
            return
        df = table.read_entries(small_files)
        with table.change() as transaction:
            staging_dir = transaction.add(df.repartition(num_output_files))
            written_rows = sum(
                (staging_dir / name).parquet_rows() for name in staging_dir.files()
            )
            expected_rows = sum(
                (table.folder / name).parquet_rows() for name in small_files
            )
            if written_rows != expected_rows:
                raise RowCountMismatch(
                    f"{partition}: expected {expected_rows} rows, wrote {written_rows}"
                )
            transaction.drop(small_files)

    with ThreadPoolExecutor(_MAX_CONCURRENT_COMPACTIONS) as pool:
        list(pool.map(compact_partition, table.partitions()))


class RetentionPolicy:
    """Retains raw events for recent dates and daily totals per product for older dates."""

    def __init__(self, archives: Archives):
        self.archives = archives
        self.summary = PlainTable(
            archives.spark, f"{archives.folder.path}_summary", PARTITION_COLUMNS
        )

    def expire(self, cutoff_date: date) -> None:
        """Roll up events through ``cutoff_date`` into the summary and drop them from the archives.

        The totals are added and the files dropped in one transaction, so no event is lost or
        double-counted. Late-arriving events for an expired date are rolled up by the next call.
        """
        candidate_partitions = self.archives.dated(last=cutoff_date)
        expired_partitions = [
            partition
            for partition in candidate_partitions
            if self.archives.files([partition])
        ]
        for start in range(0, len(expired_partitions), PARTITIONS_PER_COMMIT):
            partitions = expired_partitions[start : start + PARTITIONS_PER_COMMIT]
            files = self.archives.files(partitions)
            totals = _daily_totals(self.archives.read_entries(files))
            if self.summary.exists():
                combined = totals.unionByName(self.summary.read(partitions))
                by_product = combined.groupBy(*PARTITION_COLUMNS, "product_id")
                totals = by_product.agg(*sums("event_count", "price_sum"))
            with self.archives.change() as transaction:
                transaction.replace(totals, of=self.summary)
                transaction.drop(files)

    def daily_totals(self) -> DataFrame:
        """Return the daily totals for all dates, labelled with their storage ``tier``."""

        def read_tiers() -> DataFrame:
            raw_totals = _daily_totals(self.archives.read()).withColumn(
                "tier", lit("raw")
            )
            if not self.summary.exists():
                return raw_totals
            return raw_totals.unionByName(
                self.summary.read().withColumn("tier", lit("summary"))
            )

        totals = self.archives.between_changes(read_tiers)
        return totals.select(
            *PARTITION_COLUMNS, "product_id", "tier", "event_count", "price_sum"
        )


def _daily_totals(events: DataFrame) -> DataFrame:
    return events.groupBy(*PARTITION_COLUMNS, "product_id").agg(
        count("*").alias("event_count"), F.sum("price").alias("price_sum")
    )
