"""Changelogs that store every version of an aggregate's rows, partitioned by batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from tillflow.storage.plain import PlainTable


def get_latest_versions(
    log_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return the values from the latest batch for each key.

    Versions are running totals and must not be summed. If a batch appears twice, ties are broken
    by the highest ``values``, compared in the order given.
    """
    latest = F.max(struct("batch_id", *values)).alias("newest")
    return (
        log_df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *(f"newest.{name}" for name in values))
    )


class Changelog(PlainTable):
    """A table partitioned by ``batch_id``, where each batch is written once."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["batch_id"])

    def declare(self, schema: StructType) -> None:
        super().declare(StructType(list(schema)).add("batch_id", "long"))

    def last_batch(self) -> int | None:
        return self.folder.last_number("batch_id=", default=None)

    def add_batch(self, df: DataFrame, batch_id: int) -> None:
        """Atomically append the rows changed by a batch."""
        with self.folder.publishing(f"batch_id={batch_id}") as staging_dir:
            self.in_own_session(df).hint("rebalance").write.parquet(staging_dir.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return self.read_entries([f"batch_id={batch_id}"]).drop("batch_id")

    def fold(self, keys: Sequence[str], values: Sequence[str]) -> None:
        """Compact all batches except the latest, keeping one version per key.

        The result is stored under the highest compacted batch ID.
        """
        batch_ids = sorted(int(name.partition("=")[2]) for name in self.partitions())[
            :-1
        ]
        if len(batch_ids) < 2:
            return
        partitions = [f"batch_id={batch_id}" for batch_id in batch_ids]
        latest_df = get_latest_versions(self.read_entries(partitions), keys, values)
        compacted_df = latest_df.withColumn("batch_id", lit(batch_ids[-1])).select(
            *self.schema().names
        )
        with self.change() as change:
            change.add(compacted_df)
            change.drop([*partitions[:-1], *self.files(partitions[-1:])])


class ClosedChangelog(PlainTable):
    """The full version history of a changelog that no stream writes to anymore.

    ``batch_id`` is not a partition column here, so the file count scales with the size of the log
    rather than the number of batches, most of which hold only a few rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)

    def in_large_files(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")
