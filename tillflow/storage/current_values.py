"""Incrementally materialize a changelog as a table of current values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from tillflow.storage.upserts import UpsertTable


class CurrentValues:
    """A table of the latest values per key, with their ``batch_id`` and a ``versions`` count.

    If a batch appears twice, ties are broken by the highest values, compared in the order given.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]
    ):
        self.table = UpsertTable(
            spark, path, lambda df: self._newest(df, F.sum("versions"))
        )
        self.keys = list(keys)
        self.values = list(values)

    def apply(self, log_df: DataFrame, end_batch_id: int) -> None:
        """Upsert the batches after the last applied one, up to and including ``end_batch_id``."""
        last_applied_id = self.table.folded.last_batch()
        pending_df = log_df.where(col("batch_id") <= end_batch_id)
        if last_applied_id is not None:
            pending_df = pending_df.where(col("batch_id") > last_applied_id)
        changes_df = self._newest(pending_df, count_distinct("batch_id"))
        self.table.declare(changes_df.schema)
        self.table.upsert(changes_df, end_batch_id)

    def catch_up(self, log_df: DataFrame, num_chunks: int = 1) -> None:
        """Apply the whole changelog in chunks, committing each one separately."""
        min_batch_id, max_batch_id = log_df.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        if min_batch_id is None:
            self.table.declare(self._newest(log_df, count("*")).schema)
            return
        for chunk in range(1, num_chunks + 1):
            self.apply(
                log_df,
                min_batch_id + (max_batch_id - min_batch_id) * chunk // num_chunks,
            )
        self.table.fold()

    def read(self) -> DataFrame:
        return self.table.read()

    def _newest(self, df: DataFrame, version_count: Column) -> DataFrame:
        latest = F.max(struct("batch_id", *self.values)).alias("newest")
        aggregated_df = df.groupBy(*self.keys).agg(
            latest, version_count.alias("versions")
        )
        return aggregated_df.select(*self.keys, "newest.*", "versions")
