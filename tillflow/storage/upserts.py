"""A keyed merge-on-read table whose upsert cost is proportional to the changed data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.storage.plain import Combine, PlainTable

MAX_PENDING_FILES = 1000


class UpsertTable:
    """A compacted base table in ``PATH`` with pending upserts in ``PATH_upserts``.

    ``combine`` reduces each key's rows to its current state, regardless of how they are batched. An
    upsert writes only its own rows, which are merged with the base table on read. Compaction runs
    once the pending upserts are as large as the base table, which limits write amplification, or
    once they reach ``MAX_PENDING_FILES`` files. It also refreshes the derived tables in ``views``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Combine,
        views: Mapping[PlainTable, Combine] | None = None,
        keep_superseded: bool = False,
    ):
        self.folded = PlainTable(spark, path, keep_superseded=keep_superseded)
        self.waiting = PlainTable(spark, f"{self.folded.folder.path}_upserts")
        self._combine = combine
        self._views = dict(views or {})

    def declare(self, schema: StructType) -> None:
        """Create the table and its views as empty tables if they do not exist."""
        self.folded.declare(schema)
        for view, transform in self._views.items():
            view.declare(transform(self.folded.read_entries([])).schema)

    def has_batch(self, batch_id: int) -> bool:
        return self.folded.has_batch(batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's combined rows, unless this or a later batch is already committed."""
        if self.has_batch(batch_id):
            return
        with self.folded.change(batch_id) as change:
            change.add(df, to=self.waiting)
        pending = self.waiting.files()
        base = self.folded.files()
        if len(pending) >= MAX_PENDING_FILES or sum(pending.values()) >= sum(
            base.values()
        ):
            self.fold()

    def fold(self) -> None:
        """Compact pending upserts into the base table and views for plain Parquet readers."""
        self.folded.settle()
        if not (pending := self.waiting.files()):
            return
        df = self._combine(
            self.folded.read().unionByName(self.waiting.read_entries(pending))
        )
        with self.folded.change() as change:
            staged_df = self.folded.spark.read.schema(df.schema).parquet(
                change.add(df).path
            )
            change.drop(self.folded.files())
            change.drop(pending, of=self.waiting)
            for view, transform in self._views.items():
                change.replace(transform(staged_df), of=view)

    def read(self) -> DataFrame:
        """Return the base table merged with any pending upserts."""

        def scan() -> DataFrame:
            if not self.waiting.files():
                return self.folded.read_entries([""])
            pending, base = (
                table.read_entries([""]) for table in (self.waiting, self.folded)
            )
            return self._combine(base.unionByName(pending))

        return self.folded.between_changes(scan)
