"""Plain Parquet tables with atomic commits.

Overwriting Parquet in place loses the table in a crash. Instead, new files are written to a staging
directory with a manifest of the files they replace. Renaming that directory into ``_pending``
commits the change; the files are then moved into and out of the table. If the writer is
interrupted, the next access completes the moves. When no commit is in progress, any Parquet reader
sees exactly the current rows.

A replaced file is deleted only by the run that wrote it. All others are kept in ``_superseded``.
"""

from __future__ import annotations

import json
import posixpath
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tillflow.operators.rows import empty_dataframe
from tillflow.storage.declared import SCHEMA_FILE, DeclaredTable
from tillflow.storage.folder import Folder, generate_run_scoped_name
from tillflow.storage.scratch import cached, materialize

Combine = Callable[[DataFrame], DataFrame]

SUPERSEDED = "_superseded"

_COMMIT_MANIFEST = "_change.json"
_MAX_ATTEMPTS = 8
_commit_lock = threading.RLock()


class Change:
    """A transaction that adds rows and removes files in one or more sibling tables."""

    def __init__(self, table: PlainTable, draft: Folder):
        self._table = table
        self._draft = draft
        self.dropped: dict[str, list[str]] = {}

    def add(self, df: DataFrame, to: PlainTable | None = None) -> Folder:
        """Stage rows without repartitioning them and return their staging directory."""
        table = to or self._table
        relative_path = self._place_of(table)
        staging_dir = self._draft / str([*self.dropped].index(relative_path))
        df.write.partitionBy(*table.partition_by).parquet(staging_dir.path)
        if not table.exists():
            DeclaredTable(table.spark, staging_dir.path).declare(df.schema)
        return staging_dir

    def drop(self, names: Iterable[str], of: PlainTable | None = None) -> None:
        self.dropped[self._place_of(of or self._table)].extend(names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] = (),
        of: PlainTable | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""
        table = of or self._table
        written = map(
            posixpath.dirname, self.add(table.in_large_files(df), table).files()
        )
        self.drop(
            table.files({*written, *partitions} if table.partition_by else None), table
        )

    def untouched(self) -> set[str]:
        """Return the table's partitions that have no files marked for removal yet."""
        dropped = self.dropped[self._place_of(self._table)]
        return set(self._table.partitions()) - set(map(posixpath.dirname, dropped))

    def _place_of(self, table: PlainTable) -> str:
        relative_path = posixpath.relpath(table.folder.path, self._table.folder.path)
        self.dropped.setdefault(relative_path, [])
        return relative_path


class PlainTable(DeclaredTable):
    """A Parquet table that allows one writer to append while one other writer replaces files.

    A partition is identified by its directory, such as ``event_date=2025-03-10``. Partition values
    must be non-null dates, integers or strings without special characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        keep_superseded: bool = False,
    ):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)
        self.keep_superseded = keep_superseded
        self._pending = self.folder / "_pending"
        self._batches = self.folder / "_batches"

    def exists(self) -> bool:
        self.settle()
        return (self.folder / SCHEMA_FILE).exists()

    def last_batch(self) -> int | None:
        self.settle()
        return self._batches.last_number("last=", default=None)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def partitions(self) -> list[str]:
        """Return the partition directories, including empty ones, without listing data files."""
        self.settle()
        paths = [""]
        for column in self.partition_by:
            children = (
                (parent, (self.folder / parent).names(f"{column}=")) for parent in paths
            )
            paths = [
                posixpath.join(parent, name)
                for parent, names in children
                for name in names
            ]
        return paths

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted paths of the partitions present in ``df``."""
        segments = (concat_ws("=", lit(name), name) for name in self.partition_by)
        paths_df = (
            df.select(*self.partition_by).distinct().select(concat_ws("/", *segments))
        )
        return sorted(name for (name,) in paths_df.collect())

    def files(self, partitions: Iterable[str] | None = None) -> dict[str, int]:
        """Return data file sizes by relative path, optionally limited to the given partitions."""
        self.settle()
        return {
            posixpath.join(partition, name): size
            for partition in ([""] if partitions is None else partitions)
            for name, size in (self.folder / partition).files().items()
        }

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read all or the given partitions. The result is valid until its files are replaced."""
        names = [""] if partitions is None else partitions
        return self.between_changes(
            lambda: self.read_entries(
                name for name in names if (self.folder / name).exists()
            )
        )

    def read_entries(self, names: Iterable[str]) -> DataFrame:
        """Read only the given files or directories."""
        if (schema := self.schema()) is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        if not (paths := [(self.folder / name).path for name in names]):
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(*schema.names)

    def between_changes(self, scan: Callable[[], DataFrame]) -> DataFrame:
        """Return a consistent scan by retrying until two consecutive file listings match.

        The listing never stabilizes if the table is appended to faster than it can be listed, so
        after a few attempts it is accepted as long as none of its files were replaced.
        """

        def scan_with_files() -> tuple[DataFrame, set[str]]:
            self.settle()
            return (df := scan()), set(df.inputFiles())

        df, files = scan_with_files()
        for attempt in count():
            next_df, next_files = scan_with_files()
            if files == next_files or (attempt > 2 and files < next_files):
                return df
            df, files = next_df, next_files

    def in_large_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns so that not every task writes to every partition."""
        if not self.partition_by:
            return df
        return self.in_own_session(df).hint("rebalance", *self.partition_by)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        with self.change(batch_id) as change:
            change.add(self.in_large_files(df))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] = (),
        batch_id: int | None = None,
        covered_by: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``.

        Partitions present only in ``covered_by`` are also cleared. That DataFrame is evaluated only
        if old files remain in a partition that received no new rows.
        """
        with self.change(batch_id) as change:
            change.replace(df, partitions)
            if covered_by is not None:
                untouched = change.untouched()
                if any(self.files([partition]) for partition in untouched):
                    change.drop(
                        self.files(
                            untouched.intersection(self.partitions_of(covered_by))
                        )
                    )

    def merge(self, updates_df: DataFrame, combine: Combine, batch_id: int) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the existing and new rows."""
        with cached(updates_df):
            if not self.has_batch(0):
                self.replace(combine(updates_df), batch_id=batch_id)
                return
            partitions = self.partitions_of(updates_df) if self.partition_by else None
            union_df = self.read(partitions).unionByName(
                updates_df, allowMissingColumns=True
            )
            self.replace(combine(union_df), partitions or (), batch_id)

    @contextmanager
    def change(self, batch_id: int | None = None) -> Iterator[Change]:
        """Yield a transaction that commits, recording any ``batch_id``, if the block succeeds."""
        self.settle()
        with self._pending.publishing(generate_run_scoped_name()) as draft:
            yield (change := Change(self, draft))
            draft.write_text(
                _COMMIT_MANIFEST,
                json.dumps({"dropped": change.dropped, "batch_id": batch_id}),
            )
        self.settle()

    def settle(self) -> None:
        """Apply all pending commits. Another process may be applying them concurrently."""
        with _commit_lock:
            for name in self._pending.names():
                if not name.startswith("_"):
                    _retry_on_missing_file(lambda: self._complete(self._pending / name))

    def _complete(self, commit_dir: Folder) -> None:
        if (text := commit_dir.read_text(_COMMIT_MANIFEST)) is None:
            return
        manifest = json.loads(text)
        run_id = commit_dir.name.partition("-")[0]
        for index, relative_path in enumerate(manifest["dropped"]):
            staging_dir, table_dir = (
                commit_dir / str(index),
                self.folder / relative_path,
            )
            if (staging_dir / SCHEMA_FILE).exists() and not (
                table_dir / SCHEMA_FILE
            ).exists():
                (staging_dir / SCHEMA_FILE).move_to(table_dir.create() / SCHEMA_FILE)
            for name in staging_dir.files():
                partition, file = posixpath.split(name)
                (staging_dir / name).move_to(
                    (table_dir / partition).create() / f"{run_id}-{file}"
                )

        def delete_or_archive(table_dir: Folder, name: str, keep: bool) -> None:
            entry = table_dir / name
            superseded_dir = table_dir / SUPERSEDED / commit_dir.name
            if entry.is_own() and not keep:
                entry.discard()
            elif entry.exists():
                entry.move_to(
                    (superseded_dir / posixpath.dirname(name)).create() / entry.name
                )

        for relative_path, names in manifest["dropped"].items():
            for name in names:
                delete_or_archive(
                    self.folder / relative_path, name, self.keep_superseded
                )
        if manifest["batch_id"] is not None:
            self._batches.raise_number("last=", manifest["batch_id"])
        delete_or_archive(
            self.folder, f"{self._pending.name}/{commit_dir.name}", keep=False
        )


def read_snapshot(read: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a snapshot of data whose files a running job may replace at any time."""
    return _retry_on_missing_file(lambda: materialize(read()))


def _retry_on_missing_file(action: Callable):
    """Run ``action``, retrying with backoff if a file was moved concurrently."""
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        try:
            return action()
        except (OSError, Py4JJavaError, PySparkException) as error:
            patterns = (
                "FileNotFoundException",
                "NOT_EXIST",
                "PATH_NOT_FOUND",
                "could not rename",
            )
            retryable = isinstance(error, FileExistsError) or any(
                p in str(error) for p in patterns
            )
            if attempt == _MAX_ATTEMPTS or not retryable:
                raise
            time.sleep(0.05 * attempt)
