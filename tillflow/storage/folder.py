"""File and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_RUN = uuid.uuid4().hex[:16]


def generate_run_scoped_name() -> str:
    """Generate a unique file or directory name prefixed with the current run ID."""
    return f"{_RUN}-{uuid.uuid4().hex}"


class Folder:
    """A path wrapper for file system operations that DataFrame writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._path_class, child._fs = self._path_class, self._fs
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _location(self):
        return self._path_class(self.path)

    @cached_property
    def _fs(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and authority that Spark resolves."""
        return self._fs.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.isFile(self._location)

    def is_own(self) -> bool:
        """Return whether the current run created this path, based on the run ID in its name."""
        return self.name.removeprefix("_draft-").startswith(f"{_RUN}-")

    def discard(self) -> None:
        """Delete this path recursively. Only paths created by the current run can be deleted."""
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._location, True)

    def has_streamed_batches(self) -> bool:
        """Return whether Spark's file sink has committed a batch to this directory."""
        return bool((self / "_spark_metadata").names())

    def create(self) -> Folder:
        if not self.exists():
            self._fs.mkdirs(self._location)
        return self

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        entry_names = (entry.getPath().getName() for entry in self._entries())
        return sorted(name for name in entry_names if name.startswith(prefix))

    def files(self) -> dict[str, int]:
        """Return file sizes by relative path, recursively, skipping paths that Spark ignores."""
        sizes = {}
        for entry in self._entries():
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                sizes |= {
                    f"{name}/{path}": size
                    for path, size in (self / name).files().items()
                }
            else:
                sizes[name] = entry.getLen()
        return sizes

    def parquet_rows(self) -> int:
        """Return the row count of this Parquet file, reading only its footer."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        file_cls = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile")
        options = getattr(jvm, "org.apache.parquet.HadoopReadOptions")
        reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            file_cls.fromPath(self._location, conf),
            options.builder(conf, self._location).build(),
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def last_number(self, prefix: str, default: int | None = -1) -> int | None:
        """Return the highest ``N`` among the entries named ``prefixN`` or ``prefixN.ext``."""
        numbers = (
            name.removeprefix(prefix).partition(".")[0] for name in self.names(prefix)
        )
        return max(map(int, numbers), default=default)

    def raise_number(self, prefix: str, value: int) -> None:
        """Advance a counter stored in the name of an empty marker file, using a single rename."""
        current_value = self.last_number(prefix, default=None)
        if current_value is None:
            self.write_bytes(f"{prefix}{value}", b"")
        elif current_value < value:
            (self / f"{prefix}{current_value}").move_to(self / f"{prefix}{value}")

    def read_text(self, name: str) -> str | None:
        content = self.read_bytes(name)
        return None if content is None else content.decode()

    def read_bytes(self, name: str) -> bytes | None:
        """Read a small file in this directory, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._fs.open(file._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this directory."""
        with self.publishing(name) as staging_file:
            stream = self._fs.create(staging_file._location, False)
            try:
                stream.write(content)
            finally:
                stream.close()

    def move_to(self, target: Folder) -> None:
        """Atomically rename this path without overwriting an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If another writer creates the target concurrently, Hadoop moves the directory *into* it.
        if not target.is_file() and (target / self._location.getName()).exists():
            raise FileExistsError(target.path)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path and rename it to ``name`` if the block succeeds.

        Spark skips names that start with an underscore, so a crashed writer's staged data is never
        read. Like Spark's own checkpoints, this requires a file system with atomic renames.
        """
        staging_path = self / f"_draft-{generate_run_scoped_name()}"
        try:
            yield staging_path
            staging_path.move_to(self / name)
        except Exception:
            staging_path.discard()
            raise

    def appearing(self) -> AbstractContextManager[Folder]:
        """Stage and publish this path itself, as in ``publishing``. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        parent = self._fs.makeQualified(self._location).getParent().toString()
        return Folder(self.spark, parent).publishing(self._location.getName())

    def temporary(self, label: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        temp_dir = (self / f"{label}-{uuid.uuid4().hex}").create()
        self._fs.deleteOnExit(temp_dir._location)
        return temp_dir

    def _entries(self) -> list:
        statuses = self._fs.listStatus(self._location) if self.exists() else ()
        return [statuses[i] for i in range(len(statuses))]
