"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import is_local
from tillflow.storage.folder import Folder, generate_run_scoped_name


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillflow-"))
    return configured_dir or sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str = "work") -> str:
    """Return the path of a new, empty, session-scoped directory accessible to all executors."""
    return Folder(spark, _shared_folder(spark)).temporary(f"tillflow-{label}").path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new temporary path accessible to all executors and delete it on exit."""
    folder = Folder(spark, _shared_folder(spark)) / generate_run_scoped_name()
    try:
        yield folder
    finally:
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage with an eager checkpoint that survives executor loss."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark has accurate size statistics.

    A small result is then broadcast before the other side of a join is shuffled. A checkpoint only
    inherits its plan's size estimate, which grows over iterative self-joins until planning stalls.
    ``path`` must not exist yet; it defaults to a location in a new scratch directory.
    """
    path = path or f"{scratch_path(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
