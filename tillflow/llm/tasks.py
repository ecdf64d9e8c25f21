"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import io
import threading
import uuid
import weakref
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillflow
from tillflow.session import settings, shuffle_partitions
from tillflow.storage.folder import Folder
from tillflow.storage.scratch import materialize_as_parquet, scratch_path

BATCH_BYTES = 4 << 20

Columns = Mapping[str, object]
Row = dict[str, Any]

_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each batch (at most ``BATCH_BYTES``, or a single oversized row) to named columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes an iterator so it can keep state across batches."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunk for batch in batches for chunk in split_batch(batch)):
            yield pa.record_batch(dict(columns), arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_col: str,
    func: Callable[..., Columns],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Group by the integer column ``group_col`` and map each group to named columns.

    The caller must bound the group size. Groups are assigned to partitions round-robin by id, which
    balances better than hash partitioning. If ``beside`` is given, it is cogrouped on the same
    column and ``func`` receives its matching rows as a second table.
    """
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def group_by_id(input_df: DataFrame):
        return input_df.repartitionById(
            shuffle_partitions(input_df.sparkSession), group_col
        ).groupBy(group_col)

    def process_group(*tables: pa.Table) -> pa.Table:
        result = pa.table(dict(func(*tables)), arrow_schema)
        pa.default_memory_pool().release_unused()
        return result

    if beside is None:
        return group_by_id(df).applyInArrow(lambda table: process_group(table), schema)
    return (
        group_by_id(df)
        .cogroup(group_by_id(beside))
        .applyInArrow(lambda a, b: process_group(a, b), schema)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    return (row for batch in batches for row in batch.to_pylist())


def batch_rows(rows: Iterable[Row]) -> Iterator[Columns]:
    """Buffer rows into columnar batches of roughly ``BATCH_BYTES``."""
    columns, buffered_bytes = defaultdict(list), 0
    for row in rows:
        for name, value in row.items():
            columns[name].append(value)
            buffered_bytes += 32 + (len(value) if isinstance(value, str | bytes) else 0)
        if buffered_bytes > BATCH_BYTES:
            yield columns
            columns, buffered_bytes = defaultdict(list), 0
    if columns:
        yield columns


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory and clean up its upstream shuffle files."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP):
        return materialize_as_parquet(df, path)


def materialize_bucketed(dfs: Sequence[DataFrame], key: str, path: str) -> DataFrame:
    """Like ``materialize``, but bucket the output so grouping by ``key`` needs no shuffle.

    The DataFrames are appended sequentially. Those partitioned on the key with ``hash_repartition``
    produce one file per task. Spark only supports bucketed writes through its catalog, so an
    external table is registered in the current database for the duration of this call.
    """
    spark = dfs[0].sparkSession
    table_name = f"tillflow_{uuid.uuid4().hex}"
    # A union of these tables only preserves bucketing if the key is an alias, not a table column.
    bucket_col = f"_bucketed_{key}"
    try:
        with settings(spark, _SHUFFLE_CLEANUP):
            for df in dfs:
                writer = (
                    df.withColumnRenamed(key, bucket_col)
                    .write.mode("append")
                    .format("parquet")
                )
                writer.bucketBy(shuffle_partitions(spark), bucket_col).saveAsTable(
                    table_name, path=path
                )
        return spark.table(table_name).withColumnRenamed(bucket_col, key)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk is a single row or at most ``BATCH_BYTES``."""
    if batch.num_rows > 1 and batch.nbytes > BATCH_BYTES:
        yield from split_batch(batch[: batch.num_rows // 2])
        yield from split_batch(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(tillflow.__file__).parent
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = Folder(spark, scratch_path(spark, "code"))
        folder.write_bytes("tillflow-tasks.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile((folder / "tillflow-tasks.zip").uri)
        _shipped_contexts.add(spark.sparkContext)


def _prepare_arrow_udf(spark: SparkSession, schema: str) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
