"""Helpers to create a Spark session or use an existing one without changing its configuration."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Per-user state outgrows the executor heap on a cluster, so keep it on disk in RocksDB.
_CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Avoid overhead that only pays off on a cluster: renames through external processes, checksums on
# top of the local file system's, distributed file listing, and per-stream code compilation.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# A task that writes to a few partitions keeps a file open for each instead of sorting all its rows.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

_SPARK_SHUFFLE_PARTITIONS = 200
_settings_lock = threading.RLock()


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the preferred settings. spark-submit usually sets master and sizing."""
    base_conf = {
        "spark.app.name": "tillflow",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = SparkSession.builder.config(
        map=base_conf | dict(options or {})
    ).getOrCreate()
    for key, value in preferred_settings(spark).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default based on the core count."""
    cores = spark.sparkContext.defaultParallelism
    default_partitions = (
        cores if is_local(spark) else max(cores, _SPARK_SHUFFLE_PARTITIONS)
    )
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(default_partitions)))


def get_message_task_count(spark: SparkSession) -> int | None:
    """Return the repartition count for stored messages and events before decoding or encoding.

    Defaults to None, meaning no shuffle. Set ``spark.tillflow.messageTasks`` if the input files
    have fewer row groups than there are cores.
    """
    return int(spark.conf.get("spark.tillflow.messageTasks", "0")) or None


def preferred_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended job settings. Values already set on the session take precedence."""
    defaults = (_LOCAL_DEFAULTS if is_local(spark) else _CLUSTER_DEFAULTS) | {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _settings_lock:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def with_unsorted_writes(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that defaults to concurrent output file writers.

    Changing this setting in place could fail a write that another thread has already planned.
    """
    new_session = spark.newSession()
    for key, value in (UNSORTED_WRITES | spark.conf.getAll).items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session
