"""Erase account data from tables that contain user ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.maintenance.archives import PARTITIONS_PER_COMMIT
from tillflow.maintenance.superseded import (
    SupersededFile,
    delete_current_run_files,
    list_superseded_files,
)
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import materialize_as_parquet


def erase_users(table: PlainTable, accounts: DataFrame) -> list[SupersededFile]:
    """Delete rows whose ``user_id`` is in ``accounts``, rewriting only the affected partitions.

    Partitions are committed in batches, so a rerun resumes where the previous run stopped. Returns
    the superseded files written by earlier runs. These may still contain the users' rows, so the
    erasure is not complete until they are deleted too.
    """
    accounts = materialize_as_parquet(
        accounts.select(col("user_id").cast("string")).distinct()
    )
    affected_partitions = table.partitions_of(
        table.read().join(accounts, "user_id", "left_semi")
    )
    for start in range(0, len(affected_partitions), PARTITIONS_PER_COMMIT):
        files = table.files(affected_partitions[start : start + PARTITIONS_PER_COMMIT])
        df = table.read_entries(files)
        retained_df = df.join(accounts, "user_id", "left_anti").select(*df.columns)
        with table.change() as transaction:
            transaction.add(table.in_large_files(retained_df))
            transaction.drop(files)
    delete_current_run_files(list_superseded_files(table))
    return list_superseded_files(table)
