"""Fault injection for testing the recovery of streaming jobs."""

from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tillflow.streaming.job import ChangelogJob, EventSource


class SimulatedCrash(Exception):
    """Raised to fail a streaming query deliberately."""


def crash_before_commit(job: ChangelogJob, source: EventSource) -> None:
    """Simulate the worst-case failure: write the next batch, then crash before checkpointing it."""
    written_batch_ids = []

    def crash(_: DataFrame, batch_id: int) -> None:
        written_batch_ids.append(batch_id)
        raise SimulatedCrash(
            f"recovery drill: batch {batch_id} is stored but not committed"
        )

    try:
        replace(job, on_stored=crash).run(source)
    except StreamingQueryException:
        if not written_batch_ids:
            raise
