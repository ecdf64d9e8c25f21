"""The three event archives, stored as Parquet under ``archive=NAME/event_date=YYYY-MM-DD``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import StructType

from tillflow.events import (
    CART_ADD,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    PURCHASE,
    SHOP_TYPES,
    VIEW,
    is_type,
    with_event_date,
)
from tillflow.storage.plain import PlainTable

# Event types not listed here are not archived.
ARCHIVE_BY_EVENT_TYPE = {PURCHASE: "orders", VIEW: "views", CART_ADD: "cart"}

PARTITION_COLUMNS = ("archive", "event_date")
COLUMNS = (*PARTITION_COLUMNS, *EVENT_FIELDS)


def with_archive(events: DataFrame) -> DataFrame:
    """Filter to archived event types and add the ``archive`` and ``event_date`` columns."""
    archive_map = create_map(
        *(lit(x) for pair in ARCHIVE_BY_EVENT_TYPE.items() for x in pair)
    )
    routed_df = with_event_date(events).withColumn(
        "archive", archive_map[col("event_type")]
    )
    return routed_df.where(is_type(*SHOP_TYPES))


class Archives(PlainTable):
    """The order, view and cart archives under one root directory."""

    def __init__(self, spark: SparkSession, path: str, keep_superseded: bool = False):
        super().__init__(spark, path, PARTITION_COLUMNS, keep_superseded)

    def schema(self) -> StructType:
        return StructType.fromDDL(f"archive string, event_date date, {EVENT_SCHEMA}")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append valid events in a single commit, leaving existing files unchanged."""
        super().append(with_archive(df).select(*COLUMNS), batch_id)

    def dated(
        self,
        first: date | None = None,
        last: date | None = None,
        archive: str | None = None,
    ) -> list[str]:
        """List the partitions from ``first`` to ``last`` inclusive, optionally for one archive."""

        def matches_filters(partition: str) -> bool:
            archive_name, date_str = (
                segment.partition("=")[2] for segment in partition.split("/")
            )
            # Years before 1 or after 9999 are valid in a partition path but not in a Python date.
            date_parts = tuple(map(int, date_str.rsplit("-", 2)))
            return (
                archive in (None, archive_name)
                and (first is None or date_parts >= first.timetuple()[:3])
                and (last is None or date_parts <= last.timetuple()[:3])
            )

        return list(filter(matches_filters, self.partitions()))
