"""Correct stored per-minute totals with purchases that arrived after their window closed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillflow.events import PURCHASE, SALES_LATENESS, is_type, with_event_date
from tillflow.functions.time import MINUTE, floor_time, shift_time
from tillflow.messages import POSITION_COLUMNS
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import cached

_MINUTE_KEYS = ["event_date", "window_start"]


class LateSalesRepair:
    """Maintains a per-minute sales table and a side table of late-arriving purchases.

    On-time and late totals are stored in separate columns. A repair overwrites the late totals
    rather than incrementing them, so it is idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.minutes = PlainTable(spark, f"{root}/minute_sales", ["event_date"])
        self.late = PlainTable(spark, f"{root}/late_purchases", ["event_date"])

    def record(
        self, topic_events: DataFrame, allowed_lateness: timedelta = SALES_LATENESS
    ) -> None:
        """Overwrite the on-time totals and the late purchases for each date that has purchases."""
        purchases = with_event_date(topic_events.where(is_type(PURCHASE))).select(
            *POSITION_COLUMNS,
            "broker_ts",
            "event_date",
            floor_time("event_ts", MINUTE).alias("window_start"),
            "price",
        )
        is_late = col("broker_ts") >= shift_time(
            "window_start", MINUTE + allowed_lateness
        )
        late_defaults = {
            "late_orders": lit(0).cast("bigint"),
            "late_sales": lit(None).cast("double"),
        }
        with cached(purchases):
            partitions = (
                self.minutes.partitions_of(purchases) if self.minutes.exists() else []
            )
            self.late.replace(purchases.where(is_late), partitions)
            on_time_totals = _totals(purchases.where(~is_late), "on_time")
            self.minutes.replace(on_time_totals.withColumns(late_defaults), partitions)

    def repair(self) -> None:
        """Upsert late totals into the sales table, rewriting only dates with late purchases."""
        existing = self.minutes.read(self.late.partitions()).drop(
            "late_orders", "late_sales"
        )
        merged = existing.join(_totals(self.late.read(), "late"), _MINUTE_KEYS, "full")
        self.minutes.replace(merged.fillna(0, ["on_time_orders", "late_orders"]))

    def read(self) -> DataFrame:
        """Return each minute's combined totals and repair outcome."""
        on_time_sales = col("on_time_sales")
        late_sales = col("late_sales")
        return self.minutes.read().select(
            "window_start",
            coalesce(on_time_sales + late_sales, on_time_sales, late_sales).alias(
                "total_sales"
            ),
            (col("on_time_orders") + col("late_orders")).alias("total_orders"),
            "late_orders",
            when(col("late_orders") == 0, "unchanged")
            .when(col("on_time_orders") == 0, "inserted")
            .otherwise("updated")
            .alias("outcome"),
        )


def _totals(purchases: DataFrame, prefix: str) -> DataFrame:
    return purchases.groupBy(*_MINUTE_KEYS).agg(
        count("*").alias(f"{prefix}_orders"), F.sum("price").alias(f"{prefix}_sales")
    )
