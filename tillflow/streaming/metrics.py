"""Running aggregates that are stored as changelogs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillflow.analytics import metrics
from tillflow.analytics.sketches import estimated_users, user_sketch
from tillflow.events import (
    BEHAVIOUR_LATENESS,
    PURCHASE,
    SALES_LATENESS,
    SHOP_TYPES,
    VIEW,
    has_product,
)
from tillflow.functions.time import HOUR
from tillflow.operators.event_time import aggregate_by_window
from tillflow.storage.plain import PlainTable
from tillflow.streaming.job import AggregateJob, EventSource


@dataclass(kw_only=True)
class SalesPerMinute(AggregateJob):
    """Revenue and order count per one-minute window. Only purchases advance the watermark."""

    name = "sales_per_minute"
    keys = ("window_start", "window_end")
    values = ("total_sales", "total_orders")

    lateness: timedelta = SALES_LATENESS

    def results(self, source: EventSource) -> DataFrame:
        return metrics.aggregate_sales_by_window(
            source.events(PURCHASE), lateness=self.lateness
        )


@dataclass(kw_only=True)
class ProductSalesPerMinute(AggregateJob):
    """Orders and revenue per product and minute. Without ``lateness``, state is never evicted."""

    name = "product_sales_per_minute"
    keys = ("product_id", "window_start", "window_end")
    values = ("orders_count", "product_revenue")

    lateness: timedelta | None = None

    def results(self, source: EventSource) -> DataFrame:
        return metrics.aggregate_product_sales_by_window(
            source.events(PURCHASE), lateness=self.lateness
        )


class AverageOrderValue(AggregateJob):
    """All-time average purchase price per user."""

    name = "orders_avg_ticket"
    keys = ("user_id",)
    values = ("avg_ticket",)

    def results(self, source: EventSource) -> DataFrame:
        return metrics.compute_avg_tickets(source.events(PURCHASE))


class CategoryViews(AggregateJob):
    """All-time page view count per category."""

    name = "views_by_category"
    keys = ("category",)
    values = ("views_count",)

    def results(self, source: EventSource) -> DataFrame:
        return metrics.count_views(source.events(VIEW), "category")


@dataclass(kw_only=True)
class ActiveUsers(AggregateJob):
    """Event count and approximate distinct users per hour and event type.

    Distinct users are tracked in state with one small sketch per group.
    """

    name = "active_users"
    keys = ("hour_start", "event_type")
    values = ("event_count", "active_users")

    lateness: timedelta = BEHAVIOUR_LATENESS

    def results(self, source: EventSource) -> DataFrame:
        agg_exprs = [
            count("*").alias("event_count"),
            estimated_users(user_sketch()).alias("active_users"),
        ]
        events = source.events(*SHOP_TYPES)
        hourly_df = aggregate_by_window(
            events, ["event_type"], agg_exprs, HOUR, self.lateness
        )
        return hourly_df.withColumnRenamed("window_start", "hour_start").drop(
            "window_end"
        )


@dataclass(kw_only=True)
class DemandAlerts(AggregateJob):
    """Alerts when a product's hourly orders exceed its historical peak, from ``since`` onward."""

    name = "demand_alerts"
    keys = ("product_id", "hour_start")
    values = ("orders_count", "record_orders")

    since: datetime
    min_orders: int = 3
    lateness: timedelta | None = None

    @property
    def records(self) -> PlainTable:
        return PlainTable(self.spark, f"{self.root}/demand_records")

    def learn_records(self, history_df: DataFrame) -> None:
        """Store each product's peak hourly orders before ``since``. No-op if the table exists."""
        if not self.records.exists():
            hourly_df = self._hourly(history_df.where(col("event_ts") < self.since))
            peak_orders = F.max("orders_count").alias("record_orders")
            self.records.replace(hourly_df.groupBy("product_id").agg(peak_orders))

    def results(self, source: EventSource) -> DataFrame:
        hourly_df = self._hourly(
            source.events(PURCHASE).where(col("event_ts") >= self.since)
        )
        return (
            hourly_df.where(col("orders_count") >= self.min_orders)
            .join(self.records.read(), "product_id", "left")
            .withColumn("record_orders", zeroifnull("record_orders"))
            .where(col("orders_count") > col("record_orders"))
        )

    def _hourly(self, events: DataFrame) -> DataFrame:
        sales = metrics.aggregate_product_sales_by_window(
            events.where(has_product()), HOUR, self.lateness
        )
        return sales.select(
            "product_id", col("window_start").alias("hour_start"), "orders_count"
        )
