"""Core metrics that work on both batch and streaming DataFrames of valid events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, desc

from tillflow.events import (
    BEHAVIOUR_LATENESS,
    CART_KEYS,
    CONVERSION_HORIZON,
    PURCHASE,
    SALES_LATENESS,
    VIEW,
    has_product,
    is_type,
)
from tillflow.functions.time import MINUTE
from tillflow.operators.event_time import (
    SALT_BUCKETS,
    aggregate_by_window,
    stream_interval_join,
)
from tillflow.operators.rows import top_n_rows
from tillflow.operators.timeline import interval_join

DEFAULT_TOP_N = 5


def aggregate_sales_by_window(
    events: DataFrame,
    window_size: timedelta = MINUTE,
    lateness: timedelta | None = SALES_LATENESS,
) -> DataFrame:
    """Aggregate revenue and orders per event-time window. Unpriced purchases count as orders."""
    measures = [F.sum("price").alias("total_sales"), count("*").alias("total_orders")]
    return aggregate_by_window(
        events.where(is_type(PURCHASE)), [], measures, window_size, lateness
    )


def aggregate_product_sales_by_window(
    events: DataFrame,
    window_size: timedelta = MINUTE,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate orders and revenue per product and event-time window."""
    measures = [
        count("*").alias("orders_count"),
        F.sum("price").alias("product_revenue"),
    ]
    purchases = events.where(is_type(PURCHASE))
    return aggregate_by_window(
        purchases, ["product_id"], measures, window_size, lateness
    )


def compute_avg_tickets(events: DataFrame) -> DataFrame:
    """Compute each buyer's all-time average purchase price."""
    purchases = events.where(is_type(PURCHASE))
    return purchases.groupBy("user_id").agg(avg("price").alias("avg_ticket"))


def count_views(events: DataFrame, group_col: str) -> DataFrame:
    """Count all-time page views per raw value of ``group_col``, including null."""
    return (
        events.where(is_type(VIEW))
        .groupBy(group_col)
        .agg(count("*").alias("views_count"))
    )


def view_ranking_order() -> list[Column]:
    """Return the sort order for view rankings. The product ID breaks ties deterministically."""
    return [desc("views_count"), asc_nulls_last("product_id")]


def get_most_viewed_products(
    events: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most viewed products in a batch DataFrame, with their rank in ``place``."""
    ranked = top_n_rows(count_views(events, "product_id"), view_ranking_order(), top_n)
    return ranked.select("place", "product_id", "views_count")


def join_carts_to_purchases(
    carts: DataFrame,
    purchases: DataFrame,
    horizon: timedelta = CONVERSION_HORIZON,
    lateness: timedelta = BEHAVIOUR_LATENESS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join each cart add to all purchases with the same user and product within ``horizon``.

    ``lateness`` and ``salt_buckets`` apply only to streaming inputs.
    """
    carts = carts.where(has_product())
    purchases = purchases.where(has_product())
    if carts.isStreaming:
        pairs = stream_interval_join(
            carts, purchases, CART_KEYS, horizon, lateness, salt_buckets
        )
    else:
        pairs = interval_join(carts, purchases, CART_KEYS, horizon)
    return pairs.withColumnsRenamed({"first_ts": "cart_ts", "second_ts": "purchase_ts"})
