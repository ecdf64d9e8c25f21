"""Backfill the streaming outputs from the event history, without dropping late events."""

from pyspark.sql import DataFrame

from tillflow.analytics.metrics import (
    join_carts_to_purchases,
    aggregate_sales_by_window,
)
from tillflow.events import CART_ADD, PURCHASE, is_type, with_event_date
from tillflow.functions.time import utc_date
from tillflow.storage.plain import PlainTable


def rebuild_sales(events: DataFrame, path: str) -> PlainTable:
    """Overwrite per-minute sales for the dates in ``events``, leaving other dates unchanged."""
    return _overwrite_date_partitions(
        events, aggregate_sales_by_window(events), "window_start", path
    )


def rebuild_conversions(events: DataFrame, path: str) -> PlainTable:
    """Overwrite cart-to-purchase pairs for dates in ``events``, partitioned by purchase date."""
    conversions = join_carts_to_purchases(
        events.where(is_type(CART_ADD)), events.where(is_type(PURCHASE))
    )
    return _overwrite_date_partitions(events, conversions, "purchase_ts", path)


def _overwrite_date_partitions(
    events: DataFrame, output_df: DataFrame, timestamp_col: str, path: str
) -> PlainTable:
    table = PlainTable(events.sparkSession, path, ["event_date"])
    # Clear stale rows for every backfilled date, even if it produces no output this time.
    dated_events = with_event_date(events) if table.exists() else None
    table.replace(
        output_df.select(utc_date(timestamp_col).alias("event_date"), "*"),
        covered_by=dated_events,
    )
    return table
