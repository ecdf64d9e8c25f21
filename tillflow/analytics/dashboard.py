"""Dashboard datasets built from the stored output of the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillflow.storage.changelog import get_latest_versions


def flatten_windows(changelog: DataFrame, window_col: str) -> DataFrame:
    """Flatten a window struct into ``window_start`` and ``window_end`` columns."""
    start, end = changelog.schema[window_col].dataType.names
    bounds = {
        "window_start": col(window_col)[start],
        "window_end": col(window_col)[end],
    }
    return changelog.withColumns(bounds).drop(window_col)


def build_sales_panel(changelog: DataFrame) -> DataFrame:
    """Return the latest totals for each minute in a sales changelog."""
    keys = ["window_start", "window_end"]
    latest = get_latest_versions(changelog, keys, ["total_orders", "total_sales"])
    return latest.select(*keys, "total_sales", "total_orders")


def build_ticket_panel(changelog: DataFrame) -> DataFrame:
    """Return the latest average purchase price for each user in a ticket changelog."""
    return get_latest_versions(changelog, ["user_id"], ["avg_ticket"])


def build_category_panel(changelog: DataFrame) -> DataFrame:
    """Return the latest view count for each category in a view changelog."""
    return get_latest_versions(changelog, ["category"], ["views_count"])


def metric_columns(
    item: Column, count: Column | None = None, amount: Column | None = None
) -> list[Column]:
    """Return the ``item``, ``n`` and ``amount`` columns, a common schema for all datasets."""
    return [
        item.cast("string").alias("item"),
        lit(count).cast("bigint").alias("n"),
        lit(amount).cast("double").alias("amount"),
    ]
