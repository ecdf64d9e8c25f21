"""Batch versions of the core streaming metrics, computed over the event history."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import metrics
from tillflow.events import CART_ADD, PURCHASE
from tillflow.plans import sql
from tillflow.sources.tables import read_history


def revenue_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count for each minute with a purchase."""
    return metrics.aggregate_sales_by_window(read_history(spark, data_dir))


REVENUE_BY_MINUTE_SQL = f"WITH {sql.HISTORY} {sql.minute_sales('history')}"


def product_revenue_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per product and minute."""
    return metrics.aggregate_product_sales_by_window(read_history(spark, data_dir))


PRODUCT_REVENUE_BY_MINUTE_SQL = (
    f"WITH {sql.HISTORY} {sql.product_minute_sales('history')}"
)


def user_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per buyer."""
    return metrics.compute_avg_tickets(read_history(spark, data_dir))


USER_AVG_TICKET_SQL = f"WITH {sql.HISTORY} {sql.avg_tickets('history')}"


def category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per category, without normalizing category names."""
    return metrics.count_views(read_history(spark, data_dir), "category")


CATEGORY_VIEWS_SQL = f"WITH {sql.HISTORY} {sql.view_counts('history', 'category')}"


def product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per product."""
    return metrics.count_views(read_history(spark, data_dir), "product_id")


PRODUCT_VIEWS_SQL = f"WITH {sql.HISTORY} {sql.view_counts('history', 'product_id')}"


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products."""
    return metrics.get_most_viewed_products(read_history(spark, data_dir))


TOP_VIEWED_PRODUCTS_SQL = f"WITH {sql.HISTORY} {sql.top_products('history')}"


def cart_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart add to all purchases with the same user and product in the next 20 minutes."""
    carts_df = read_history(spark, data_dir, CART_ADD)
    purchases_df = read_history(spark, data_dir, PURCHASE)
    return metrics.join_carts_to_purchases(carts_df, purchases_df)


CART_CONVERSIONS_SQL = f"WITH {sql.HISTORY} {sql.cart_pairs('history')}"
