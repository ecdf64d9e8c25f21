"""Dashboard chart queries over the stored changelogs."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import dashboard
from tillflow.sources.tables import read_table


def dashboard_sales_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders per minute, keeping each window's latest changelog version.

    Duplicates within the latest batch are resolved by highest order count, then by highest
    sales.
    """
    changelog_df = read_table(spark, data_dir, "minute_sales_log")
    return dashboard.build_sales_panel(
        dashboard.flatten_windows(changelog_df, "minute_window")
    )


DASHBOARD_SALES_PER_MINUTE_SQL = """
SELECT make_timestamp(epoch_us(minute_window.start_ts)) AS window_start,
       make_timestamp(epoch_us(minute_window.end_ts)) AS window_end, total_sales, total_orders
FROM minute_sales_log
QUALIFY row_number() OVER (PARTITION BY minute_window
    ORDER BY batch_id DESC, total_orders DESC, total_sales DESC NULLS LAST) = 1"""


def dashboard_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average order value from the latest batch containing that user.

    An average can decrease or be null, so taking the maximum or last non-null value would be wrong.
    """
    return dashboard.build_ticket_panel(read_table(spark, data_dir, "avg_ticket_log"))


DASHBOARD_AVG_TICKET_SQL = """
SELECT user_id, avg_ticket FROM avg_ticket_log
QUALIFY row_number() OVER (PARTITION BY user_id
    ORDER BY batch_id DESC, avg_ticket DESC NULLS LAST) = 1"""


def dashboard_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's view count from the latest batch containing that category.

    Category names are not normalized, and null is treated as its own category.
    """
    return dashboard.build_category_panel(
        read_table(spark, data_dir, "category_views_log")
    )


DASHBOARD_CATEGORY_VIEWS_SQL = """
SELECT category, arg_max(views_count, batch_id) AS views_count
FROM category_views_log GROUP BY ALL"""
