"""Product analytics: rankings, ABC revenue classes and demand spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from tillflow.analytics.metrics import (
    DEFAULT_TOP_N,
    view_ranking_order,
    aggregate_product_sales_by_window,
    count_views,
)
from tillflow.events import PURCHASE, VIEW, has_product, is_type, with_event_date
from tillflow.functions.time import HOUR, MINUTE, time_slot_index
from tillflow.functions.values import to_cents
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import top_n_rows
from tillflow.operators.running import running_totals


def rank_products_by_views(events: DataFrame) -> DataFrame:
    """Compute views, unique viewers, rank and view share per viewed product. Ties share a rank."""
    products = (
        events.where(is_type(VIEW))
        .groupBy("product_id")
        .agg(
            count("*").alias("views_count"), count_distinct("user_id").alias("viewers")
        )
    )
    histogram = (
        count_views(events, "product_id")
        .groupBy("views_count")
        .agg(count("*").alias("products"), F.sum("views_count").alias("views"))
    )
    ranks = running_totals(
        histogram, [desc("views_count")], sums=["products", "views"]
    ).select(
        "views_count",
        (col("products_before") + 1).alias("view_rank"),
        (col("views_count") / col("views_total")).alias("view_share"),
    )
    return lookup_join(products, ranks, ["views_count"])


def get_daily_top_products_by_category(
    events: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most viewed products per day and category, with their order counts."""
    group_cols = ["event_date", "category"]
    products = (
        with_event_date(events.where(is_type(VIEW, PURCHASE) & has_product()))
        .groupBy(*group_cols, "product_id")
        .agg(
            count_if(is_type(VIEW)).alias("views_count"),
            count_if(is_type(PURCHASE)).alias("orders_count"),
        )
        .where(col("views_count") > 0)
    )
    top_products = top_n_rows(products, view_ranking_order(), top_n, per=group_cols)
    return top_products.select(
        *group_cols, "place", "product_id", "views_count", "orders_count"
    )


def compute_abc_classes(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the revenue share of all higher-ranked products."""
    products = (
        events.where(is_type(PURCHASE) & has_product())
        .groupBy("product_id")
        .agg(
            F.sum(to_cents(col("price"))).alias("revenue_cents"),
            lit(1).alias("products"),
        )
        .where(col("revenue_cents") > 0)
    )
    sort_order = [desc("revenue_cents"), asc("product_id")]
    # Totals and their multiples can overflow a bigint even if each product's revenue fits in one.
    products = products.withColumn("wide", col("revenue_cents").cast("decimal(20, 0)"))
    preceding_revenue = col("wide_before")
    total_revenue = col("wide_total")
    return running_totals(products, sort_order, sums=["wide", "products"]).select(
        "product_id",
        "revenue_cents",
        (col("products_before") + 1).alias("place"),
        ((preceding_revenue + col("wide")).cast("double") / total_revenue).alias(
            "cumulative_share"
        ),
        when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def detect_demand_spikes(
    events: DataFrame, min_orders: int = 3, factor: int = 5, lookback: timedelta = HOUR
) -> DataFrame:
    """Find minutes when a product's order rate is at least ``factor`` times its trailing average."""
    lookback_minutes = lookback // MINUTE
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(time_slot_index("window_start", MINUTE))
        .rangeBetween(-lookback_minutes, -1)
    )
    orders = col("orders_count")
    return (
        aggregate_product_sales_by_window(events.where(has_product()))
        .withColumn("prior_orders", zeroifnull(F.sum(orders).over(lookback_window)))
        .where(
            (orders >= min_orders)
            & (orders * lookback_minutes >= col("prior_orders") * factor)
        )
        .select(
            "product_id",
            "window_start",
            "orders_count",
            "prior_orders",
            "product_revenue",
        )
    )
