"""Sales and traffic aggregations by time and geography."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tillflow.analytics.metrics import aggregate_sales_by_window
from tillflow.events import (
    PURCHASE,
    SHOP_TYPES,
    VIEW,
    is_type,
    purchase_price,
    type_counts,
    with_event_date,
)
from tillflow.functions.aggregates import sums
from tillflow.functions.time import (
    DAY,
    MINUTE,
    floor_time,
    shift_time,
    utc_hour,
    utc_monday,
    utc_weekday,
)
from tillflow.functions.values import normalize_label

_GEO_COLUMNS = ("province", "city", "store_id")

# Sales below half a cent are rounding noise and must not be used as a denominator.
_MIN_GROWTH_BASE = 0.005


def _partial_price_aggregates() -> list[Column]:
    """Return partial aggregates for rolling up purchase price sums and averages."""
    price = purchase_price()
    return [F.sum(price).alias("total_sales"), count(price).alias("priced_orders")]


def _avg_ticket() -> Column:
    return try_divide(F.sum("total_sales"), F.sum("priced_orders")).alias("avg_ticket")


def build_daily_summary(events: DataFrame) -> DataFrame:
    """Summarize traffic, orders, revenue, average ticket, visitors and new buyers per day."""
    user_days = (
        with_event_date(events.where(is_type(*SHOP_TYPES)))
        .groupBy("user_id", "event_date")
        .agg(*type_counts(), *_partial_price_aggregates())
    )
    is_buyer = col("total_orders") > 0
    first_purchase = F.min(when(is_buyer, col("event_date"))).over(
        Window.partitionBy("user_id")
    )
    return (
        user_days.withColumn("is_new_buyer", first_purchase == col("event_date"))
        .groupBy("event_date")
        .agg(
            *sums("views_count", "carts", "total_orders", "total_sales"),
            _avg_ticket(),
            count("*").alias("visitors"),
            count_if(is_buyer).alias("buyers"),
            count_if("is_new_buyer").alias("new_buyers"),
        )
    )


def aggregate_daily_product_sales(purchases: DataFrame) -> DataFrame:
    """Aggregate archived purchases into orders, buyers and revenue per date and product."""
    return purchases.groupBy("event_date", "product_id").agg(
        count("*").alias("orders_count"),
        count_distinct("user_id").alias("buyers"),
        F.sum("price").alias("product_revenue"),
    )


def build_weekly_traffic_profile(events: DataFrame) -> DataFrame:
    """Compute views, cart adds, orders and traffic share per store type, weekday and hour."""
    hourly_counts = (
        events.where(is_type(*SHOP_TYPES))
        .groupBy(
            "store_type",
            utc_weekday("event_ts").alias("weekday_no"),
            utc_hour("event_ts").alias("hour_of_day"),
        )
        .agg(*type_counts())
    )
    traffic = col("views_count") + col("carts") + col("total_orders")
    total_traffic = F.sum(traffic).over(Window.partitionBy("store_type"))
    return hourly_counts.withColumn("traffic_share", traffic / total_traffic)


def build_minute_series(events: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Build a gap-filled per-minute sales series with a moving average and daily running total.

    Only days with a purchase are included. Each day is a separate window partition, padded with
    the last minutes of the previous day to warm up the moving average.
    """
    sales = aggregate_sales_by_window(events).drop("window_end")
    days = events.where(is_type(PURCHASE)).select(
        floor_time("event_ts", DAY).alias("day")
    )
    start_offset = 1 - window_minutes
    minute_spine = (
        days.distinct()
        .withColumn(
            "minute", explode(sequence(lit(start_offset), lit(DAY // MINUTE - 1)))
        )
        .withColumn("window_start", shift_time("day", MINUTE, col("minute")))
    )
    in_day = col("minute") >= 0
    day_window = Window.partitionBy("day").orderBy("minute")
    amount = zeroifnull("total_sales")
    return (
        minute_spine.join(sales, "window_start", "left")
        .select(
            "minute",
            "window_start",
            zeroifnull("total_orders").alias("total_orders"),
            amount.alias("total_sales"),
            (
                F.sum(amount).over(day_window.rowsBetween(start_offset, 0))
                / window_minutes
            ).alias("moving_sales"),
            F.sum(when(in_day, amount)).over(day_window).alias("day_sales"),
        )
        .where(in_day)
        .drop("minute")
    )


def roll_up_sales_by_geography(events: DataFrame) -> DataFrame:
    """Roll up sales by store, city and province, with a grand total.

    ``grain`` distinguishes subtotal rows from rows with null grouping values.
    """
    # Pre-aggregate by store and buyer so the rollup does not expand every order into four rows.
    buyers = (
        events.where(is_type(PURCHASE))
        .groupBy(*_GEO_COLUMNS, "user_id")
        .agg(count("*").alias("total_orders"), *_partial_price_aggregates())
    )
    grain = (
        when(grouping("store_id") == 0, "store")
        .when(grouping("city") == 0, "city")
        .when(grouping("province") == 0, "province")
        .otherwise("total")
    )
    totals = buyers.rollup(*_GEO_COLUMNS).agg(
        grain.alias("grain"),
        count_distinct("user_id").alias("buyers"),
        *sums("total_orders", "total_sales"),
        _avg_ticket(),
    )
    return totals.select(
        "grain", *_GEO_COLUMNS, "total_orders", "buyers", "total_sales", "avg_ticket"
    )


def aggregate_sales_by_grid_cell(
    events: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Aggregate sales per grid cell. Missing or invalid coordinates map to the null cell."""
    has_valid_coordinates = (F.abs("geo.lat") <= 90) & (F.abs("geo.lon") <= 180)

    def to_cell_index(axis: str) -> Column:
        index = floor(col(f"geo.{axis}") * cells_per_degree).cast("int")
        return when(has_valid_coordinates, index).alias(f"cell_{axis}")

    buyers = (
        events.where(is_type(PURCHASE))
        .groupBy(to_cell_index("lat"), to_cell_index("lon"), "user_id", "store_id")
        .agg(count("*").alias("total_orders"), F.sum("price").alias("total_sales"))
    )
    return buyers.groupBy("cell_lat", "cell_lon").agg(
        *sums("total_orders"),
        count_distinct("user_id").alias("buyers"),
        count_distinct("store_id").alias("stores"),
        *sums("total_sales"),
    )


def compute_category_growth(events: DataFrame) -> DataFrame:
    """Compute weekly views, orders, revenue and week-over-week growth per normalized category."""
    raw_category_totals = (
        events.where(is_type(VIEW, PURCHASE))
        .groupBy("category", utc_monday("event_ts").alias("week_start"))
        .agg(*type_counts(), *_partial_price_aggregates())
    )
    weekly_totals = (
        raw_category_totals.withColumn("category", normalize_label(col("category")))
        .groupBy("category", "week_start")
        .agg(*sums("views_count", "total_orders", "total_sales"))
    )
    category_window = Window.partitionBy("category").orderBy(unix_date("week_start"))
    previous_week = category_window.rangeBetween(-7, -7)
    previous_sales = col("previous_sales")
    return weekly_totals.withColumn(
        "previous_sales", F.max("total_sales").over(previous_week)
    ).withColumn(
        "sales_ratio",
        when(previous_sales >= _MIN_GROWTH_BASE, col("total_sales") / previous_sales),
    )
