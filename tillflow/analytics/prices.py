"""Price analytics: outliers, price history and price sensitivity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    log,
    regr_intercept,
    regr_slope,
    row_number,
    when,
)

from tillflow.events import (
    CART_ADD,
    CART_KEYS,
    CONVERSION_HORIZON,
    PURCHASE,
    VIEW,
    has_product,
    is_type,
    with_event_date,
)
from tillflow.functions.aggregates import weighted_mode
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import MEDIAN, exact_quantiles
from tillflow.operators.timeline import flag_followed
from tillflow.storage.scratch import materialize_as_parquet


def _filter_priced_events(events: DataFrame) -> DataFrame:
    return events.where(has_product() & (col("price") > 0))


def compute_median_prices(events: DataFrame) -> DataFrame:
    """Compute the exact median of each product's positive prices as ``usual_price``."""
    return exact_quantiles(
        _filter_priced_events(events), "price", ["product_id"], {"usual_price": MEDIAN}
    )


def find_price_outliers(events: DataFrame, factor: float = 5) -> DataFrame:
    """Find purchases whose price is non-positive or over ``factor`` times off the product median."""
    price = col("price")
    median_price = col("usual_price")
    reason = (
        when(price <= 0, "not_positive")
        .when(price > median_price * factor, "too_high")
        .when(price * factor < median_price, "too_low")
    )
    purchases = events.where(is_type(PURCHASE) & price.isNotNull())
    return (
        lookup_join(purchases, compute_median_prices(events), ["product_id"], "left")
        .select(
            "user_id",
            "product_id",
            "event_ts",
            price,
            median_price,
            reason.alias("reason"),
        )
        .where(col("reason").isNotNull())
    )


def build_price_periods(events: DataFrame) -> DataFrame:
    """Collapse each product's most frequent daily prices into contiguous validity periods."""
    daily_prices = (
        with_event_date(_filter_priced_events(events))
        .groupBy("product_id", "event_date", "price")
        .count()
        .groupBy("product_id", "event_date")
        .agg(weighted_mode("price", "count").alias("price"))
    )
    product_window = Window.partitionBy("product_id").orderBy("event_date")
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": lag("price").over(product_window),
            "days_left": count("*").over(full_window)
            - row_number().over(product_window)
            + 1,
        }
    ).where(~col("price").eqNullSafe(col("previous_price")))
    days_seen = col("days_left") - lead("days_left", 1, 0).over(product_window)
    return price_changes.select(
        "product_id",
        col("event_date").alias("valid_from"),
        lead("event_date").over(product_window).alias("valid_to"),
        "price",
        "previous_price",
        days_seen.cast("int").alias("days_seen"),
    )


def fit_price_response(
    events: DataFrame,
    min_observations: int = 100,
    horizon: timedelta = CONVERSION_HORIZON,
) -> DataFrame:
    """Fit a least-squares regression of view-to-cart probability for each category.

    The regressor is the log of the ratio of the displayed price to the product's median view price.
    """
    views = _filter_priced_events(events.where(is_type(VIEW))).select(
        *CART_KEYS, "category", "price", "event_ts"
    )
    carts = events.where(is_type(CART_ADD) & has_product())
    observations = lookup_join(
        flag_followed(views, carts, CART_KEYS, horizon, "added"),
        materialize_as_parquet(compute_median_prices(views)),
        ["product_id"],
    ).select(
        "category",
        log(col("price") / col("usual_price")).alias("x"),
        col("added").cast("double").alias("y"),
    )
    has_variance = F.min("x") < F.max("x")
    regressions = observations.groupBy("category").agg(
        count("*").alias("observations"),
        avg("y").alias("cart_rate"),
        when(has_variance, regr_slope("y", "x")).alias("slope"),
        when(has_variance, regr_intercept("y", "x")).alias("intercept"),
    )
    return regressions.where(col("observations") >= min_observations)
