"""Conversion analytics: view-to-purchase funnels, conversion rates, delays and attribution."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillflow.events import (
    CART_ADD,
    CART_KEYS,
    CONVERSION_HORIZON,
    PURCHASE,
    VIEW,
    has_product,
    is_type,
)
from tillflow.functions.aggregates import sum_if
from tillflow.functions.time import WEEK, seconds_between, shift_time
from tillflow.operators.running import MEDIAN, quantile_of_ranks, value_ranks
from tillflow.operators.timeline import as_of_join, flag_followed


def label_cart_conversions(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Flag each cart add as ``converted`` if the user bought the product within ``horizon``.

    Cart adds without a product are excluded.
    """
    carts = events.where(is_type(CART_ADD) & has_product())
    purchases = events.where(is_type(PURCHASE) & has_product())
    return flag_followed(carts, purchases, CART_KEYS, horizon, "converted")


def compute_conversion_rates(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Compute the cart conversion rate and abandoned cart value per product."""
    converted = col("converted")
    return (
        label_cart_conversions(events, horizon)
        .groupBy("product_id")
        .agg(
            count("*").alias("carts"),
            count_if(converted).alias("converted"),
            count_if(~converted).alias("abandoned"),
            (count_if(converted) / count("*")).alias("conversion_rate"),
            zeroifnull(F.sum(when(~converted, col("price")))).alias("abandoned_value"),
        )
    )


def build_product_funnel(
    events: DataFrame, horizon: timedelta = CONVERSION_HORIZON
) -> DataFrame:
    """Count the users at each funnel step (view, cart add, purchase) per viewed product.

    A user has a cart add at or after their first view if and only if their last cart add
    qualifies, so the funnel needs only three timestamps per user and product.
    """
    ts = col("event_ts")
    views = events.where(is_type(VIEW) & has_product()).select(
        *CART_KEYS, ts.alias("viewed")
    )
    carts = label_cart_conversions(events, horizon).select(
        *CART_KEYS,
        ts.alias("added"),
        when(col("converted"), ts).alias("added_and_bought")
    )
    user_steps = (
        views.unionByName(carts, allowMissingColumns=True)
        .groupBy(*CART_KEYS)
        .agg(
            F.min("viewed").isNotNull().alias("viewers"),
            (F.max("added") >= F.min("viewed")).alias("carters"),
            (F.max("added_and_bought") >= F.min("viewed")).alias("buyers"),
        )
    )
    step_counts = (
        count_if(step).alias(step) for step in ("viewers", "carters", "buyers")
    )
    rates = {
        "cart_rate": try_divide("carters", "viewers"),
        "buy_rate": try_divide("buyers", "carters"),
    }
    return (
        user_steps.where("viewers")
        .groupBy("product_id")
        .agg(*step_counts)
        .withColumns(rates)
    )


def compute_purchase_delays(events: DataFrame) -> DataFrame:
    """Summarize seconds from the latest cart add to purchase per category, with exact quantiles."""
    purchases = (
        events.where(is_type(PURCHASE))
        .groupBy(*CART_KEYS, "event_ts", "category")
        .count()
    )
    carts = events.where(is_type(CART_ADD) & has_product()).select(
        *CART_KEYS, "event_ts"
    )
    delays = as_of_join(purchases, carts, CART_KEYS, at=col("event_ts")).select(
        "category",
        "count",
        col("match").isNotNull().alias("matched"),
        seconds_between("match.event_ts", "event_ts").alias("delay"),
    )
    within_horizon = col("delay") <= CONVERSION_HORIZON.total_seconds()
    return (
        value_ranks(delays, "delay", ["category", "matched"], weight="count")
        .groupBy("category")
        .agg(
            F.sum("n").alias("total_orders"),
            sum_if(col("matched"), col("n")).alias("with_cart"),
            sum_if(within_horizon, col("n")).alias("within_20_min"),
            quantile_of_ranks("delay", MEDIAN).alias("median_delay"),
            quantile_of_ranks("delay", Fraction(9, 10)).alias("p90_delay"),
        )
    )


def compute_first_touch_attribution(
    events: DataFrame, lookback: timedelta = WEEK
) -> DataFrame:
    """Aggregate orders and revenue by first-view store type and purchase store type."""
    purchases = (
        events.where(is_type(PURCHASE))
        .groupBy(*CART_KEYS, "event_ts", col("store_type").alias("purchase_store_type"))
        .agg(count("*").alias("orders"), F.sum("price").alias("sales"))
    )
    # Break timestamp ties between views by store type, ascending with nulls last.
    views = events.where(is_type(VIEW) & has_product()).select(
        *CART_KEYS, "event_ts", isnull("store_type").alias("untyped"), "store_type"
    )
    joined = as_of_join(
        purchases, views, CART_KEYS, shift_time("event_ts", -lookback), forward=True
    )
    attributed = coalesce(col("match.event_ts") <= col("event_ts"), lit(False))
    return joined.groupBy(
        attributed.alias("attributed"),
        when(attributed, col("match.store_type")).alias("view_store_type"),
        "purchase_store_type",
    ).agg(F.sum("orders").alias("total_orders"), F.sum("sales").alias("total_sales"))
