"""Approximate analytics using bounded-size sketches, built map-side and merged after the shuffle."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from tillflow.events import PURCHASE, VIEW, has_product, is_type, with_event_date
from tillflow.operators.joins import salted_join
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import materialize

# A user sketch has 2 ** 14 registers: at most 16 kB, for a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_BUCKETS = 256

# Merging two sketches costs far more than shuffling one, so keep the salt buckets small.
_SKETCHES_PER_STRIPE = 4


def user_sketch() -> Column:
    """Aggregate ``user_id`` into a HyperLogLog sketch, hashing first so empty IDs count too."""
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)


def estimated_users(sketch: Column | str) -> Column:
    """Estimate the distinct user count from a sketch, independent of row order.

    An unmerged sketch defaults to an estimator that depends on insertion order.
    Merging the sketch with itself disables that estimator.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


class VisitorSketchStore:
    """Persists one user sketch per store and date to estimate visitors over any date range."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PlainTable(spark, path, ["event_date"])

    def update(self, events: DataFrame) -> None:
        """Build sketches from the events and overwrite the matching date partitions."""
        self.table.replace(
            with_event_date(events)
            .groupBy("store_id", "event_date")
            .agg(count("*").alias("event_count"), user_sketch().alias("users"))
        )

    def visitors_between(self, start_date: date, end_date: date) -> DataFrame:
        """Estimate distinct ``visitors`` per store over an inclusive date range."""
        partitions = [
            f"event_date={start_date + timedelta(days)}"
            for days in range((end_date - start_date).days + 1)
        ]
        visitors = estimated_users(hll_union_agg("users")).alias("visitors")
        return self.table.read(partitions).groupBy("store_id").agg(visitors)

    def rolling_visitors(self, days: int = 7) -> DataFrame:
        """Estimate distinct visitors per store for each date and its trailing ``days`` window."""
        rolling_window = (
            Window.partitionBy("store_id")
            .orderBy(unix_date("event_date"))
            .rangeBetween(1 - days, 0)
        )
        return self.table.read().select(
            "store_id",
            "event_date",
            "event_count",
            estimated_users("users").alias("visitors_day"),
            estimated_users(hll_union_agg("users").over(rolling_window)).alias(
                "visitors_week"
            ),
        )


def estimate_ticket_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate purchase price percentiles per category, with rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        events.where(is_type(PURCHASE) & col("price").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("priced_orders"),
            F.min("price").alias("min_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
            F.max("price").alias("max_price"),
        )
    )


def find_heavy_hitter_products(
    events: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find all products with at least ``min_share`` of views, none below ``min_share - 2 * error``.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the total,
    regardless of row order. Partial sketches are merged in two stages so no task receives them all.
    """
    num_counters = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    partial_sketches = (
        events.where(is_type(VIEW) & has_product())
        .groupBy(spark_partition_id() % _MERGE_BUCKETS)
        .agg(
            count("*").alias("views"),
            expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, yields no row.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("views").alias("total_views"),
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_views"
        )
        .toDF("product_id", "estimated_views", "total_views")
        .where(col("estimated_views") >= col("total_views") * (min_share - error))
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the viewers of each category pair.

    Avoids a user-level self-join: each category is aggregated into one sketch, and the sketches
    are paired with a salted cross join.
    """
    audiences = materialize(
        events.where(is_type(VIEW) & col("category").isNotNull())
        .groupBy("category")
        .agg(user_sketch().alias("sketch"))
        .withColumn("users", estimated_users("sketch"))
    )
    audiences = audiences.withColumn("categories", lit(audiences.count()))

    def with_suffix(suffix: str) -> DataFrame:
        return audiences.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("category", "sketch", "users")}
        )

    pairs = (
        salted_join(
            with_suffix("a"),
            with_suffix("b"),
            [],
            "categories",
            stripe_size=_SKETCHES_PER_STRIPE,
        )
        .where(col("category_a") < col("category_b"))
        .withColumn("union", estimated_users(hll_union("sketch_a", "sketch_b")))
    )
    size_sum = col("users_a") + col("users_b")
    union_size = least(greatest("union", "users_a", "users_b"), size_sum)
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_users"),
        (size_sum - union_size).alias("both_users"),
    )
