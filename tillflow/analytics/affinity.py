"""Product affinity analysis based on shared baskets or shared viewers."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
)

from tillflow.events import PURCHASE, VIEW, has_product, is_type, with_event_date
from tillflow.operators.graph import connected_components
from tillflow.operators.itemsets import frequent_itemsets
from tillflow.operators.joins import lookup_join
from tillflow.operators.overlap import OverlapThreshold, find_overlapping_pairs
from tillflow.storage.scratch import materialize

# A basket is the set of products purchased by one user on one day.
BASKET_KEYS = ("user_id", "event_date")


def _get_basket_items(events: DataFrame) -> DataFrame:
    purchases = with_event_date(events.where(is_type(PURCHASE) & has_product()))
    return materialize(purchases.select(*BASKET_KEYS, "product_id").distinct())


def _count_baskets(items: DataFrame) -> int:
    return items.select(*BASKET_KEYS).distinct().count()


def find_co_purchased_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return frequently co-purchased product pairs with lift and confidence in both directions."""
    items = _get_basket_items(events)
    shared_baskets = col("shared")
    size_a = col("size_a").cast("double")
    size_b = col("size_b").cast("double")
    return find_overlapping_pairs(
        items, BASKET_KEYS, "product_id", OverlapThreshold(min_baskets)
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        shared_baskets.alias("baskets"),
        (shared_baskets / size_a).alias("confidence_a"),
        (shared_baskets / size_b).alias("confidence_b"),
        (shared_baskets * float(_count_baskets(items)) / (size_a * size_b)).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    events: DataFrame,
    min_baskets: int = 2,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of two or more products that meet ``min_baskets`` and ``min_support``."""
    items = _get_basket_items(events)
    basket_count = _count_baskets(items)
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    return frequent_itemsets(
        items, BASKET_KEYS, "product_id", min_count, max_size
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("groups").alias("baskets"),
        (col("groups") / basket_count).alias("support"),
    )


def cluster_product_families(
    events: DataFrame, min_baskets: int = 2, min_similarity: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster all purchased products into connected components of the co-purchase graph.

    An edge connects two products that meet both ``min_baskets`` and ``min_similarity``.
    """
    items = _get_basket_items(events)
    pairs = find_overlapping_pairs(
        items, BASKET_KEYS, "product_id", OverlapThreshold(min_baskets, min_similarity)
    )
    edges = materialize(
        pairs.select(col("item_a").alias("a"), col("item_b").alias("b"))
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("product_id"), lit(1).alias("link")
    )
    degrees = (
        items.select("product_id")
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(count("link").alias("links"))
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "product_id")
    )
    component_stats = components.groupBy("component").agg(
        F.min("product_id").alias("lowest"), count("*").alias("members")
    )
    return degrees.join(
        lookup_join(components, component_stats, ["component"]), "product_id", "left"
    ).select(
        "product_id",
        coalesce("lowest", "product_id").alias("family_id"),
        coalesce("members", lit(1)).alias("family_size"),
        "links",
    )


def find_similar_audiences(
    events: DataFrame, min_similarity: Fraction = Fraction(1, 5), min_viewers: int = 5
) -> DataFrame:
    """Return product pairs whose viewer sets meet the Jaccard similarity threshold."""
    views = events.where(is_type(VIEW) & has_product())
    audiences = materialize(views.select("user_id", "product_id").distinct())
    threshold = OverlapThreshold(min_similarity=min_similarity, min_size=min_viewers)
    shared_viewers = col("shared")
    return find_overlapping_pairs(
        audiences, ["user_id"], "product_id", threshold
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        shared_viewers.alias("shared_viewers"),
        (shared_viewers / (col("size_a") + col("size_b") - shared_viewers)).alias(
            "similarity"
        ),
    )
