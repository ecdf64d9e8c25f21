"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few very large baskets make it enumerate exponentially
many long itemsets. This module grows itemsets one item at a time, Apriori-style, adding only items
that keep their subsets frequent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    element_at,
    explode,
    posexplode,
    sort_array,
)

from tillflow.operators.joins import lookup_join
from tillflow.operators.overlap import OverlapThreshold, find_overlapping_pairs
from tillflow.operators.rows import hash_repartition
from tillflow.storage.scratch import materialize


def frequent_itemsets(
    memberships: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that occur in at least ``min_count`` groups.

    Returns the sorted ``items`` and their support count, ``groups``.
    """
    pairs = find_overlapping_pairs(
        memberships, group_cols, item_col, OverlapThreshold(min_shared=min_count)
    )
    frequent = materialize(
        pairs.select(
            array("item_a", "item_b").alias("items"), col("shared").alias("groups")
        )
    )
    levels = [frequent]

    # A candidate is an itemset found in some groups; ``rest`` holds their items that sort after it.
    # Only frequent items are kept; there are at most memberships / min_count of them.
    frequent_items = frequent.select(explode("items").alias(item_col)).distinct()
    candidates = _extend_itemsets(
        lookup_join(memberships, frequent_items, [item_col], "left_semi")
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(item_col)).alias("rest"))
        .where(F.size("rest") > 2)
        .groupBy("rest")
        .agg(count("*").alias("groups"))
        .withColumn("items", F.slice("rest", 1, 0))
    )
    for size in range(3, max_size + 1):
        extensions = frequent.groupBy(
            F.slice("items", 1, size - 2).alias("prefix")
        ).agg(collect_list(element_at("items", -1)).alias("endings"))
        candidates = _extend_itemsets(
            _prune_candidates(
                hash_repartition(candidates, "items", "rest"), extensions, col("items")
            )
        )
        candidates = _prune_candidates(
            candidates, extensions, F.slice("items", 2, size - 2)
        )
        counts = (
            _extend_itemsets(candidates)
            .groupBy("items")
            .agg(F.sum("groups").alias("groups"))
        )
        frequent = materialize(counts.where(col("groups") >= min_count))
        levels.append(frequent)
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Emit one extended itemset per item in ``rest``, keeping only the later items in ``rest``."""
    return candidates.select("*", posexplode("rest").alias("position", "added")).select(
        array_append("items", col("added")).alias("items"),
        F.slice("rest", col("position") + 2, F.size("rest")).alias("rest"),
        "groups",
    )


def _prune_candidates(
    candidates: DataFrame, extensions: DataFrame, prefix: Column
) -> DataFrame:
    """Filter ``rest`` to the items that form a frequent itemset with ``prefix``."""
    can_extend = F.size("rest") > 0
    joined = lookup_join(
        candidates.where(can_extend).withColumn("prefix", prefix),
        extensions,
        ["prefix"],
    )
    remaining_items = array_intersect("rest", "endings").alias("rest")
    return joined.select("items", remaining_items, "groups").where(can_extend)
