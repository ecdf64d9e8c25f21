"""Exact set-overlap join: find item pairs that share enough groups, such as baskets or viewers.

A self-join within each group is quadratic in the largest group, and a shared account or a crawler
can contain nearly every product. Items are therefore paired directly only in small groups, which
is linear in the number of memberships. In large groups, items are collapsed into equivalence
classes: items with exactly the same large groups and, if a similarity threshold is set, the same
size. Candidate class pairs are pruned by two filters:

* The prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007). A
  pair that must share ``k`` groups is still found if each side skips its ``k - 1`` largest.
* The bitmap filter of Sandes, Teodoro and Melo (2017). Bitmap signatures give an upper bound on
  shared large groups; a pair that cannot qualify on these alone must also share a small group.

Shared large groups are counted once per class pair, and only qualifying class pairs are expanded
into item pairs. Nothing is capped, and no qualifying pair is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    call_function,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.operators.joins import lookup_join, salted_join
from tillflow.operators.rows import hash_repartition
from tillflow.storage.scratch import materialize

# Groups with at least this many items are treated as large.
LARGE_GROUP_THRESHOLD = 33

_SIGNATURE_COLUMNS = [f"bits{word}" for word in range(4)]
_ITEM_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]
_CLASS_PAIR_COLUMNS = ["in_fewer", "in_more"]


@dataclass(frozen=True)
class OverlapThreshold:
    """Thresholds an item pair must meet. Similarity is the Jaccard index of the items' groups."""

    min_shared: int = 1
    min_similarity: Fraction = Fraction(0)
    min_size: int = 1

    def needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of groups that two items of these sizes must share."""
        numerator, denominator = self.min_similarity.as_integer_ratio()
        scaled = (size_a + size_b) * numerator + (numerator + denominator - 1)
        min_jaccard_overlap = call_function("div", scaled, lit(numerator + denominator))
        return greatest(min_jaccard_overlap, lit(self.min_shared))

    def smallest_partner(self, size: Column) -> Column:
        """Return a lower bound on the size of any item that can pair with one of this size."""
        numerator, denominator = self.min_similarity.as_integer_ratio()
        return greatest(
            call_function("div", size * numerator, lit(denominator)), lit(self.min_size)
        )


def find_overlapping_pairs(
    memberships: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    threshold: OverlapThreshold,
) -> DataFrame:
    """Return qualifying pairs as ``item_a`` < ``item_b``, ``shared``, ``size_a`` and ``size_b``.

    ``memberships`` must have one row per item and group. It is read several times, so it should be
    materialized. An item's size is the number of groups it belongs to.
    """
    members = memberships.select(*group_cols, col(item_col).alias("item"))
    members = materialize(_eligible_members_with_sizes(members, group_cols, threshold))
    is_large = col("group_size") >= LARGE_GROUP_THRESHOLD
    profiles = materialize(
        _build_item_profiles(members.where(is_large), group_cols, threshold)
    )
    large_group_members = lookup_join(
        members.where(is_large), profiles, ["item", "item_size"]
    )
    classes = materialize(large_group_members.drop("item", "item_size").distinct())

    small_group_pairs = materialize(
        _pairs_in_small_groups(
            members.where(~is_large), profiles, group_cols, threshold
        )
    )
    candidates = small_group_pairs.where(col("bound") > 0).select(*_CLASS_PAIR_COLUMNS)
    candidates = candidates.union(
        _pairs_in_large_groups(classes, group_cols, threshold)
    ).distinct()
    class_overlaps = materialize(
        _count_shared_large_groups(candidates, classes, group_cols)
    )

    total_overlaps = lookup_join(
        small_group_pairs, class_overlaps, _CLASS_PAIR_COLUMNS, "left"
    )
    total_overlaps = total_overlaps.withColumn(
        "shared", col("small") + zeroifnull("shared")
    )
    min_overlap = threshold.needed(
        *(col(f"{name}.size") for name in _CLASS_PAIR_COLUMNS)
    )
    expanded = _expand_class_pairs(
        class_overlaps.where(col("shared") >= min_overlap), profiles
    )
    combined = total_overlaps.select(*expanded.columns).union(expanded)
    pairs = combined.groupBy(*_ITEM_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))
    qualified = pairs.where(
        col("shared") >= threshold.needed(col("size_a"), col("size_b"))
    )
    return qualified.select("item_a", "item_b", "shared", "size_a", "size_b")


def _eligible_members_with_sizes(
    members: DataFrame, group_cols: Sequence[str], threshold: OverlapThreshold
) -> DataFrame:
    """Return the memberships that can contribute to a pair, with their item and group sizes."""
    items = members.groupBy("item").agg(count("*").alias("item_size"))
    groups = members.groupBy(*group_cols).agg(count("*").alias("group_size"))
    items = items.where(
        col("item_size") >= max(threshold.min_size, threshold.min_shared)
    )
    return lookup_join(
        lookup_join(members, items, ["item"]),
        groups.where(col("group_size") > 1),
        group_cols,
    )


def _build_item_profiles(
    members: DataFrame, group_cols: Sequence[str], threshold: OverlapThreshold
) -> DataFrame:
    """Compute each item's ``class``, large-group count, signature and prefix filter cutoffs.

    On each side of a pair, groups of size ``cut_<side>`` or more are skipped. Side ``a`` is the
    smaller item and must share a larger fraction of its groups, so it can skip more.
    """
    bit_position = pmod(xxhash64(*group_cols), lit(64 * len(_SIGNATURE_COLUMNS)))
    signature_aggs = (
        expr(
            f"bit_or(if(position div 64 = {word}, shiftleft(1L, position % 64), 0)) AS {name}"
        )
        for word, name in enumerate(_SIGNATURE_COLUMNS)
    )
    hash_aggs = [
        bit_xor(xxhash64(lit(half), *group_cols)).alias(half)
        for half in ("low", "high")
    ]
    largest_first = Window.partitionBy("item").orderBy(desc("group_size"))
    by_group_size = (
        members.withColumn("position", bit_position)
        .groupBy("item", "item_size", "group_size")
        .agg(count("*").alias("large"), *signature_aggs, *hash_aggs)
        .withColumn("skipped", F.sum("large").over(largest_first))
    )
    size = col("item_size")
    aggs = [
        F.sum("large").alias("large"),
        *(bit_or(name).alias(name) for name in _SIGNATURE_COLUMNS),
    ]
    class_size = (size if threshold.min_similarity else lit(0)).alias("size")
    class_id = struct(
        class_size, *(bit_xor(half).alias(half) for half in ("low", "high"))
    )
    for side, partner_size in (("a", size), ("b", threshold.smallest_partner(size))):
        can_skip = col("skipped") < threshold.needed(size, partner_size)
        aggs.append(F.min(when(can_skip, col("group_size"))).alias(f"cut_{side}"))
    return by_group_size.groupBy("item", "item_size").agg(
        class_id.alias("class"), *aggs
    )


def _profile_columns(side: str) -> list[Column]:
    return [
        col(name).alias(f"{name}_{side}")
        for name in ("class", "large", *_SIGNATURE_COLUMNS)
    ]


def _overlap_upper_bound() -> Column:
    """Bound the shared large groups using ``_profile_columns``; 0 if either side has none."""
    hamming_distance = sum(
        expr(f"bit_count({name}_a ^ {name}_b)") for name in _SIGNATURE_COLUMNS
    )
    signature_bound = shiftright(col("large_a") + col("large_b") - hamming_distance, 1)
    return least("large_a", "large_b", zeroifnull(signature_bound))


def _class_pair() -> list[Column]:
    """Return both classes from ``_profile_columns``, the one with fewer large groups first."""
    sides = [
        expr(f"struct(large_{side} AS large, class_{side} AS id)") for side in "ab"
    ]
    return [
        least(*sides)["id"].alias("in_fewer"),
        greatest(*sides)["id"].alias("in_more"),
    ]


def _pairs_in_small_groups(
    members: DataFrame,
    profiles: DataFrame,
    group_cols: Sequence[str],
    threshold: OverlapThreshold,
) -> DataFrame:
    """Return item pairs that share ``small`` groups and may qualify once large groups are added."""
    members = members.select(*group_cols, "item", "item_size")
    left, right = (
        members.toDF(*group_cols, f"item_{side}", f"size_{side}") for side in "ab"
    )
    min_overlap = threshold.needed(col("size_a"), col("size_b"))
    pairs = (
        hash_repartition(left, *group_cols)
        .join(right, list(group_cols))
        .where(
            (col("item_a") < col("item_b")) & (least("size_a", "size_b") >= min_overlap)
        )
        .groupBy(*_ITEM_PAIR_COLUMNS)
        .agg(count("*").alias("small"))
    )
    for side in "ab":
        profile = profiles.select(
            col("item").alias(f"item_{side}"), *_profile_columns(side)
        )
        pairs = lookup_join(pairs, profile, [f"item_{side}"], "left")
    output_cols = (
        *_ITEM_PAIR_COLUMNS,
        "small",
        _overlap_upper_bound().alias("bound"),
        *_class_pair(),
    )
    return pairs.select(*output_cols).where(col("small") + col("bound") >= min_overlap)


def _pairs_in_large_groups(
    classes: DataFrame, group_cols: Sequence[str], threshold: OverlapThreshold
) -> DataFrame:
    """Return class pairs, including self-pairs, that may qualify on large groups alone."""

    def apply_prefix_filter(side: str) -> DataFrame:
        in_prefix = coalesce(col("group_size") < col(f"cut_{side}"), lit(True))
        return classes.where(in_prefix).select(
            *group_cols, "group_size", *_profile_columns(side)
        )

    min_overlap = threshold.needed(col("class_a.size"), col("class_b.size"))
    candidates = salted_join(
        apply_prefix_filter("a"), apply_prefix_filter("b"), group_cols, "group_size"
    )
    return candidates.where(
        (col("class_a") <= col("class_b")) & (_overlap_upper_bound() >= min_overlap)
    ).select(*_class_pair())


def _count_shared_large_groups(
    pairs: DataFrame, classes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count shared large groups per class pair by semi-joining the groups of the two classes."""
    left, right = (
        classes.select(*group_cols, col("class").alias(name))
        for name in _CLASS_PAIR_COLUMNS
    )
    probes = lookup_join(
        hash_repartition(pairs, *_CLASS_PAIR_COLUMNS), left, ["in_fewer"]
    )
    matches = lookup_join(probes, right, [*group_cols, "in_more"], "left_semi")
    return matches.groupBy(*_CLASS_PAIR_COLUMNS).agg(count("*").alias("shared"))


def _expand_class_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expand class pairs into item pairs."""
    for name in _CLASS_PAIR_COLUMNS:
        items = profiles.select("class", struct("item", "item_size")).toDF(
            name, f"item_{name}"
        )
        pairs = lookup_join(hash_repartition(pairs, *pairs.columns), items, [name])
    first, second = (
        func("item_in_fewer", "item_in_more") for func in (least, greatest)
    )
    columns = (
        first["item"],
        second["item"],
        first["item_size"],
        second["item_size"],
        "shared",
    )
    return (
        pairs.where(first != second)
        .select(*columns)
        .toDF(*_ITEM_PAIR_COLUMNS, "shared")
    )
