"""Compare generic operators with brute force on inputs that exercise their partitioning logic."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tillflow.analytics.visits import get_top_journeys
from tillflow.operators.graph import connected_components, solve_fixed_point
from tillflow.operators.itemsets import frequent_itemsets
from tillflow.operators.overlap import OverlapThreshold, find_overlapping_pairs
from tillflow.operators.rows import repeat_rows
from tillflow.operators.running import MEDIAN, exact_quantiles, running_totals
from tillflow.operators.timeline import as_of_join
from tillflow.plans.behaviour import SESSION_PATHS_SQL
from tillflow.session import settings
from tillflow.sources.tables import read_history

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


@pytest.fixture(scope="module")
def skewed_values() -> list[tuple]:
    choose = random.Random(5).choice
    groups = ["hot"] * 6 + [None] * 3 + [*"abc"]
    return [(choose(groups), number, choose(range(-50, 50))) for number in range(600)]


def test_running_totals_accumulate_across_range_partitions(spark, skewed_values):
    expected = []
    for group, number, value in skewed_values:
        values = [(n, v) for g, n, v in skewed_values if g == group]
        preceding = [v for n, v in values if n > number]
        totals = sum(preceding), sum(v for _, v in values), max(preceding, default=None)
        expected.append((group, number, value, value, *totals))

    df = table(spark, skewed_values, "group", "number", "value").selectExpr(
        "*", "value AS peak"
    )
    with settings(spark, NO_COALESCE_CONF):
        result = running_totals(df, [desc("number")], ["group"], ["value"], ["peak"])
        assert_rows_equal(result, expected)


def test_quantiles_are_exact_across_range_partitions(spark, skewed_values):
    expected = []
    for group in {row[0] for row in skewed_values}:
        values = sorted(v for g, _, v in skewed_values if g == group)
        size = len(values)
        expected.append((group, values[(size - 1) // 2], values[(size * 9 - 1) // 10]))

    df = table(spark, [*skewed_values, ("a", 0, None)], "group", "number", "value")
    with settings(spark, NO_COALESCE_CONF):
        quantiles = {"median": MEDIAN, "p90": Fraction(9, 10)}
        assert_rows_equal(exact_quantiles(df, "value", ["group"], quantiles), expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_across_time_buckets_for_hot_and_sparse_keys(spark, forward):
    choose = random.Random(7).choice
    keys = [0] * 50 + list(range(1, 100))
    events, probes = (
        [(choose(keys), choose(range(-300, 300))) for _ in range(400)] for _ in "ab"
    )

    def find_nearest(key, tick):
        ticks = [
            t for k, t in events if k == key and (t >= tick if forward else t <= tick)
        ]
        return (min if forward else max)(ticks, default=None)

    ts_col = timestamp_seconds(col("tick") * 1200)
    events_df = table(spark, events, "key", "tick").withColumn("event_ts", ts_col)
    joined = as_of_join(
        table(spark, probes, "key", "tick"), events_df, ["key"], ts_col, forward
    )
    expected = [(*probe, find_nearest(*probe)) for probe in probes]
    assert_rows_equal(
        joined.select("key", "tick", "match.tick").toDF("key", "tick", "found"),
        expected,
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    repeated = repeat_rows(table(spark, [(0,), (1,), (100_001,)], "times"), "times")
    grouped = repeated.withColumn("task", spark_partition_id()).groupBy("times")
    aggregations = F.count("*"), count_distinct("copy_no"), count_distinct("task") > 1
    assert_rows_equal(
        grouped.agg(*aggregations),
        [(1, 1, 1, False), (100_001, 100_001, 100_001, True)],
    )


def random_groups(sizes_and_ranges: list[tuple[int, int]]) -> list[list[int]]:
    sample = random.Random(9).sample
    return [
        sorted(sample(range(num_items), size)) for size, num_items in sizes_and_ranges
    ]


def make_memberships_df(spark, groups):
    rows = [(group_id, item) for group_id, items in enumerate(groups) for item in items]
    return table(spark, rows, "group", "product")


LARGE_GROUPS = [(size, 300) for size in (290, 270, 150, 150, 90, 60, 45, 40, 33)]
MIXED_GROUPS = LARGE_GROUPS + [
    (size, 60) for size in (1, 2, 5, 32, 35) for _ in range(8)
]
GROUPS_EXCEEDING_SIGNATURE_BITS = [(40, 2000)] * 300 + [(35, 70)] * 300 + MIXED_GROUPS


@pytest.mark.parametrize(
    ("shapes", "rule"),
    [
        (MIXED_GROUPS, OverlapThreshold(2)),
        (MIXED_GROUPS, OverlapThreshold(2, Fraction(1, 10))),
        (MIXED_GROUPS, OverlapThreshold(1, Fraction(2, 5), min_size=5)),
        (
            GROUPS_EXCEEDING_SIGNATURE_BITS,
            OverlapThreshold(1, Fraction(1, 5), min_size=5),
        ),
    ],
)
def test_overlap_is_exact_with_large_groups(spark, shapes, rule):
    groups = random_groups(shapes)
    sizes = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (a, b, count, sizes[a], sizes[b])
        for (a, b), count in pair_counts.items()
        if count >= rule.min_shared
        and min(sizes[a], sizes[b]) >= rule.min_size
        and Fraction(count, sizes[a] + sizes[b] - count) >= rule.min_similarity
    ]
    assert expected
    pairs = find_overlapping_pairs(
        make_memberships_df(spark, groups), ["group"], "product", rule
    )
    assert_rows_equal(pairs, expected)


def test_overlap_avoids_pair_explosion_for_group_containing_all_items(spark):
    items = spark.range(200_000).select(col("id").alias("product"))
    two_item_groups = items.withColumn("group", floor(col("product") / 2))
    memberships = two_item_groups.unionByName(items.withColumn("group", lit(-1)))
    pairs = find_overlapping_pairs(
        memberships, ["group"], "product", OverlapThreshold(2)
    )
    grouped = pairs.groupBy(col("item_b") - col("item_a"), "shared")
    assert_rows_equal(grouped.count(), [(1, 2, 100_000)])


def test_itemsets_match_brute_force(spark):
    groups = random_groups(
        [(34, 45)] * 3 + [(size, 12) for size in (1, 2, 4, 6) for _ in range(9)]
    )
    groups += groups[-4:]
    counts = Counter(
        itemset
        for items in groups
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 3]
    itemsets = frequent_itemsets(
        make_memberships_df(spark, groups), ["group"], "product", 3, 4
    )
    assert_rows_equal(itemsets, expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = range(20_000)
    star = range(30_000, 30_100)
    pair = (-7, 50_000)
    edges = [*pairwise(chain), *((star[-1], leaf) for leaf in star), pair]
    members = defaultdict(list)
    for node, component in sorted(
        collect_rows(connected_components(table(spark, edges, "a", "b")))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [list(pair), list(chain), list(star)]


def test_fixed_point_solves_slowly_converging_system(spark):
    weights = np.zeros((6, 6))
    for src, dst, weight in [
        (0, 1, 0.9999),
        (1, 0, 0.9999),
        (2, 2, 0.5),
        (1, 3, 0.3),
        (3, 4, 1),
    ]:
        weights[dst, src] = weight
    base = np.array([0.0001, 0, 1, 0, 0, 0])
    nodes = table(spark, enumerate(base), "node", "base")
    edges = [(src, dst, weights[dst, src]) for dst, src in zip(*weights.nonzero())]
    values = solve_fixed_point(nodes, table(spark, edges, "src", "dst", "weight"))
    assert_rows_equal(
        values, enumerate(np.linalg.solve(np.eye(6) - weights, base).tolist())
    )


@pytest.mark.parametrize(("size", "long_visit"), [(50, 2), (3, 6)])
def test_top_journeys_include_full_paths_of_long_sessions(
    spark, awkward_dir, size, long_visit
):
    journeys = get_top_journeys(
        read_history(spark, awkward_dir), size, long_visit=long_visit
    )
    assert_results_equal(
        journeys,
        run_sql(awkward_dir, f"FROM ({SESSION_PATHS_SQL}) WHERE place <= {size}"),
    )
