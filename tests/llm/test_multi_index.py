"""Test the inverted multi-index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import read_sample_rows, table, with_conflicting_columns
from tillflow.llm import multi_index, queries


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force_knn(rows, query_rows, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    for query_id, vector in query_rows:
        distances = np.linalg.norm(vectors - vector, axis=1)
        neighbour_indices = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ]
        for rank, i in enumerate(neighbour_indices[:k], 1):
            yield query_id, rank, int(ids[i]), float(distances[i])


def compute_recall(actual, expected):
    true_distances = {(row[0], row[2]): row[3] for row in expected}
    hits = [
        (row[3], true_distances[row[0], row[2]])
        for row in actual
        if (row[0], row[2]) in true_distances
    ]
    assert all(math.isclose(*scores, rel_tol=1e-12) for scores in hits)
    assert len(actual) == len(true_distances)
    return len(hits) / len(true_distances)


def test_heap_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(1)
    codebooks = multi_index.Codebooks(rng.normal(size=(9, 3)), rng.normal(size=(9, 2)))
    vector = rng.normal(size=5)
    centroids = [
        np.concatenate([a, b]) for a in codebooks.first for b in codebooks.second
    ]
    expected = np.argsort(np.linalg.norm(centroids - vector, axis=1))
    assert list(codebooks.cells_by_distance(vector)) == expected.tolist()


def test_calibrated_budget_generalizes_to_other_queries_and_skewed_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 100)
    points = np.random.default_rng(2).normal(size=(30_000, 8))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = multi_index.MultiIndex.build(vectors_df, sample_size=3000)
    budget, sample_recall = index.budget_for(
        vectors_df.where(col("vec_id") % 100 == 1), 10, 0.97
    )
    assert sample_recall >= 0.97 and budget < len(rows) / 10

    neighbours = collect_rows(
        index.search(vectors_df.where(col("vec_id") % 100 == 0), 10, budget)
    )
    assert compute_recall(neighbours, brute_force_knn(rows, rows[::100])) >= 0.93
    assert [row[2] for row in sorted(neighbours) if row[0] == 300] == list(
        range(0, 30, 3)
    )


def test_increases_insufficient_budget_and_reports_validation_recall(spark):
    shuffled_ids = spark.range(400).orderBy(xxhash64("id")).toArrow()["id"].to_pylist()
    calibration_ids = shuffled_ids[:200]
    validation_ids = shuffled_ids[200:]
    points = np.random.default_rng(4).normal(size=(3000, 8))
    # The budget calibration queries are duplicates, so their neighbours are all in the first cell.
    points[calibration_ids] = points[calibration_ids[0]]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    neighbours = multi_index.find_nearest_neighbours(
        vectors_df, vectors_df.where(col("vec_id") < 400)
    )
    neighbours = collect_rows(neighbours.where(col("query_id").isin(validation_ids)))
    true_recall = compute_recall(
        neighbours, brute_force_knn(rows, [rows[i] for i in validation_ids])
    )
    assert {row[-1] for row in neighbours} == {true_recall}
    assert true_recall >= 0.9


def test_shard_is_replicated_only_for_queries_that_probe_it(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 10)
    probed_shards = [0] * 35 + [2] * 10 + [3]
    input_dfs = (
        table(spark, enumerate(shards), vec_id=pa.int64(), shard=pa.int64())
        for shards in (range(4), probed_shards)
    )
    entries_df, probes_df = (
        df.drop("vec_id") for df in multi_index.assign_tiles(*input_dfs)
    )
    expected_tiles = [(0, 0), (0, 1), (0, 2), (0, 3), (2, 4), (3, 5)]
    assert_rows_equal(entries_df, expected_tiles)
    assert len(probe_tiles := collect_rows(probes_df)) == len(probed_shards) and set(
        probe_tiles
    ) == set(expected_tiles)


def test_pruning_duplicate_vectors_preserves_neighbours(spark):
    points = np.random.default_rng(3).normal(size=(900, 4))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows + rows[:1] * 20)
    index = multi_index.MultiIndex.build(vectors_df).with_ties_settled(10)
    assert index.entries.count() == 600 + 11
    assert_rows_equal(
        index.search(vectors_df, 10, budget=len(rows)), brute_force_knn(rows, rows)
    )


@pytest.mark.parametrize("dimension", [1, 3])
def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, dimension):
    padding = [1.0] * (dimension - 1)
    valid_rows = [
        (vec_id, [value, *padding])
        for vec_id, value in enumerate([2.0, 3.0, 1.0, 3.0, 2.0], -1)
    ]
    invalid_vectors = [None, [], [0.0] * dimension, [1.0] * 7]
    invalid_vectors += [
        [value, *padding] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        *enumerate(invalid_vectors, 10),
        (None, [2.0, *padding]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "cell", "score", "shard"
    )
    neighbours_df = multi_index.find_nearest_neighbours(vectors_df, vectors_df).drop(
        "sample_recall"
    )
    assert_rows_equal(neighbours_df, brute_force_knn(valid_rows, valid_rows))


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        collect_rows(multi_index.find_nearest_neighbours(vectors_df, vectors_df)) == []
    )


def test_query_recall_is_at_least_90_percent(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 100 == 0])
    assert (
        compute_recall(
            collect_rows(queries.nearest_embeddings(spark, large_dir)), expected
        )
        >= 0.9
    )
