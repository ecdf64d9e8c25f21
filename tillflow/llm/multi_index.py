"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the centroid pair identifies the
vector's cell. A query probes cells in order of summed distance until it reaches its candidate
budget. The candidates are then reranked by exact Euclidean distance in double precision.

Vectors are ignored if they are null or zero, contain a null or non-finite component, have a null
id, or do not have the most common dimension. Ties are broken by the smaller id, and a duplicate id
is returned once, at its minimum distance.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.llm.ragged import ArrowColumn, Ragged, concat_ranges
from tillflow.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    materialize,
)
from tillflow.llm.words import mixed
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition, top_n_rows
from tillflow.operators.running import running_totals

MOST_CENTROIDS = 1024
SHARD_ENTRIES = 8192
BLOCK_QUERIES = 2048
LEAST_RECALL = 0.9

_ENTRIES_PER_CELL = 8
_FOUND = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        return cls(
            *(_k_means(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distance from every vector to every centroid, for each half."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first, keeping only the frontier of centroid pairs in a heap."""
        half_distances = [half[0] for half in self.distances(vector[None])]
        rows, columns = (
            np.argsort(half, kind="stable").tolist() for half in half_distances
        )
        first, second = (np.sort(half).tolist() for half in half_distances)
        frontier = [(first[0] + second[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * len(columns) + columns[j]
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (first[i + 1] + second[0], i + 1, 0))
            if j + 1 < len(columns):
                heapq.heappush(frontier, (first[i] + second[j + 1], i, j + 1))


@dataclass(frozen=True)
class MultiIndex:
    """Indexed vectors with their cell (``entries``) and each cell's sorted offset (``starts``)."""

    codebooks: Codebooks
    entries: DataFrame
    starts: Broadcast

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 16384) -> MultiIndex:
        """Index every ``vec_id`` and ``embedding``, fitting codebooks on ``sample_size`` rows."""
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimension, n_rows = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid_vectors = _filter_valid_vectors(vectors, dimension)
        sample = _to_matrix(
            _sample(valid_vectors, n_rows, sample_size).toArrow()["embedding"],
            dimension,
        )
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, MOST_CENTROIDS)
        codebooks = Codebooks.fit(sample, n_centroids)

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            cells = codebooks.cells(_to_matrix(batch["embedding"], dimension))
            return {
                "vec_id": batch["vec_id"],
                "embedding": batch["embedding"],
                "cell": cells,
            }

        return cls._of(
            codebooks,
            map_batches(
                valid_vectors, assign_cells, f"{valid_vectors.schema.toDDL()}, cell int"
            ),
        )

    @classmethod
    def _of(cls, codebooks: Codebooks, entries: DataFrame) -> MultiIndex:
        entries = materialize(entries)
        cell_counts = entries.groupBy("cell").count().toArrow()
        sizes = np.zeros(len(codebooks.first) ** 2 + 1, np.int64)
        sizes[cell_counts["cell"].to_numpy() + 1] = cell_counts["count"].to_numpy()
        return cls(
            codebooks,
            entries,
            entries.sparkSession.sparkContext.broadcast(sizes.cumsum()),
        )

    def with_ties_settled(self, k: int) -> MultiIndex:
        """Return an index with duplicate vectors pruned, for searches of up to ``k`` neighbours.

        Identical vectors tie for every query, so only their ``k + 1`` smallest ids, one of which may
        be the query's own, can be in the top ``k``. This caps the cost of heavily duplicated vectors.
        """
        ranked = top_n_rows(
            self.entries.distinct(), [col("vec_id")], k + 1, ["cell", "embedding"]
        )
        return self._of(self.codebooks, ranked.drop("place"))

    @property
    def dimension(self) -> int:
        return self.codebooks.first.shape[1] + self.codebooks.second.shape[1]

    def search(self, queries: DataFrame, k: int, budget: int) -> DataFrame:
        """Return the top ``k`` other ``vec_id`` found per ``query_id``, with ``rank`` and ``score``.

        Entries are sharded by cell, and a large cell spans several shards. There are two shards per
        core, or more if they would exceed ``SHARD_ENTRIES``. Each task ranks one shard for about
        ``BLOCK_QUERIES`` of the queries that probe it.
        """
        queries = _filter_valid_vectors(queries, self.dimension)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        shard_size = min(SHARD_ENTRIES, int(self.starts.value[-1]) // (2 * n_cores) + 1)
        probe_fn = partial(
            _generate_probes,
            self.codebooks,
            self.starts,
            shard_size,
            max(budget, k + 1),
        )
        schema = f"{queries.schema.toDDL()}, shard long, cells array<int>"
        probes = materialize(
            map_partitions(hash_repartition(queries, "vec_id"), probe_fn, schema)
        )
        schema = f"{self.entries.schema.toDDL()}, shard long"
        entries = map_batches(
            self.entries, partial(_with_shards, self.starts, shard_size), schema
        )
        entries, probes = assign_tiles(entries, probes)
        candidates = map_groups(
            entries, "tile", partial(_rerank, self.dimension, k), _FOUND, probes
        )
        return _select_top_k(candidates, k).drop("cell")

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Search a few in-memory queries by brute force, including each neighbour's ``cell``."""
        dimension = self.dimension
        query_vectors = list(
            zip(
                queries["vec_id"].to_pylist(),
                _to_matrix(queries["embedding"], dimension),
            )
        )

        def search_batch(batch: pa.RecordBatch) -> Columns:
            rows = np.arange(batch.num_rows)
            return _find_nearest(
                batch, dimension, k, ((*query, rows) for query in query_vectors)
            )

        return _select_top_k(map_batches(self.entries, search_batch, _FOUND), k)

    def budget_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> tuple[int, float]:
        """Return the smallest budget reaching ``recall`` on a query sample, and its actual recall."""
        queries = _filter_valid_vectors(queries, self.dimension)
        sample = _sample(queries, queries.count(), sample_size).toArrow()
        ground_truth = self.exact_search(sample, k).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        sizes = np.diff(self.starts.value)
        min_budgets = []
        for query_id, vector in zip(
            sample["vec_id"], _to_matrix(sample["embedding"], self.dimension)
        ):
            distances = np.add.outer(
                *(half[0] for half in self.codebooks.distances(vector[None]))
            )
            for cell in cells[query_ids == query_id.as_py()]:
                min_budgets.append(
                    sizes[distances.ravel() <= distances.flat[cell]].sum()
                    - sizes[cell]
                    + 1
                )
        budget = int(np.quantile(min_budgets or [0], recall, method="higher"))
        return budget, float(np.mean(np.array(min_budgets or [0]) <= budget))

    def verified_budget(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 200
    ) -> tuple[int, float]:
        """Return a budget and its recall, measured by running a search on held-out queries.

        While the measured recall is below both ``LEAST_RECALL`` and ``recall``, the budget is doubled
        and evaluated on a new sample. If no unseen queries remain, the last sample is reused, so with
        at most ``sample_size`` queries the recall is that of the whole result.
        """
        budget, _ = self.budget_for(queries, k, recall, sample_size)
        unseen = _filter_valid_vectors(queries, self.dimension)
        sample = _sample(unseen, unseen.count(), sample_size).toArrow()
        for attempt in itertools.count():
            unseen = unseen.where(~col("vec_id").isin(sample["vec_id"].to_pylist()))
            holdout = _sample(unseen, unseen.count(), sample_size, attempt).toArrow()
            sample = holdout if holdout.num_rows else sample
            sample_recall = self.recall_of(sample, k, budget)
            if (
                sample_recall >= min(recall, LEAST_RECALL)
                or budget >= self.starts.value[-1]
            ):
                return budget, sample_recall
            budget = 2 * max(budget, k + 1)

    def recall_of(self, queries: pa.Table, k: int, budget: int) -> float:
        """Measure recall@k for a small set of queries at the given budget."""
        if not (
            ground_truth := set(
                self.exact_search(queries, k).select("query_id", "vec_id").collect()
            )
        ):
            return 1.0
        results = self.search(
            self.entries.sparkSession.createDataFrame(queries), k, budget
        )
        return len(
            ground_truth.intersection(results.select("query_id", "vec_id").collect())
        ) / len(ground_truth)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Build an index, tune the budget for ``recall`` and search, adding the measured ``sample_recall``."""
    index = MultiIndex.build(vectors).with_ties_settled(k)
    budget, sample_recall = index.verified_budget(queries, k, recall)
    return index.search(queries, k, budget).withColumn(
        "sample_recall", lit(sample_recall)
    )


def assign_tiles(entries: DataFrame, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` cogroup key to both sides, pairing a ``shard`` with a block of its probes.

    A shard is replicated once per block of its own probes, and dropped if it has none. Shuffle size
    therefore scales with the number of candidates ranked, not with queries times entries.
    """
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / BLOCK_QUERIES).alias("blocks")
    )
    tiles = materialize(running_totals(block_counts, ["shard"], sums=["blocks"]))
    first_tile = col("blocks_before").cast("int")
    n_blocks = col("blocks").cast("int")
    entry_tile = explode(sequence(first_tile, first_tile + n_blocks - 1))
    probe_tile = first_tile + pmod(F.hash("vec_id"), n_blocks)
    return (
        lookup_join(entries, tiles, ["shard"]).select(
            *entries.columns, entry_tile.alias("tile")
        ),
        lookup_join(probes, tiles, ["shard"]).select(
            *probes.columns, probe_tile.alias("tile")
        ),
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimension: int | None = None
) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    if dimension is not None:
        is_valid &= F.size("embedding") == dimension
    return vectors.select(col("vec_id").cast("long"), "embedding").where(is_valid)


def _sample(rows: DataFrame, n_rows: int, size: int, *salts: int) -> DataFrame:
    id_hash = xxhash64("vec_id", *map(lit, salts))
    downsampled = rows.where(pmod(id_hash, max(1, n_rows // (2 * size))) == 0)
    return downsampled.orderBy(id_hash, "embedding").limit(size)


def _to_matrix(embeddings: ArrowColumn, dimension: int) -> np.ndarray:
    return Ragged.of_lists(embeddings).values.astype(np.float64).reshape(-1, dimension)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    norms = np.square(points).sum(axis=1)[:, None] + np.square(centroids).sum(axis=1)
    return norms - 2 * points @ centroids.T


def _k_means(points: np.ndarray, n_centroids: int, iterations: int = 10) -> np.ndarray:
    """Run Lloyd's algorithm on the distinct points, so duplicates do not bias the centroids."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = np.resize(points, (n_centroids, points.shape[1]))
    for _ in range(iterations):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        cluster_sizes = np.bincount(assignments, minlength=n_centroids)[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _with_shards(
    starts: Broadcast, shard_size: int, entries: pa.RecordBatch
) -> Columns:
    cells = entries["cell"].to_numpy()
    cell_starts = starts.value[cells]
    cell_sizes = starts.value[cells + 1] - starts.value[cells]
    id_hashes = mixed(np.uint64(1), entries["vec_id"].to_numpy().view(np.uint64)).view(
        np.int64
    )
    shards = (cell_starts + id_hashes % cell_sizes) // shard_size
    return dict(zip(entries.schema.names, entries.columns)) | {"shard": shards}


def _generate_probes(
    codebooks: Codebooks,
    starts: Broadcast,
    shard_size: int,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield one row per query and shard, listing the cells to probe in that shard."""
    offsets = starts.value
    sizes = np.diff(offsets).tolist()
    for batch in batches:
        for row, vector in enumerate(Ragged.of_lists(batch["embedding"])):
            probed, n_candidates = [], 0
            nearest_cells = codebooks.cells_by_distance(vector.astype(np.float64))
            for cell in filter(sizes.__getitem__, nearest_cells):
                probed.append(cell)
                if (n_candidates := n_candidates + sizes[cell]) >= budget:
                    break
            cells = np.sort(np.array(probed, np.int64))
            first_shard = offsets[cells] // shard_size
            n_shards = (offsets[cells + 1] - 1) // shard_size - first_shard + 1
            shards, lengths = np.unique(
                concat_ranges(first_shard, n_shards), return_counts=True
            )
            query = batch.take(np.full(len(shards), row))
            yield {
                "vec_id": query["vec_id"],
                "embedding": query["embedding"],
                "shard": shards,
                "cells": Ragged.of_lengths(
                    np.repeat(cells, n_shards), lengths
                ).to_lists(),
            }


def _rerank(dimension: int, k: int, entries: pa.Table, probes: pa.Table) -> Columns:
    cells = entries["cell"].to_numpy()
    rows = (
        np.flatnonzero(np.isin(cells, probed))
        for probed in Ragged.of_lists(probes["cells"])
    )
    queries = zip(
        probes["vec_id"].to_pylist(), _to_matrix(probes["embedding"], dimension), rows
    )
    return _find_nearest(entries, dimension, k, queries)


def _find_nearest(
    entries: pa.Table | pa.RecordBatch,
    dimension: int,
    k: int,
    queries: Iterator[tuple[int, np.ndarray, np.ndarray]],
) -> Columns:
    """Return the ``k`` nearest ids per (id, vector, candidate rows) query, excluding self-matches."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dimension)
    query_ids, neighbour_rows, scores = [], [], []
    for query_id, vector, rows in queries:
        rows = rows[ids[rows] != query_id]
        differences = vectors[rows] - vector
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        order = np.lexsort((ids[rows], distances))
        top_k = order[np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]]
        query_ids += [query_id] * len(top_k)
        neighbour_rows += rows[top_k].tolist()
        scores += distances[top_k].tolist()
    cells = entries["cell"].to_numpy()[neighbour_rows]
    return {
        "query_id": query_ids,
        "vec_id": ids[neighbour_rows],
        "score": scores,
        "cell": cells,
    }


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), min_by("cell", "score").alias("cell")
    )
    ranked = top_n_rows(deduplicated, [col("score"), col("vec_id")], k, ["query_id"])
    return ranked.select(
        "query_id", col("place").alias("rank"), "vec_id", "score", "cell"
    )
