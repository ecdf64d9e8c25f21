"""Iterative graph algorithms. Edges and node values are never collected to the driver."""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition, stacked
from tillflow.session import settings, shuffle_partitions
from tillflow.storage.scratch import materialize_as_parquet, materialize

STEPS_PER_CYCLE = 10
_ITERATE_COLUMNS = [f"value_{step}" for step in range(STEPS_PER_CYCLE + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Each pass merges every node into
    itself or a neighbour, choosing the highest ``floor(log2(degree))`` and breaking ties by highest
    hash. A hub absorbs all its neighbours at once, and a long chain shrinks by a constant factor.
    """
    mappings = []
    edges = materialize_as_parquet(edges.select("a", "b").where(col("a") != col("b")))
    nodes = edges.select(col("a").alias("node"))
    while not edges.isEmpty():
        mapping = _select_merge_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        endpoints = least("new_a", "new_b").alias("a"), greatest(
            "new_a", "new_b"
        ).alias("b")
        edges = materialize_as_parquet(
            edges.select(*endpoints).where(col("a") != col("b")).distinct()
        )

    labels = nodes.limit(0).withColumn("component", col("node"))
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("into", "component"), ["into"], "left"
        )
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return labels


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target, ``into``."""
    log_degree = floor(log2(count("*")))
    tiebreaker = shiftrightunsigned(xxhash64("into", lit(seed)), 7)
    endpoints = edges.select(explode(array("a", "b")).alias("into"), "a", "b")
    priorities = endpoints.groupBy("into").agg(
        (shiftleft(log_degree, 57) + tiebreaker).alias("strength")
    )
    return (
        lookup_join(endpoints, priorities, ["into"])
        .withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(max_by("into", "strength").alias("into"))
    )


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10, max_cycles: int = 1000
) -> DataFrame:
    """Solve ``value[dst] = base[dst] + sum(weight * value[src])`` for each ``node``.

    ``nodes`` has a non-null ``node`` and its ``base``; ``edges`` has ``src``, ``dst`` and
    ``weight``. Plain fixed-point iteration must converge for these weights. Edges are partitioned
    by source once, so each step shuffles only partial sums. Each cycle runs several plain steps
    and then takes the combination of iterates with the smallest residual (reduced-rank
    extrapolation), which saves most steps when convergence is slow. Only the inner products of the
    residuals are collected to the driver. Iteration stops once the residual falls to ``tolerance``
    times the initial residual.
    """
    # A self-loop on each node adds its base value to the sum.
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), "base"
    )
    edges = materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    edges = _checkpoint_partitioned(hash_repartition(edges, "src"), eager=True)
    values = edges.where(col("base").isNotNull()).select(
        "src", col("base").alias("value")
    )
    target_residual = None
    for _ in range(max_cycles):
        iterates = [values]
        for _ in range(STEPS_PER_CYCLE):
            iterates.append(
                _checkpoint_partitioned(
                    _propagate_values(iterates[-1], edges), eager=False
                )
            )
        history = stacked(dict(zip(_ITERATE_COLUMNS, iterates)), "step").groupBy("src")
        columns = (
            expr(f"max(if(step = '{name}', value, null)) AS {name}")
            for name in _ITERATE_COLUMNS
        )
        history = _checkpoint_partitioned(history.agg(*columns), eager=True)
        gram_matrix = _residual_products(history)
        weights, residual = _extrapolation_weights(gram_matrix)
        extrapolated = sum(
            col(name) * float(w) for name, w in zip(_ITERATE_COLUMNS[1:], weights)
        )
        values = history.select("src", extrapolated.alias("value"))
        if target_residual is None:
            target_residual = tolerance * np.sqrt(gram_matrix[0, 0])
        if residual <= target_residual:
            return values.withColumnRenamed("src", "node")
    raise RuntimeError(f"no convergence within {max_cycles * STEPS_PER_CYCLE} steps")


def _checkpoint_partitioned(df: DataFrame, eager: bool) -> DataFrame:
    """Checkpoint with adaptive query execution disabled so that partitioning is preserved."""
    spark = df.sparkSession
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
    }
    with settings(spark, conf_overrides):
        return df.checkpoint(eager)


def _propagate_values(values: DataFrame, edges: DataFrame) -> DataFrame:
    incoming = edges.join(values.hint("shuffle_hash"), "src").groupBy(
        col("dst").alias("src")
    )
    return incoming.agg(expr("sum(coalesce(base, weight * value)) AS value"))


def _residual_products(history: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of the differences between consecutive iterates."""
    deltas = [f"({curr} - {prev})" for prev, curr in pairwise(_ITERATE_COLUMNS)]
    upper = np.triu_indices(len(deltas))
    sums = history.selectExpr(
        *(f"sum({deltas[i]} * {deltas[j]})" for i, j in zip(*upper))
    ).first()
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    gram_matrix[upper] = gram_matrix.T[upper] = [total or 0.0 for total in sums]
    return gram_matrix


def _extrapolation_weights(gram_matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return iterate weights that sum to 1, and a bound on the resulting residual.

    Extrapolation can stall, so the last iterate is used unless the combination is clearly better.
    """
    norms = np.sqrt(np.diag(gram_matrix))
    fallback_weights = np.eye(len(norms))[-1]
    if not norms.all():
        return fallback_weights, norms[-1]
    # Regularize the diagonal to account for rounding error in the inner products.
    cosines = gram_matrix / np.outer(norms, norms) + 1e-14 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    if weights.sum() * norms.min() ** 2 < 1.2:
        return fallback_weights, norms[-1]
    return weights / weights.sum(), 1 / np.sqrt(weights.sum())
