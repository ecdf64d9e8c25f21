"""Product embeddings learned from users' browsing sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from tillflow.analytics.browsing import count_product_transitions
from tillflow.analytics.directories import get_most_frequent_categories
from tillflow.events import VIEW, is_type
from tillflow.functions.aggregates import sums
from tillflow.operators.joins import lookup_join
from tillflow.storage.scratch import materialize


def compute_product_embeddings(
    events: DataFrame, dimensions: int = 32, iterations: int = 5
) -> DataFrame:
    """Compute a unit ``vector`` per viewed product; co-viewed products have a high dot product.

    Uses iterative random projection (Zhang et al., "Billion-scale Network Embedding with
    Iterative Random Projection", 2018). Each iteration replaces a vector with the weighted mean of
    its neighbours in the transition graph, converging towards the graph's leading eigenvectors.
    Unlike MLlib's Word2Vec, it never collects the model into a single process.

    Each vector is initialized from hashes of the product ID and its most frequent category, so a
    product with few transitions (``moves``) stays close to its category.
    """
    edges = materialize(_build_adjacency(count_product_transitions(events)))
    dims = [f"x{i}" for i in range(dimensions)]
    init_exprs = (
        f"sign(xxhash64(product_id, '{dim}')) + sign(xxhash64(category, '{dim}')) AS {dim}"
        for dim in dims
    )
    vectors = get_most_frequent_categories(events.where(is_type(VIEW))).selectExpr(
        "product_id AS src", *init_exprs
    )
    weighted_means = [
        expr(f"sum(weight * {dim}) / sum(weight) AS {dim}") for dim in dims
    ]
    for _ in range(iterations):
        joined = lookup_join(edges, vectors.select("src", *dims), ["src"])
        vectors = joined.groupBy(col("dst").alias("src")).agg(
            *sums("weight"), *weighted_means
        )
    vectors = materialize(vectors)

    # Subtract the global mean: all vectors drift towards it and it carries no per-product signal.
    centroid = vectors.agg(*weighted_means).first()
    offsets = array(*(col(dim) - (centroid[dim] or 0.0) for dim in dims))
    norm = sqrt(aggregate("offsets", lit(0.0), lambda acc, x: acc + x * x))
    unit = transform("offsets", lambda x: zeroifnull(try_divide(x, "length")))
    with_norm = vectors.withColumn("offsets", offsets).withColumn("length", norm)
    return with_norm.select("src", col("weight") - 1, unit).toDF(
        "product_id", "moves", "vector"
    )


def _build_adjacency(transitions: DataFrame) -> DataFrame:
    """Build symmetric weighted edges from transitions, plus a self-loop of weight 1 per product."""
    edges = transitions.selectExpr(
        "stack(3, src, dst, moves, dst, src, moves, src, src, 0L) AS (src, dst, weight)"
    )
    weight = greatest(F.sum("weight"), lit(1)).alias("weight")
    return edges.dropna().groupBy("src", "dst").agg(weight)
