"""Markov chain models of browsing: product PageRank and purchase probability."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    when,
    zeroifnull,
)

from tillflow.events import (
    PURCHASE,
    SESSION_GAP,
    SHOP_TYPES,
    VIEW,
    funnel_step,
    has_product,
    is_type,
)
from tillflow.functions.aggregates import sum_if
from tillflow.operators.graph import solve_fixed_point
from tillflow.operators.joins import lookup_join
from tillflow.operators.timeline import with_next_event
from tillflow.storage.scratch import materialize

_PURCHASE_STEP = SHOP_TYPES.index(PURCHASE) + 1


def count_product_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count transitions (``moves``) between consecutive views of products ``src`` and ``dst``.

    Views not followed by a different product have a null ``dst``, so every viewed product appears
    as a ``src``.
    """
    views = with_next_event(
        events.where(is_type(VIEW) & has_product()), ["user_id"], ["product_id"], gap
    )
    return views.groupBy(
        col("product_id").alias("src"),
        nullif("next.product_id", "product_id").alias("dst"),
    ).agg(count("*").alias("moves"))


def compute_product_pagerank(
    events: DataFrame, damping: float = 0.85, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the weighted PageRank of each viewed product in the graph of consecutive views."""
    transitions = materialize(count_product_transitions(events, gap))
    edges = transitions.where(col("dst").isNotNull())
    out_weight = when(col("dst").isNotNull(), col("moves")).alias("out_weight")
    in_weights = edges.select(col("dst").alias("node"), col("moves").alias("in_weight"))
    nodes = (
        transitions.select(col("src").alias("node"), out_weight)
        .unionByName(in_weights, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("in_weight", "out_weight")
            )
        )
    )
    weighted_edges = lookup_join(
        edges, nodes.withColumnRenamed("node", "src"), ["src"]
    ).select("src", "dst", (damping * col("moves") / col("out_weight")).alias("weight"))
    # Teleportation, including from dangling nodes, is uniform and only scales the solution, so
    # use a base of 1 per product and normalise the result.
    raw_scores = solve_fixed_point(
        nodes.select("node", lit(1.0).alias("base")), weighted_edges
    )
    (total,) = raw_scores.agg(F.sum("value")).first()
    return nodes.join(raw_scores, "node").select(
        col("node").alias("product_id"),
        "in_weight",
        "out_weight",
        (col("value") / lit(total)).alias("score"),
    )


def compute_purchase_probabilities(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the probability of an in-session purchase after a view or cart add, per category.

    Each (event type, category) pair is a Markov chain state, with observed transitions to another
    state, a purchase or the end of the session. The result is the probability of absorption in
    the purchase state.
    """
    steps = events.where(is_type(*SHOP_TYPES)).withColumn("step", funnel_step())
    state = struct("step", "category")
    next_state = when(col("next").isNotNull(), struct("next.step", "next.category"))
    # For duplicate events, every occurrence except the last counts as a self-transition.
    event_transitions = array(
        struct(next_state.alias("target"), lit(1).cast("bigint").alias("n")),
        struct(state.alias("target"), (col("copies") - 1).alias("n")),
    )
    transitions = materialize(
        with_next_event(steps, ["user_id"], ["step", "category"], gap)
        .where(col("step") != _PURCHASE_STEP)
        .select(state.alias("node"), inline(event_transitions))
        .groupBy("node", "target")
        .agg(F.sum("n").alias("n"))
    )

    # Self-transitions only delay absorption, so normalise by the transitions that exit the state.
    is_purchase = col("target.step") == _PURCHASE_STEP
    exits_state = ~col("target").eqNullSafe(col("node"))
    states = transitions.groupBy("node").agg(
        F.sum("n").alias("moves"),
        sum_if(exits_state, col("n")).alias("exits"),
        (sum_if(is_purchase, col("n")) / sum_if(exits_state, col("n"))).alias("base"),
    )
    reversed_edges = lookup_join(
        transitions.where(exits_state & ~is_purchase), states, ["node"]
    ).select(
        col("target").alias("src"),
        col("node").alias("dst"),
        (col("n") / col("exits")).alias("weight"),
    )
    return states.join(solve_fixed_point(states, reversed_edges), "node").select(
        element_at(lit(list(SHOP_TYPES)), col("node.step")).alias("event_type"),
        "node.category",
        "moves",
        least(greatest("value", lit(0.0)), lit(1.0)).alias("purchase_chance"),
    )
