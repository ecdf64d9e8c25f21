"""Detect anomalous accounts by event rate, store count, event mix and spending."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillflow.events import purchase_price, type_counts
from tillflow.functions.aggregates import sums
from tillflow.functions.time import MINUTE, time_slot_index
from tillflow.storage.scratch import materialize

_RATE_INTERVAL = 10 * MINUTE

# Distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563

# Minimum scale for near-constant features. Features are log-scaled, so this treats a difference
# of about 25% as one standard deviation.
_MIN_SCALE = 0.25


def _feature_columns() -> dict[str, Column]:
    """Return log-scaled features. Ratios use additive smoothing so short histories look normal."""
    views = col("views_count")
    carts = col("carts")
    orders = col("total_orders")
    return {
        "pace": log("peak_events"),
        "places": log(greatest("peak_stores", lit(1))),
        "only_looking": log((views + 4) / (carts + orders + 3)),
        "buying_unseen": log((orders + 1) / (views + carts + 6)),
        "spending": log1p(F.abs("avg_ticket")),
    }


def score_shopper_anomalies(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score each account by how far its features exceed the population medians.

    Features are converted to robust z-scores, so abusive accounts do not shift the baseline.
    ``score`` is the L2 norm of the positive z-scores and ``main_reason`` names the largest one.
    ``peak_events`` and ``peak_stores`` are maxima over clock-aligned ten-minute windows.
    """
    accounts = materialize(_aggregate_accounts(events))
    features = _feature_columns()
    features_df = accounts.select(
        *(feature.alias(name) for name, feature in features.items())
    )
    quantiles = features_df.approxQuantile(list(features), [0.1, 0.5, 0.9], 0.001)

    z_scores = {}
    for (name, feature), feature_quantiles in zip(features.items(), quantiles):
        p10, median, p90 = feature_quantiles or (0.0, 0.0, 0.0)
        scale = max((p90 - p10) / _DECILE_RANGE, _MIN_SCALE)
        z_scores[name] = greatest((feature - median) / scale, lit(0.0))

    score = sqrt(reduce(operator.add, (z * z for z in z_scores.values())))
    top_feature = greatest(
        *(
            struct(z.alias("by"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return accounts.withColumn("score", score).withColumns(
        {
            "main_reason": when(col("score") > 0, top_feature["name"]),
            "is_unusual": col("score") >= threshold,
        }
    )


def _aggregate_accounts(events: DataFrame) -> DataFrame:
    slot_stats = events.groupBy(
        "user_id", time_slot_index("event_ts", _RATE_INTERVAL)
    ).agg(
        count("*").alias("event_count"),
        *type_counts(),
        count_distinct("store_id").alias("stores"),
        F.sum(purchase_price()).alias("sales"),
        count(purchase_price()).alias("priced_orders"),
    )
    return slot_stats.groupBy("user_id").agg(
        *sums("event_count", "views_count", "carts", "total_orders"),
        try_divide(F.sum("sales"), F.sum("priced_orders")).alias("avg_ticket"),
        F.max("event_count").alias("peak_events"),
        F.max("stores").alias("peak_stores"),
    )
