"""Predict repeat purchases to identify buyers at risk of churning."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, log1p, rint, when

from tillflow.events import PURCHASE, is_type
from tillflow.functions.time import DAY, WEEK, to_micros, micros_between
from tillflow.models.chance import HashedLogisticModel
from tillflow.models.figures import save_metrics
from tillflow.storage.scratch import materialize

# Exponential decay keeps activity features comparable between short and long histories.
HALF_LIFE_DAYS = 14


class RepeatPurchaseModel(HashedLogisticModel):
    """Repeat purchase model based on the frequency, volume and recency of a buyer's activity."""

    label = "bought_again"

    @staticmethod
    def features() -> dict[str, Column]:
        columns = ("recent_days", "recent_events", "recent_orders", "days_away")
        return {f"log_{name}": rint(log1p(name) * 10) / 10 for name in columns}


def build_buyer_features(
    events: DataFrame, cutoff: datetime, horizon: timedelta = WEEK
) -> DataFrame:
    """Aggregate existing buyers' activity before ``cutoff``; label who buys within ``horizon``."""
    age = floor((micros_between("event_ts", lit(cutoff)) - 1) / to_micros(DAY)).alias(
        "age"
    )
    daily_activity = (
        events.where(col("event_ts") < cutoff + horizon)
        .groupBy("user_id", age)
        .agg(count("*").alias("events"), count_if(is_type(PURCHASE)).alias("orders"))
    )
    before_cutoff = col("age") >= 0
    decay_weight = when(before_cutoff, F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    users = daily_activity.groupBy("user_id").agg(
        F.sum(when(before_cutoff, col("orders"))).alias("prior_orders"),
        F.max(~before_cutoff & (col("orders") > 0)).alias("bought_again"),
        F.sum(decay_weight).alias("recent_days"),
        F.sum(decay_weight * col("events")).alias("recent_events"),
        F.sum(decay_weight * col("orders")).alias("recent_orders"),
        F.min(when(before_cutoff, col("age"))).alias("days_away"),
    )
    return users.where(col("prior_orders") > 0)


def train_and_test(
    events: DataFrame, split_time: datetime, path: str, horizon: timedelta = WEEK
) -> DataFrame:
    """Train the model, score buyers as of ``split_time``, and save the model and its metrics.

    Training uses features from one horizon earlier, so all labels are known by ``split_time``.
    """
    model = RepeatPurchaseModel.fit(
        build_buyer_features(events, split_time - horizon, horizon)
    )
    predictions = model.score(build_buyer_features(events, split_time, horizon))
    predictions = materialize(
        predictions.select("user_id", "prior_orders", "bought_again", "probability")
    )
    model.save(events.sparkSession, path)
    save_metrics(events.sparkSession, path, model.test_figures(predictions))
    return predictions
