"""Predict whether a cart add converts to a purchase within the conversion horizon."""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, log, lower, rint, trim, when

from tillflow.analytics.conversion import label_cart_conversions
from tillflow.events import CART_KEYS, CONVERSION_HORIZON
from tillflow.functions.time import utc_hour
from tillflow.models.chance import HashedLogisticModel
from tillflow.models.figures import save_metrics
from tillflow.storage.scratch import materialize


class CartConversionModel(HashedLogisticModel):
    """Conversion model that uses only the cart add's own fields, so stream scoring is stateless."""

    label = "converted"

    @staticmethod
    def features() -> dict[str, Column]:
        has_price = col("price") > 0
        return {
            "store_kind": col("store_type"),
            "department": lower(trim("category")),
            "time_of_day": floor(utc_hour("event_ts") / 6).cast("string"),
            "unpriced": when(has_price, None).otherwise("yes"),
            "log_price": when(has_price, rint(log(col("price") / 100) * 5) / 5),
        }

    @classmethod
    def learn(cls, events: DataFrame, cutoff: datetime) -> Self:
        """Train on events before ``cutoff``, excluding carts whose conversion window is open."""
        carts = label_cart_conversions(events.where(col("event_ts") < cutoff))
        return cls.fit(carts.where(col("event_ts") < cutoff - CONVERSION_HORIZON))


def train_and_evaluate(events: DataFrame, split_time: datetime, path: str) -> DataFrame:
    """Train before ``split_time``, score the remaining cart adds, and save model and metrics."""
    model = CartConversionModel.learn(events, split_time)
    test_df = label_cart_conversions(events.where(col("event_ts") >= split_time))
    cart_ts = col("event_ts").alias("cart_ts")
    columns = [*CART_KEYS, cart_ts, "converted", "probability"]
    predictions = materialize(model.score(test_df).select(*columns))
    model.save(events.sparkSession, path)
    save_metrics(events.sparkSession, path, model.test_figures(predictions))
    return predictions
