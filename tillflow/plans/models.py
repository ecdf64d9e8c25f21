"""Models trained on the event history. Predictive models are evaluated on a held-out week."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.models import (
    anomalies,
    cart_conversion,
    embeddings,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillflow.sources.tables import read_history
from tillflow.storage.scratch import scratch_path

HELD_OUT_FROM = datetime(2025, 3, 24, tzinfo=UTC)


def cart_conversion_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train the cart conversion model on events before ``split`` and score the remaining cart adds.

    Each row includes the actual outcome. The model and evaluation metrics are saved under ``root``.
    """
    path = f"{root or scratch_path(spark)}/cart_model"
    return cart_conversion.train_and_evaluate(
        read_history(spark, data_dir), split, path
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Return each buyer's probability of reordering within a week of ``split``, and the outcome.

    Low scores indicate churn risk. The model and evaluation metrics are saved under ``root``.
    """
    path = f"{root or scratch_path(spark)}/repeat_model"
    return repeat_purchase.train_and_test(read_history(spark, data_dir), split, path)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Recommend up to five ranked products that each user had not interacted with before ``split``.

    The recommendations are saved with their holdout hits and those of a popularity baseline.
    """
    path = f"{root or scratch_path(spark)}/recommender"
    return recommendations.recommend(read_history(spark, data_dir), split, path)


def forecast_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    split: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Return forecast and actual orders per store type for the 168 hours starting at ``split``.

    Error metrics for the forecast and a constant baseline are saved under ``root``.
    """
    path = f"{root or scratch_path(spark)}/order_forecast"
    return forecast.forecast_week(read_history(spark, data_dir), split, path)


def customer_segments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster users into four segments, from 0 (least active) to 3 (most active).

    The cluster centroids are saved under ``root``.
    """
    path = f"{root or scratch_path(spark)}/segments"
    return segments.segment_customers(read_history(spark, data_dir), path)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unit-length embedding per viewed product, for search and related-product lists.

    Products that are viewed consecutively have a high dot product.
    """
    return embeddings.compute_product_embeddings(read_history(spark, data_dir))


def unusual_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's anomaly score and top contributing feature, to guide abuse reviews.

    No fixed thresholds are needed: the baseline is estimated from the accounts themselves.
    """
    return anomalies.score_shopper_anomalies(read_history(spark, data_dir))
