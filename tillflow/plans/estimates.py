"""Approximate reports over the event history, using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import sketches
from tillflow.sources.tables import read_history
from tillflow.storage.scratch import scratch_path


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate daily and rolling seven-day distinct visitors per store, with about 1% error.

    One sketch is persisted per store and day; the weekly counts come solely from merging them.
    """
    sketch_store = sketches.VisitorSketchStore(
        spark, f"{root or scratch_path(spark)}/visitor_summaries"
    )
    sketch_store.update(read_history(spark, data_dir))
    return sketch_store.rolling_visitors()


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per category, which are robust to mistyped prices.

    Count, min and max are exact. Percentiles are observed prices within 0.05% of the target rank.
    """
    return sketches.estimate_ticket_quantiles(read_history(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products with at least 0.5% of all views, using constant memory.

    Products below 0.4% are not reported, and each count's error is within 0.05% of total views.
    """
    return sketches.find_heavy_hitter_products(read_history(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection of distinct viewers for each pair of categories.

    The error is about 1% of the union, so a small overlap between large audiences has a high
    relative error.
    """
    return sketches.estimate_audience_overlap(read_history(spark, data_dir))
