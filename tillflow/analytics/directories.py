"""Store and product master data, derived from events because there is no other source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, trim

from tillflow.events import has_product
from tillflow.functions.aggregates import weighted_mode, sums
from tillflow.functions.values import normalize_label


def get_majority_labels(events: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Return the most frequent label for each non-null key and field.

    Labels are counted by normalized value, and ``label`` is the most common spelling of the top
    value. ``labelled`` counts events with any label, ``respelled`` those with another spelling of
    the top value, and ``conflicting`` those with a different normalized value.
    """
    spelling_counts = (
        events.where(col(key).isNotNull())
        .unpivot(key, fields, "field_name", "label")
        .groupBy(key, "field_name", "label")
        .count()
        .withColumn("meaning", normalize_label(col("label")))
        .where(trim("label") != "")
    )
    normalized_counts = spelling_counts.groupBy(key, "field_name", "meaning").agg(
        weighted_mode("label", "count").alias("label"),
        F.sum("count").alias("labelled"),
        (F.sum("count") - F.max("count")).alias("respelled"),
    )
    top_label = weighted_mode(struct("label", "respelled"), "labelled")
    return normalized_counts.groupBy(key, "field_name").agg(
        top_label["label"].alias("label"),
        *sums("labelled"),
        top_label["respelled"].alias("respelled"),
        (F.sum("labelled") - F.max("labelled")).alias("conflicting"),
    )


def get_most_frequent_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent ``category``, or an empty string if it has none."""
    return (
        events.where(has_product())
        .groupBy("product_id", coalesce("category", lit("")).alias("sent"))
        .agg(count("category").alias("events"))
        .groupBy("product_id")
        .agg(weighted_mode("sent", "events").alias("category"))
    )
