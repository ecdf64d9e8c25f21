"""Customer analytics: cohort retention, RFM scores and bot detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, datediff, lit, unix_date

from tillflow.events import PURCHASE, VIEW, is_type, type_counts
from tillflow.functions.aggregates import weighted_mode, sums
from tillflow.functions.time import MINUTE, time_slot_index, utc_date, utc_monday
from tillflow.functions.values import to_cents
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import value_ranks
from tillflow.operators.timeline import count_events_ahead
from tillflow.storage.scratch import materialize_as_parquet, materialize


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first-purchase week."""
    buyer_weeks = (
        events.where(is_type(PURCHASE))
        .groupBy("user_id", utc_monday("event_ts").alias("week"))
        .agg(F.sum("price").alias("sales"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    cohort_activity = buyer_weeks.groupBy("cohort_week", week_offset).agg(
        count("*").alias("buyers"), F.sum("sales").alias("total_sales")
    )
    # Every member buys in the cohort's first week, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "buyers",
        (col("buyers") / cohort_size).alias("retention"),
        "total_sales",
    )


def compute_rfm_scores(events: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the share of buyers ranked lower."""
    buyers = materialize(
        events.where(is_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            unix_date(utc_date(F.max("event_ts"))).cast("bigint").alias("last_day"),
            count("*").alias("total_orders"),
            F.sum(to_cents(col("price"))).alias("spend_cents"),
        )
    )
    (latest_day,) = buyers.agg(F.max("last_day")).first()
    score_cols = {
        "last_day": "r_score",
        "total_orders": "f_score",
        "spend_cents": "m_score",
    }
    ranks = value_ranks(
        buyers.unpivot([], list(score_cols), "measure", "value"), "value", ["measure"]
    )
    score = (
        call_function("div", col("n_before") * num_buckets, col("n_total")).cast("int")
        + 1
    )
    for measure, score_col in score_cols.items():
        score_lookup = ranks.where(col("measure") == measure).select("value", score)
        buyers = lookup_join(buyers, score_lookup.toDF(measure, score_col), [measure])
    recency = (lit(latest_day) - col("last_day")).cast("int").alias("recency_days")
    return buyers.select(
        "user_id", recency, "total_orders", "spend_cents", *score_cols.values()
    )


def detect_view_bursts(
    events: DataFrame, min_views: int = 30, window_size: timedelta = MINUTE
) -> DataFrame:
    """Find users with at least ``min_views`` views in a sliding window, and their earliest peak."""
    # A sliding window overlaps at most two tumbling windows, so one of them holds at least half of
    # a burst's views. This cheap prefilter leaves few users for the exact sliding count.
    candidates = materialize_as_parquet(
        events.where(is_type(VIEW, PURCHASE))
        .groupBy("user_id", time_slot_index("event_ts", window_size))
        .agg(*type_counts())
        .groupBy("user_id")
        .agg(
            F.max("views_count").alias("busiest_slot"),
            *sums("views_count", "total_orders"),
        )
        .where(col("busiest_slot") * 2 >= min_views)
    )
    views = lookup_join(
        events.where(is_type(VIEW)), candidates, ["user_id"], "left_semi"
    )
    peaks = (
        count_events_ahead(views, ["user_id"], window_size)
        .where(col("ahead") >= min_views)
        .groupBy("user_id")
        .agg(
            F.max("ahead").alias("peak_views"),
            weighted_mode("event_ts", "ahead").alias("peak_start"),
        )
    )
    return peaks.join(candidates.drop("busiest_slot"), "user_id")
