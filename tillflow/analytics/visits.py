"""Session analytics: duration, conversion and funnel journeys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    substring,
    when,
)

from tillflow.events import PURCHASE, SESSION_GAP, SHOP_TYPES, funnel_step, is_type
from tillflow.functions.time import seconds_between, time_slot_index, utc_date
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import top_n_rows
from tillflow.operators.sessions import activity_spans, merge_spans, with_session_start
from tillflow.storage.scratch import materialize

# One-letter codes for a view, a cart add and a purchase.
_STEP_LETTERS = "VCP"
_USER_KEYS = ["user_id"]


def aggregate_daily_sessions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate session count, bounces, session length and conversion rate by start date."""
    spans = activity_spans(
        events,
        _USER_KEYS,
        gap,
        count("*").alias("events"),
        F.max(is_type(PURCHASE)).alias("buys"),
    )
    sessions = merge_spans(
        spans,
        _USER_KEYS,
        gap,
        F.sum("events").alias("events"),
        F.max("buys").alias("buys"),
    )
    return sessions.groupBy(utc_date("first_ts").alias("session_date")).agg(
        count("*").alias("sessions"),
        count_if(col("events") == 1).alias("bounces"),
        count_if("buys").alias("buying_sessions"),
        (count_if("buys") / count("*")).alias("conversion_rate"),
        avg("events").alias("avg_events"),
        avg(seconds_between("first_ts", "last_ts")).alias("avg_seconds"),
    )


def get_top_journeys(
    events: DataFrame,
    top_n: int = 50,
    gap: timedelta = SESSION_GAP,
    long_visit: int = 1000,
) -> DataFrame:
    """Return the most common journeys: session steps as letters, consecutive repeats collapsed.

    A shared account's session may never end, making its journey too large for a row. Sessions
    with more than ``long_visit`` letters are therefore first counted by length only. That count
    bounds each journey's frequency, so their strings are built only if they could reach the top N.
    """
    step_changes = _get_step_changes(events, gap)
    change_within_limit = when(col("turn_no") <= long_visit + 1, _step_change_struct())
    spans = step_changes.groupBy(*_USER_KEYS, "slot").agg(
        F.min("event_ts").alias("first_ts"),
        F.max("slot_end").alias("last_ts"),
        min_by("step", "turn_no").alias("first_step"),
        max_by("step", "turn_no").alias("last_step"),
        count("*").alias("turns"),
        _joined(change_within_limit).alias("letters"),
    )
    spans = _with_journey_length(with_session_start(spans, _USER_KEYS, gap))
    is_short = col("length") <= long_visit
    journey = _collapse_repeats(_joined(when(is_short, struct("slot", "letters"))))
    counts = materialize(_count_sessions(spans, when(is_short, journey)))

    (total_sessions,) = counts.agg(F.sum("sessions")).first()
    journey_counts = counts.where(is_short)
    top_counts = journey_counts.orderBy(desc("sessions")).select("sessions").take(top_n)
    min_sessions = top_counts[-1].sessions if len(top_counts) == top_n else 1
    candidates = counts.where(~is_short & (col("sessions") >= min_sessions))
    if not candidates.isEmpty():
        candidate_spans = lookup_join(spans, candidates, ["length"], "left_semi")
        candidate_changes = lookup_join(
            step_changes, candidate_spans.drop("letters"), [*_USER_KEYS, "slot"]
        )
        journey_counts = journey_counts.unionByName(
            _count_sessions(
                candidate_changes, _collapse_repeats(_joined(_step_change_struct()))
            )
        )

    ranked = top_n_rows(journey_counts, [desc("sessions"), asc("journey")], top_n)
    share = (col("sessions") / lit(total_sessions)).alias("session_share")
    return ranked.select("place", "journey", "sessions", share)


def _get_step_changes(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return the funnel steps that differ from the previous step, per user and time slot."""
    ordered_window = Window.partitionBy(*_USER_KEYS, "slot").orderBy("event_ts", "step")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.where(is_type(*SHOP_TYPES))
        .select(*_USER_KEYS, "event_ts", funnel_step().alias("step"))
        .distinct()
        .withColumn("slot", time_slot_index("event_ts", gap))
        .withColumns(
            {
                "before": lag("step").over(ordered_window),
                "slot_end": F.max("event_ts").over(unbounded_window),
            }
        )
        .where(~col("step").eqNullSafe(col("before")))
        .withColumn("turn_no", row_number().over(ordered_window))
    )


def _step_change_struct() -> Column:
    return struct(
        "slot", "turn_no", substring(lit(_STEP_LETTERS), "step", 1).alias("letters")
    )


def _with_journey_length(spans: DataFrame) -> DataFrame:
    """Add the session's journey length, counting a step repeated across a span boundary once."""
    session_window = Window.partitionBy(*_USER_KEYS, "session_start")
    repeats_previous_step = (
        lag("last_step")
        .over(session_window.orderBy("slot"))
        .eqNullSafe(col("first_step"))
    )
    span_lengths = spans.withColumn(
        "added", col("turns") - repeats_previous_step.cast("int")
    )
    return span_lengths.withColumn("length", F.sum("added").over(session_window))


def _joined(struct_col: Column) -> Column:
    """Collect and sort structs, then concatenate their ``letters`` fields."""
    return array_join(sort_array(collect_list(struct_col))["letters"], "")


def _collapse_repeats(letters: Column) -> Column:
    return regexp_replace(letters, r"(.)(?=\1)", "")


def _count_sessions(segments: DataFrame, journey: Column) -> DataFrame:
    sessions = segments.groupBy(*_USER_KEYS, "session_start", "length").agg(
        journey.alias("journey")
    )
    return sessions.groupBy("length", "journey").agg(count("*").alias("sessions"))
