"""Event-time streaming operators that use watermarks to bound their state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    when,
    window,
    window_time,
    xxhash64,
)

from tillflow.functions.time import (
    interval_text,
    to_micros,
    micros_between,
    shift_time,
    time_slot_index,
)

# Number of time slots per horizon in ``stream_interval_anti_join``.
STEPS_PER_HORIZON = 4

# Number of salt buckets per key and time slot in a stream-stream join.
SALT_BUCKETS = 4

# Large enough to shift year 0 past the Unix epoch.
CLOCK_OFFSET = timedelta(days=800_000)


def with_watermark_clock(events: DataFrame, lateness: timedelta) -> DataFrame:
    """Add a watermarked ``clock`` column.

    Spark's watermark starts at the Unix epoch, so even the first batch would drop pre-1970 events.
    ``clock`` is therefore the event time plus ``CLOCK_OFFSET``. Watermarks in Spark's progress
    reports include the same offset.
    """
    clock = shift_time("event_ts", CLOCK_OFFSET)
    return events.withColumn("clock", clock).withWatermark(
        "clock", interval_text(lateness)
    )


def _assign_windows(
    events: DataFrame, time_col: str, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Emit a row per event and ``window`` over ``time_col``, with an unshifted ``window_start``."""
    offset = CLOCK_OFFSET if time_col == "clock" else timedelta(0)
    windowed = events.select(
        "*", window(time_col, *map(interval_text, (duration, slide, offset % slide)))
    )
    return windowed.withColumn("window_start", shift_time("window.start", -offset))


def aggregate_by_window(
    events: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    duration: timedelta,
    lateness: timedelta | None,
    slide: timedelta | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned window ``[window_start, window_end)``.

    Windows are tumbling unless ``slide`` is set. In a stream, a window closes once event time
    passes its end by ``lateness``. For batch input, or if ``lateness`` is None, no events are
    dropped as late.
    """
    if events.isStreaming and lateness is not None:
        events = _assign_windows(
            with_watermark_clock(events, lateness), "clock", duration, slide or duration
        )
        grouped = events.groupBy(*keys, "window_start", "window")
    else:
        events = _assign_windows(events, "event_ts", duration, slide or duration)
        grouped = events.groupBy(*keys, "window_start")
    return grouped.agg(
        shift_time("window_start", duration).alias("window_end"), *agg_exprs
    ).drop("window")


def _equi_join_conditions(
    left: str, right: str, columns: Sequence[str]
) -> list[Column]:
    return [col(f"{left}.{name}") == col(f"{right}.{name}") for name in columns]


def _with_salt(df: DataFrame, num_salts: int) -> DataFrame:
    """Salt rows by hashing all columns; message position columns distinguish duplicate events."""
    return df.withColumn("_lane", pmod(xxhash64(*df.columns), num_salts).cast("int"))


def _replicate_across_salts(df: DataFrame, num_salts: int) -> DataFrame:
    return df.withColumn("_lane", explode(lit(list(range(num_salts)))))


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    horizon: timedelta,
    lateness: timedelta,
    num_salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Join two streams on ``keys`` where the right event is 0 to ``horizon`` after the left.

    Returns the keys, ``first_ts`` (left) and ``second_ts`` (right) of every matching pair.

    Spark compares each incoming row with all buffered rows for its join key. Adding a time slot to
    the join key spreads each key across state partitions and limits comparisons to nearby events.
    The left side is also salted and the right side replicated across all salts. ``num_salts`` must
    not change while the query has state.
    """
    slot = time_slot_index("event_ts", horizon)

    def prepare_side(df: DataFrame, slots: Column) -> DataFrame:
        return with_watermark_clock(
            df.select(*keys, "event_ts", "_lane", slots.alias("_slot")), lateness
        )

    salted_left = prepare_side(_with_salt(left, num_salts), slot)
    salted_right = prepare_side(
        _replicate_across_salts(right, num_salts), explode(array(slot - 1, slot))
    )
    conditions = [
        *_equi_join_conditions("early", "later", [*keys, "_slot", "_lane"]),
        col("later.clock").between(col("early.clock"), col("early.clock") + horizon),
    ]
    pairs = salted_left.alias("early").join(salted_right.alias("later"), conditions)
    gap_micros = micros_between("early.event_ts", "later.event_ts")
    return pairs.where(gap_micros.between(0, to_micros(horizon))).select(
        *(f"early.{key}" for key in keys),
        col("early.event_ts").alias("first_ts"),
        col("later.event_ts").alias("second_ts"),
    )


def stream_interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    horizon: timedelta,
    lateness: timedelta,
    num_salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Return left rows that have no right row with the same key 0 to ``horizon`` later.

    A row is emitted once the watermark rules out a match. A plain outer join would first produce
    every pair for a hot key. Instead, the right side is pre-aggregated per short time slot to the
    last event in the slot and the first event after it. These two determine the result for every
    left row in the slot, at the cost of up to one slot of extra latency. Rows are salted as in
    ``stream_interval_join``.
    """
    step = horizon / STEPS_PER_HORIZON
    lookahead = horizon + step
    ts = col("event_ts")
    in_slot = time_slot_index(ts, step) == col("_slot")
    right_bounds = (
        _assign_windows(
            with_watermark_clock(right.select(*keys, ts), lateness),
            "clock",
            lookahead,
            step,
        )
        .withColumn("_slot", time_slot_index("window_start", step))
        .groupBy(*keys, "_slot", "window")
        .agg(
            F.max(when(in_slot, ts)).alias("_last"),
            F.min(when(~in_slot, ts)).alias("_next"),
        )
        .select(*keys, "_slot", "_last", "_next", window_time("window").alias("clock"))
    )
    right_bounds = _replicate_across_salts(right_bounds, num_salts)
    salted_left = _with_salt(left, num_salts)
    watermarked_left = with_watermark_clock(salted_left, lateness).withColumn(
        "_slot", time_slot_index(ts, step)
    )
    conditions = [
        *_equi_join_conditions("waiting", "edges", [*keys, "_slot", "_lane"]),
        col("edges.clock").between(
            col("waiting.clock"), col("waiting.clock") + lookahead
        ),
    ]
    joined = watermarked_left.alias("waiting").join(
        right_bounds.alias("edges"), conditions, "left"
    )
    has_match = (col("_last") >= ts) | (col("_next") <= shift_time(ts, horizon))
    unmatched = joined.where(~coalesce(has_match, lit(False)))
    return unmatched.select(*(f"waiting.{name}" for name in left.columns))
