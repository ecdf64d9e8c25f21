"""Skew-tolerant temporal joins and window operations over keyed events.

A window partitioned by key alone would put the whole history of a hot key, such as a shared
account or a best seller, into one task. These operators bucket time into slots, process each key
and slot independently, and propagate only a summary per slot. Duplicate events are collapsed
before sorting. Event time is read from ``event_ts``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.functions.time import (
    HOUR,
    to_micros,
    micros_between,
    shift_time,
    time_slot_index,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import repeat_rows
from tillflow.session import shuffle_partitions


def _replicate_to_previous_slot(df: DataFrame, slot_width: timedelta) -> DataFrame:
    """Emit each row twice: in its own ``_slot`` and, flagged as ``_guest``, in the previous one."""
    replicated = df.withColumn("_guest", explode(array(lit(False), lit(True))))
    return replicated.withColumn(
        "_slot", time_slot_index("event_ts", slot_width) - col("_guest").cast("int")
    )


def flag_followed(
    df: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    within: timedelta,
    flag_col: str,
) -> DataFrame:
    """Flag rows that have a follow-up event with the same keys 0 to ``within`` later, inclusive.

    No event pairs are generated. With slots as wide as ``within``, a row is flagged if the last
    follow-up in its slot is at or after it, or the first one in the next slot is within range.
    """
    ts = col("event_ts")
    is_replica = col("_guest")
    slot_bounds = (
        _replicate_to_previous_slot(follow_ups.select(*keys, ts), within)
        .groupBy(*keys, "_slot")
        .agg(
            F.max(when(~is_replica, ts)).alias("_last"),
            F.min(when(is_replica, ts)).alias("_next"),
        )
    )
    joined = lookup_join(
        df.withColumn("_slot", time_slot_index(ts, within)),
        slot_bounds,
        [*keys, "_slot"],
        "left",
    )
    has_follow_up = (col("_last") >= ts) | (col("_next") <= shift_time(ts, within))
    return joined.select(
        *df.columns, coalesce(has_follow_up, lit(False)).alias(flag_col)
    )


def interval_join(
    first_events: DataFrame,
    second_events: DataFrame,
    keys: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """Return all event pairs per key where ``second_ts`` is 0 to ``within`` after ``first_ts``.

    The slot is part of the join key, so events are compared only with the same or the next slot.
    """

    def count_by_timestamp(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys, "event_ts").agg(F.count("*").alias(f"_{side}s"))

    left = count_by_timestamp(first_events, "first").withColumn(
        "_slot", time_slot_index("event_ts", within)
    )
    right = _replicate_to_previous_slot(
        count_by_timestamp(second_events, "second"), within
    )
    pairs = lookup_join(
        left.withColumnRenamed("event_ts", "first_ts"),
        right.withColumnRenamed("event_ts", "second_ts"),
        [*keys, "_slot"],
    ).where(micros_between("first_ts", "second_ts").between(0, to_micros(within)))
    columns = [*keys, "first_ts", "second_ts"]
    pair_count = (col("_firsts") * col("_seconds")).alias("_copies")
    return repeat_rows(pairs.select(*columns, pair_count), "_copies").select(*columns)


def _is_hot_key(keys_df: DataFrame) -> Column:
    """Build a predicate matching every key with more rows than half an average shuffle partition.

    Rows are counted per hash bucket, so the work and the result are bounded by the partition count.
    Hash collisions can cause a few false positives.
    """
    num_partitions = shuffle_partitions(keys_df.sparkSession)
    bucket = pmod(xxhash64(*keys_df.columns), lit(16 * num_partitions))
    counts = dict(keys_df.groupBy(bucket).count().collect())
    threshold = sum(counts.values()) / (2 * num_partitions)
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else lit(False)


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: Column,
    forward: bool = False,
    slot_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``match``: the last event at or before ``at`` or, if ``forward``, the first at or after.

    ``match`` is a struct of ``event_ts`` and the event's other non-key columns, or null if there is
    none. Those columns break timestamp ties. There is no limit on the time distance to the match.

    Most keys are resolved by a single sort. Only hot keys are split into time slots, each seeded
    with the nearest event from the slots that precede it in sort order.
    """
    is_hot = _is_hot_key(probes.select(*keys).union(events.select(*keys)))
    payload_cols = [name for name in events.columns if name not in (*keys, "event_ts")]
    tagged_probes = probes.withColumns({"_at": at, "_asks": lit(True)})
    nearest, direction = (F.min, desc) if forward else (F.max, asc)

    def union_with_probes(df: DataFrame) -> DataFrame:
        match = struct("event_ts", *payload_cols).alias("match")
        candidates = df.select(*keys, col("event_ts").alias("_at"), match)
        combined = tagged_probes.unionByName(candidates, allowMissingColumns=True)
        return combined.withColumn(
            "_slot", when(is_hot, time_slot_index("_at", slot_width))
        )

    preceding_slots = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        union_with_probes(events)
        .where(is_hot)
        .groupBy(*keys, "_slot")
        .agg(nearest("match").alias("match"), F.max("_asks").alias("_asked"))
        .withColumn("match", nearest("match").over(preceding_slots))
        .where(col("_asked") & col("match").isNotNull())
        .select(*keys, "_slot", "match", col("match.event_ts").alias("_at"))
    )

    running_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(direction("_at"), asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_with_probes(events.where(is_hot).distinct().union(events.where(~is_hot)))
        .unionByName(carryover, allowMissingColumns=True)
        .withColumn("match", nearest("match").over(running_window))
        .where("_asks")
        .select(*probes.columns, "match")
    )


def with_next_event(
    events: DataFrame,
    keys: Sequence[str],
    tiebreakers: Sequence[str],
    within: timedelta,
) -> DataFrame:
    """Deduplicate events, adding each one's number of ``copies`` and the ``next`` distinct event.

    Events are ordered by time and then by ``tiebreakers``, nulls first. ``next`` is a struct of
    these columns, or null if no event follows at most ``within`` later.
    """
    event = struct("event_ts", *tiebreakers)
    deduplicated = (
        events.groupBy(*keys, "event_ts", *tiebreakers)
        .agg(F.count("*").alias("copies"))
        .select(
            *keys,
            time_slot_index("event_ts", within).alias("_slot"),
            event.alias("_event"),
            "copies",
        )
    )
    # Replicate the first event of each slot to the previous slot, leaving ``copies`` null.
    lookahead = events.groupBy(
        *keys, (time_slot_index("event_ts", within) - 1).alias("_slot")
    ).agg(F.min(event).alias("_event"))
    slot_window = Window.partitionBy(*keys, "_slot").orderBy("_event")
    is_in_range = micros_between("_event.event_ts", "next.event_ts") <= to_micros(
        within
    )
    return (
        deduplicated.unionByName(lookahead, allowMissingColumns=True)
        .withColumn("next", lead("_event").over(slot_window))
        .where(col("copies").isNotNull())
        .select(
            *keys, "_event.*", "copies", when(is_in_range, col("next")).alias("next")
        )
    )


def count_events_ahead(
    events: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """For each key and distinct timestamp, count the events in ``[ts, ts + duration)`` as ``ahead``.

    Replicas from the next slot are shifted back by ``duration``. A running sum over the slot then
    subtracts each original event and adds each replica exactly when a sliding window would.
    """
    is_replica = col("_guest")
    shifted_ts = shift_time("event_ts", duration, -is_replica.cast("int")).alias(
        "event_ts"
    )
    counts_by_ts = (
        _replicate_to_previous_slot(events.select(*keys, "event_ts"), duration)
        .groupBy(*keys, "_slot", shifted_ts)
        .agg(count_if(~is_replica).alias("_own"), count_if(is_replica).alias("_guests"))
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy("event_ts")
    full_slot = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = zeroifnull(F.sum(col("_guests") - col("_own")).over(preceding_rows))
    sliding_counts = counts_by_ts.withColumn(
        "ahead", F.sum("_own").over(full_slot) + net_change
    )
    return sliding_counts.where(col("_own") > 0).select(*keys, "event_ts", "ahead")
