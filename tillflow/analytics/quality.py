"""Data quality audits for events and their source messages."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    json_object_keys,
    lag,
    length,
    lit,
    regexp_extract_all,
    reverse,
    shiftright,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tillflow.events import (
    EVENT_FIELDS,
    FIELD_TYPES,
    PURCHASE,
    SHOP_TYPES,
    is_type,
    is_valid,
    purchase_price,
    with_event_date,
)
from tillflow.functions.aggregates import sum_if
from tillflow.functions.json import with_pushdown_barrier, field_types
from tillflow.functions.time import MINUTE, floor_time, seconds_between, shift_time
from tillflow.functions.values import composite_key
from tillflow.messages import (
    PAYLOAD_FIELDS,
    POSITION_COLUMNS,
    decode,
    payload_text,
    topic_for,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.running import (
    MEDIAN,
    quantile_of_ranks,
    running_totals,
    value_ranks,
)
from tillflow.storage.scratch import materialize

_PARTITION_KEYS = ["topic", "partition_no"]


def audit_store_quality(shop_events: DataFrame) -> DataFrame:
    """Count invalid, incomplete and duplicate rows per store. Expects unvalidated shop events."""
    violations = {
        "invalid": ~is_valid(),
        "unknown_type": ~is_type(*SHOP_TYPES),
        "no_product": col("product_id").isNull(),
        "no_category": col("category").isNull(),
        "no_price": col("price").isNull(),
        "bad_price": col("price") <= 0,
        "no_position": col("geo.lat").isNull() | col("geo.lon").isNull(),
    }
    row_count = col("count")
    return (
        shop_events.groupBy(*shop_events.columns)
        .count()
        .groupBy("store_id")
        .agg(
            F.sum(row_count).alias("event_count"),
            *(
                sum_if(condition, row_count).alias(name)
                for name, condition in violations.items()
            ),
            F.sum(row_count - 1).alias("repeats"),
        )
    )


def reconcile_events(history: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Compare history and topics per date: shared events, missing events and count mismatches.

    Events match if all ten fields are equal. A single aggregation over the union replaces a join.
    Every distinct event is shuffled, so its string fields are packed into one composite key to
    avoid per-field offset and padding overhead. Unlike a hash, this key cannot collide.
    """
    combined = history.select(
        *EVENT_FIELDS, lit(True).alias("from_history")
    ).unionByName(topic_events.select(*EVENT_FIELDS, lit(False).alias("from_history")))
    string_cols = [
        name for name, data_type in FIELD_TYPES.items() if data_type == "string"
    ]
    other_cols = [name for name in EVENT_FIELDS if name not in string_cols]
    event_counts = combined.groupBy(
        *other_cols, composite_key(*string_cols).alias("texts")
    ).agg(
        count_if("from_history").alias("stored"),
        count_if(~col("from_history")).alias("sent"),
    )
    history_count = col("stored")
    topic_count = col("sent")
    in_both = (history_count > 0) & (topic_count > 0)
    return (
        with_event_date(event_counts)
        .groupBy("event_date")
        .agg(
            F.sum(history_count).alias("history_rows"),
            F.sum(topic_count).alias("topic_rows"),
            count_if(in_both).alias("in_both"),
            count_if(topic_count == 0).alias("only_history"),
            count_if(history_count == 0).alias("only_topics"),
            count_if(in_both & (history_count != topic_count)).alias("copies_differ"),
        )
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages excluded from every archive, with the first applicable rejection reason.

    Supports both batch and streaming inputs.
    """
    payload_size = length("payload").cast("bigint")
    reason = (
        when(zeroifnull(payload_size) == 0, "no_payload")
        .when(~col("is_object"), "not_json_object")
        .when(col("event_type").isNull(), "missing_event_type")
        .when(col("user_id").isNull(), "missing_user_id")
        .when(col("timestamp_text").isNull(), "missing_timestamp")
        .when(col("event_ts").isNull(), "bad_timestamp")
        .when(~is_type(*SHOP_TYPES), "unknown_event_type")
    )
    classified = decode(messages).select(
        *POSITION_COLUMNS,
        "broker_ts",
        payload_size.alias("payload_bytes"),
        reason.alias("reason"),
        "payload",
    )
    return classified.where(col("reason").isNotNull())


def audit_routing(topic_events: DataFrame) -> DataFrame:
    """Count messages per topic and event type, and flag misrouted combinations."""
    expected_topic = topic_for(col("event_type"))
    return topic_events.groupBy("topic", "event_type").agg(
        expected_topic.alias("expected_topic"),
        count("*").alias("messages"),
        (col("topic") != expected_topic).alias("misrouted"),
        is_type(*SHOP_TYPES).alias("reaches_output"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report missing offsets and load for each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Bitmaps are merged into blocks of
    about a million offsets, then blocks are merged per partition, so no task sorts a whole
    partition.
    """
    bitmaps = _build_offset_bitmaps(messages).withColumn(
        "block", shiftright("first_offset", 20)
    )
    blocks = _merge_offset_ranges(bitmaps, [*_PARTITION_KEYS, "block"])
    partitions = _merge_offset_ranges(blocks, _PARTITION_KEYS)
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return partitions.withColumn("topic_share", col("messages") / topic_total)


def _build_offset_bitmaps(messages: DataFrame) -> DataFrame:
    bitmaps = messages.groupBy(*_PARTITION_KEYS, shiftright("offset_no", 6)).agg(
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        expr("bit_or(shiftleft(1L, offset_no & 63))").alias("present"),
        zeroifnull(F.sum(length("payload"))).alias("payload_bytes"),
    )
    gaps = regexp_extract_all(btrim(F.bin("present"), lit("0")), lit("(0+)"))
    return bitmaps.withColumns(
        {"gaps": size(gaps), "longest_gap": length(array_max(gaps))}
    )


def _merge_offset_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    start = F.min("first_offset")
    end = F.max("last_offset")
    message_count = F.sum("messages")
    return (
        ranges.withColumn("gap", zeroifnull(col("first_offset") - previous_end - 1))
        .groupBy(*keys)
        .agg(
            message_count.alias("messages"),
            start.alias("first_offset"),
            end.alias("last_offset"),
            (F.sum("gaps") + count_if(col("gap") > 0)).alias("gaps"),
            (end - start + 1 - message_count).alias("missing_offsets"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile top-level payload fields and their JSON types. Duplicate keys use the last value."""
    time_bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    text = col("text")
    schema = struct(
        json_object_keys(text).alias("names"), field_types(text).alias("types")
    )
    # Producers use few distinct schemas, so count messages per schema before exploding the fields.
    schema_counts = (
        messages.select(payload_text(), "broker_ts", "broker_ts")
        .toDF("text", "first_seen", "last_seen")
        .withColumn("layout", with_pushdown_barrier(schema))
        .groupBy("layout.names", "layout.types")
        .agg(count("*").alias("messages"), *time_bounds)
    )
    index_from_end = array_position(reverse("names"), col("field_name")).cast("int")
    return (
        schema_counts.withColumn("field_name", explode(array_distinct("names")))
        .withColumn("json_type", try_element_at("types", -index_from_end))
        .where(col("json_type").isNotNull())
        .groupBy("field_name", "json_type")
        .agg(F.sum("messages").alias("messages"), *time_bounds)
        .withColumn("declared", col("field_name").isin(*PAYLOAD_FIELDS))
    )


def compute_arrival_delays(topic_events: DataFrame) -> DataFrame:
    """Compute event-to-broker delay quantiles in seconds, and early and late counts, per store."""
    delay, message_count = col("delay"), col("n")
    delays = topic_events.withColumn("delay", seconds_between("event_ts", "broker_ts"))
    return (
        value_ranks(delays, "delay", ["store_id"])
        .groupBy("store_id")
        .agg(
            F.sum(message_count).alias("messages"),
            sum_if(delay < -1, message_count).alias("ahead"),
            sum_if(delay > 2 * 60, message_count).alias("over_2_min"),
            sum_if(delay > 30 * 60, message_count).alias("over_30_min"),
            quantile_of_ranks("delay", MEDIAN).alias("median_delay"),
            quantile_of_ranks("delay", Fraction(99, 100)).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def estimate_watermark_losses(
    topic_events: DataFrame, lateness_minutes: Sequence[int] = (0, 2, 10, 30, 120, 1440)
) -> DataFrame:
    """Estimate the orders and revenue dropped from per-minute totals for each watermark delay.

    A purchase counts as dropped if another purchase reached the broker strictly earlier with an
    event time at least the watermark delay past the end of the dropped purchase's minute.
    """
    arrivals = (
        topic_events.where(is_type(PURCHASE))
        .groupBy("broker_ts", floor_time("event_ts", MINUTE).alias("minute"))
        .agg(count("*").alias("orders"), F.sum("price").alias("sales"))
    )
    # Simultaneous arrivals sort oldest minute first, so they cannot close each other's windows.
    arrivals = running_totals(arrivals, ["broker_ts", "minute"], maxima=["minute"])

    def is_dropped(lateness: int) -> Column:
        return col("minute_before") > shift_time("minute", MINUTE, lateness)

    minute_totals = arrivals.groupBy("minute").agg(
        F.sum("orders").alias("orders"),
        *(
            F.sum(when(is_dropped(lateness), col(measure))).alias(
                f"{measure}_{lateness}"
            )
            for lateness in lateness_minutes
            for measure in ("orders", "sales")
        ),
    )

    def summarize_losses(lateness: int) -> Column:
        lost_orders = zeroifnull(F.sum(f"orders_{lateness}"))
        return struct(
            lit(lateness).alias("allowance_minutes"),
            lost_orders.alias("lost_orders"),
            zeroifnull(F.sum(f"sales_{lateness}")).alias("lost_sales"),
            count(f"orders_{lateness}").alias("minutes_affected"),
            try_divide(lost_orders, F.sum("orders")).alias("lost_share"),
        )

    losses = minute_totals.agg(
        array(*map(summarize_losses, lateness_minutes)).alias("losses")
    )
    return losses.select(inline("losses"))


def compute_duplicate_delays(
    topic_events: DataFrame, bucket_minutes: Sequence[int] = (1, 10, 60, 360, 1440)
) -> DataFrame:
    """Bucket duplicates by delay since first arrival, with the extra orders and revenue they add.

    Each duplicate is assigned to the smallest bucket limit that its delay does not exceed, or to
    null if there is none. Use this to choose how long to retain deduplication state.
    """
    arrivals = materialize(topic_events.groupBy(*EVENT_FIELDS, "broker_ts").count())
    duplicated_events = (
        arrivals.groupBy(*EVENT_FIELDS)
        .agg(
            F.min("broker_ts").alias("first_arrival"),
            F.sum("count").alias("times_sent"),
        )
        .where(col("times_sent") > 1)
    )
    delay = seconds_between("first_arrival", "broker_ts")
    limit = coalesce(
        *(when(delay <= 60 * limit, limit) for limit in sorted(bucket_minutes))
    )
    duplicate_count = col("count") - (delay == 0).cast("int")
    # Force a sort-merge join. Both sides grow with the topics, but Spark greatly underestimates
    # the size of decoded messages and would otherwise broadcast one side.
    return (
        lookup_join(arrivals, duplicated_events.hint("merge"), EVENT_FIELDS)
        .where(duplicate_count > 0)
        .groupBy(limit.alias("within_minutes"))
        .agg(
            F.sum(duplicate_count).alias("copies"),
            sum_if(is_type(PURCHASE), duplicate_count).alias("extra_orders"),
            zeroifnull(F.sum(purchase_price() * duplicate_count)).alias("extra_sales"),
        )
    )


def summarize_changelog(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of a changelog's size, retried batches and share of stale rows."""
    versions = changelog.groupBy("batch_id", struct(*keys).alias("key")).count()
    row_count = zeroifnull(F.sum("count"))
    key_count = count_distinct("key")
    return versions.agg(
        row_count.alias("stored_rows"),
        key_count.alias("live_keys"),
        count_distinct("batch_id").alias("batches"),
        count_distinct(when(col("count") > 1, col("batch_id"))).alias(
            "retried_batches"
        ),
        try_divide(row_count - key_count, row_count).alias("stale_share"),
    )
