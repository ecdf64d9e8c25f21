"""Message serialization: one event per message, as a UTF-8 JSON object with no message key."""

import operator
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tillflow.events import CART_ADD, EVENT_FIELDS, VIEW, is_type, is_valid
from tillflow.functions.json import with_pushdown_barrier, parse_object
from tillflow.functions.time import format_iso_time, parse_iso_time

# Topic names. Events with an unknown or missing type go to the order topic, along with purchases.
ORDER_TOPIC = "orders"
CART_TOPIC = "cart_events"
VIEW_TOPIC = "page_views"
ALL_TOPICS = ",".join((ORDER_TOPIC, CART_TOPIC, VIEW_TOPIC))

# Columns that uniquely identify a message.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")

PAYLOAD_FIELDS = tuple(
    "timestamp" if name == "event_ts" else name for name in EVENT_FIELDS
)


def topic_for(event_type: Column) -> Column:
    """Return the destination topic for an event type."""
    return (
        when(event_type == VIEW, VIEW_TOPIC)
        .when(event_type == CART_ADD, CART_TOPIC)
        .otherwise(ORDER_TOPIC)
    )


def encode(shop_events: DataFrame) -> DataFrame:
    """Serialize every shop event, valid or not, into ``topic`` and ``payload`` columns."""
    fields = [
        format_iso_time("event_ts").alias(name) if name == "timestamp" else col(name)
        for name in PAYLOAD_FIELDS
    ]
    payload = to_json(struct(*fields, col("geo").alias("location")))
    return shop_events.select(
        topic_for(col("event_type")).alias("topic"),
        payload.cast("binary").alias("payload"),
    )


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


@lru_cache(maxsize=1)
def _build_parsers(_: SparkContext) -> tuple[Column, Column]:
    """Build the expressions that parse ``text`` into the ``sent`` struct and its event time.

    The result is cached per SparkContext because the expressions are slow to build.
    """
    string_fields = ", ".join(
        f"{name}: string" for name in PAYLOAD_FIELDS if name != "price"
    )
    # Parsing the price as a variant preserves its JSON type. The few values a variant cannot hold
    # are not numbers anyway, so fall back to parsing the rest of the message without the price.
    with_price = parse_object(
        col("text"), f"struct<{string_fields}, price: variant>", "user_id"
    )
    without_price = parse_object(col("text"), f"struct<{string_fields}>", "user_id")
    parsed = coalesce(
        with_price, without_price.withField("price", lit(None).cast("variant"))
    )
    return parsed, parse_iso_time(col("sent.timestamp"))


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload and append the ten event fields. Malformed payloads never raise.

    A price that is not a JSON number or a timestamp that cannot be parsed becomes null. If the
    payload is not a complete UTF-8 JSON object, all ten fields are null. ``is_object`` and
    ``timestamp_text`` distinguish parse failures from missing fields.
    """
    parsed, event_time = _build_parsers(messages.sparkSession.sparkContext)
    field_exprs = {
        "price": "try_cast(to_json(sent.price) AS double)",
        "event_ts": "event_ts",
    }
    return (
        messages.withColumn("text", payload_text())
        .withColumn("sent", with_pushdown_barrier(parsed))
        .withColumn("event_ts", with_pushdown_barrier(event_time))
        .selectExpr(
            *messages.columns,
            *(
                f"{field_exprs.get(name, f'sent.{name}')} AS {name}"
                for name in EVENT_FIELDS
            ),
            "sent IS NOT NULL AS is_object",
            "sent.timestamp AS timestamp_text",
        )
    )


def _may_have_type(event_types: tuple[str, ...]) -> Column:
    """Cheaply prefilter raw payloads: a type either appears literally or uses an ASCII escape."""
    escapes = {f"\\u{ord(char):04x}"[:-1] for name in event_types for char in name}
    text = col("payload").cast("string")
    return reduce(
        operator.or_, (text.contains(part) for part in (*event_types, *sorted(escapes)))
    )


def valid_events(messages: DataFrame, *event_types: str) -> DataFrame:
    """Return valid events from batch or streaming messages, with their position and ``broker_ts``.

    The event type always comes from the payload, not the topic. If ``event_types`` are given,
    messages that cannot match any of them are filtered out before parsing.
    """
    if event_types:
        events = decode(messages.where(_may_have_type(event_types))).where(
            is_type(*event_types)
        )
    else:
        events = decode(messages)
    return events.where(is_valid()).select(
        *POSITION_COLUMNS, "broker_ts", *EVENT_FIELDS
    )
