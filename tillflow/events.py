"""Shop event schema, event types and business rules shared by all jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count_if, lit, when

from tillflow.functions.time import utc_date

# Event types included in outputs, in funnel order.
VIEW = "page_view"
CART_ADD = "add_to_cart"
PURCHASE = "purchase"
SHOP_TYPES = (VIEW, CART_ADD, PURCHASE)

# The ten fields of a decoded event, all nullable.
FIELD_TYPES = {
    "user_id": "string",
    "product_id": "string",
    "category": "string",
    "event_type": "string",
    "price": "double",
    "event_ts": "timestamp",
    "store_id": "string",
    "store_type": "string",
    "city": "string",
    "province": "string",
}
EVENT_FIELDS = tuple(FIELD_TYPES)
EVENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# Join keys that match a cart add to its purchase.
CART_KEYS = ("user_id", "product_id")

CONVERSION_HORIZON = timedelta(minutes=20)
SESSION_GAP = timedelta(minutes=30)
SALES_LATENESS = timedelta(minutes=2)
BEHAVIOUR_LATENESS = timedelta(minutes=30)


def is_valid() -> Column:
    """Check that the user ID, event type and timestamp are non-null."""
    return (
        col("user_id").isNotNull()
        & col("event_type").isNotNull()
        & col("event_ts").isNotNull()
    )


def is_type(*event_types: str) -> Column:
    """Check that an event has one of the given types (case- and whitespace-sensitive)."""
    return col("event_type").isin(*event_types)


def funnel_step() -> Column:
    """Return 1 for a view, 2 for a cart add, 3 for a purchase and 0 for other types."""
    return array_position(lit(list(SHOP_TYPES)), col("event_type")).cast("int")


def has_product() -> Column:
    """Check that ``product_id`` is non-null."""
    return col("product_id").isNotNull()


def purchase_price() -> Column:
    """Return the purchase price, or null for other events, which carry only a display price."""
    return when(is_type(PURCHASE), col("price"))


def type_counts() -> list[Column]:
    """Return the ``views_count``, ``carts`` and ``total_orders`` aggregate expressions."""
    return [
        count_if(is_type(VIEW)).alias("views_count"),
        count_if(is_type(CART_ADD)).alias("carts"),
        count_if(is_type(PURCHASE)).alias("total_orders"),
    ]


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` partition column."""
    return events.withColumn("event_date", utc_date("event_ts"))


def to_decoded_schema(history: DataFrame) -> DataFrame:
    """Cast historical rows to the ten-field decoded event schema, with IDs as decimal strings."""
    return history.select(
        *(col(name).cast(data_type) for name, data_type in FIELD_TYPES.items())
    )
