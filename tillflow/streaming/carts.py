"""Streaming jobs for cart conversions, abandoned carts, open carts and conversion scoring."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from tillflow.analytics.metrics import join_carts_to_purchases
from tillflow.events import (
    BEHAVIOUR_LATENESS,
    CART_ADD,
    CART_KEYS,
    CONVERSION_HORIZON,
    PURCHASE,
    has_product,
    is_type,
)
from tillflow.functions.time import shift_time
from tillflow.messages import POSITION_COLUMNS
from tillflow.models.cart_conversion import CartConversionModel
from tillflow.operators.event_time import SALT_BUCKETS, stream_interval_anti_join
from tillflow.operators.joins import lookup_join
from tillflow.sources.topics import Topics
from tillflow.storage.folder import Folder
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import cached
from tillflow.storage.upserts import UpsertTable
from tillflow.streaming.job import AppendJob, EventSource, TimeoutJob, UpsertJob


@dataclass(kw_only=True)
class CartJoin(AppendJob):
    """Base class for stream-stream joins of cart adds to purchases on user and product.

    Cart adds are salted into ``lanes`` buckets by message position, and each purchase is replicated
    to every bucket. This spreads any hot join key across that many tasks.
    """

    horizon: timedelta = CONVERSION_HORIZON
    lateness: timedelta = BEHAVIOUR_LATENESS
    lanes: int = SALT_BUCKETS

    def fixed_lanes(self) -> int:
        """Return the salt bucket count from the first run, which the join state depends on."""
        metadata_dir = Folder(self.spark, f"{self.checkpoint}-lanes")
        if not Folder(self.spark, self.checkpoint).exists():
            metadata_dir.raise_number("lanes=", self.lanes)
        return metadata_dir.last_number("lanes=", default=self.lanes)


class CartConversions(CartJoin):
    """Joins cart adds to their purchases as soon as both have arrived, in either order."""

    name = "cart_conversions"

    def results(self, source: EventSource) -> DataFrame:
        carts = source.events(CART_ADD)
        purchases = source.events(PURCHASE)
        salt_buckets = self.fixed_lanes()
        return join_carts_to_purchases(
            carts, purchases, self.horizon, self.lateness, salt_buckets
        )


class AbandonedCarts(CartJoin, TimeoutJob):
    """Emits cart adds with no purchase within ``horizon``, after waiting for late purchases."""

    name = "abandoned_carts"

    def results(self, source: EventSource) -> DataFrame:
        carts = self.events_until_end(source, CART_ADD).where(has_product())
        purchases = self.events_until_end(source, PURCHASE).where(has_product())
        abandoned = stream_interval_anti_join(
            carts, purchases, CART_KEYS, self.horizon, self.lateness, self.fixed_lanes()
        )
        return abandoned.select(
            *CART_KEYS,
            "price",
            col("event_ts").alias("cart_ts"),
            shift_time("event_ts", self.horizon).alias("expired_ts"),
        )


@dataclass(kw_only=True)
class OpenCarts(UpsertJob):
    """Maintains the current contents of each user's cart, handling out-of-order events.

    A late purchase may close only some of a cart's adds, and a late add may already be closed. A
    ledger therefore holds, per user and product, the latest purchase and later adds by timestamp.
    Each batch writes only its own entries: an add upserts a cart row and a purchase deletes it.
    Each compaction materializes the resulting ``carts`` as a plain table.
    """

    name = "open_carts"

    keep_superseded: bool = False

    @cached_property
    def carts(self) -> PlainTable:
        return PlainTable(self.spark, self.path)

    @cached_property
    def table(self) -> UpsertTable:
        path = f"{self.root}/cart_ledger"
        views = {self.carts: self._carts}
        return UpsertTable(self.spark, path, self.combined, views, self.keep_superseded)

    def results(self, source: EventSource) -> DataFrame:
        events = source.events(CART_ADD, PURCHASE).where(has_product())
        adds = is_type(CART_ADD).cast("bigint").alias("adds")
        return events.select(*CART_KEYS, "event_ts", adds, "price")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Populate the cache first. The branches of ``combined`` run concurrently, and on
            # different executors each would otherwise read and decode the messages separately.
            batch_df.write.format("noop").mode("append").save()
            super().store(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._carts(self.table.read())

    @staticmethod
    def combined(df: DataFrame) -> DataFrame:
        is_add = col("adds") > 0
        purchases = (
            df.where(~is_add).groupBy(*CART_KEYS).agg(F.max("event_ts").alias("bought"))
        )
        cart_adds = (
            df.where(is_add)
            .groupBy(*CART_KEYS, "event_ts")
            .agg(F.sum("adds").alias("adds"), F.max("price").alias("price"))
        )
        open_adds = (
            lookup_join(cart_adds, purchases, CART_KEYS, "left")
            .where(col("bought").isNull() | (col("event_ts") > col("bought")))
            .drop("bought")
        )
        last_purchases = purchases.withColumnRenamed("bought", "event_ts").withColumn(
            "adds", lit(0)
        )
        return open_adds.unionByName(last_purchases, allowMissingColumns=True)

    @staticmethod
    def _carts(ledger: DataFrame) -> DataFrame:
        return (
            ledger.where(col("adds") > 0)
            .groupBy(*CART_KEYS)
            .agg(
                F.sum("adds").alias("open_adds"),
                F.min("event_ts").alias("first_added"),
                F.max("event_ts").alias("last_added"),
                max_by("price", "event_ts").alias("last_price"),
            )
        )


@dataclass(kw_only=True)
class CartScores(AppendJob):
    """Scores each cart add with the conversion model saved at ``model_path``."""

    name = "cart_scores"
    model_path: str

    def results(self, source: Topics) -> DataFrame:
        model = CartConversionModel.load(self.spark, self.model_path)
        scored = model.score(source.events(CART_ADD).where(has_product()))
        cart_ts = col("event_ts").alias("cart_ts")
        return scored.select(*POSITION_COLUMNS, *CART_KEYS, cart_ts, "probability")
