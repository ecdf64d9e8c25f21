"""Streaming jobs that process cart events from the retained topics."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillflow.models.cart_conversion import CartConversionModel
from tillflow.plans import sql
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_history, retained_topics
from tillflow.storage.scratch import scratch_path
from tillflow.streaming.carts import (
    AbandonedCarts,
    CartConversions,
    CartScores,
    OpenCarts,
)

RESTART_DATE = date(2025, 4, 1)
TRAINED_BEFORE = datetime(2025, 3, 29, tzinfo=UTC)


def stream_cart_conversions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Join the cart and purchase streams into a table of conversions and return it.

    The join keys are user and product, and the purchase must follow within 0 to 20 minutes,
    inclusive. The join is many-to-many, so two cart adds and two purchases can produce four rows.
    """
    job = CartConversions(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_CART_CONVERSIONS_SQL = f"WITH {sql.MESSAGES} {sql.cart_pairs('sent')}"


def stream_late_cart_conversions(
    spark: SparkSession, data_dir: str, restart: date = RESTART_DATE
) -> DataFrame:
    """Replay daily batches into the conversions table, restarting the job once at ``restart``.

    Buffered join state is preserved across the restart. Only pairs with an event that arrived at
    least 30 minutes late can be missing.
    """
    root = scratch_path(spark)
    replay = Replay(retained_topics(spark, data_dir).read())
    CartConversions(spark, root).replay(replay, before=restart.isoformat())
    return CartConversions(spark, root).replay(replay).read()


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, root: str | None = None, finish: bool = True
) -> DataFrame:
    """Find cart adds with no purchase by ``expired_ts`` (20 minutes later), for sending reminders.

    ``finish`` signals end of input, which also resolves pending cart adds and finalizes ``root``.
    """
    job = AbandonedCarts(spark, root or scratch_path(spark))
    return (job.finish if finish else job.run)(retained_topics(spark, data_dir)).read()


STREAM_ABANDONED_CARTS_SQL = f"""WITH {sql.MESSAGES}
SELECT user_id, product_id, price, event_ts AS cart_ts, event_ts + INTERVAL 20 MINUTE AS expired_ts
FROM sent cart
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
  AND NOT {sql.followed_by("sent", "purchase", "cart")}"""


def stream_open_carts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain the contents of all carts from the stream and return them.

    A product stays in a cart until the user buys it at or after the time it was added; items never
    expire. ``last_price`` is the price of the latest add, with ties broken by highest price.
    """
    job = OpenCarts(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).fold().carts.read()


STREAM_OPEN_CARTS_SQL = f"""WITH {sql.MESSAGES}
SELECT user_id, product_id, count(*) AS open_adds, min(event_ts) AS first_added,
       max(event_ts) AS last_added,
       first(price ORDER BY event_ts DESC, price DESC NULLS LAST) AS last_price
FROM sent cart
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM sent WHERE event_type = 'purchase' AND user_id = cart.user_id
       AND product_id = cart.product_id AND event_ts >= cart.event_ts)
GROUP BY ALL"""


def stream_score_carts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    before: datetime = TRAINED_BEFORE,
) -> DataFrame:
    """Score each streamed cart add with its conversion probability, e.g. to target offers.

    The model is loaded from ``root``. If none exists, it is first trained on the history up to
    ``before`` and saved there.
    """
    root = root or scratch_path(spark)
    model_path = f"{root}/cart_model"
    if not CartConversionModel.is_saved(spark, model_path):
        CartConversionModel.learn(read_history(spark, data_dir), before).save(
            spark, model_path
        )
    job = CartScores(spark, root, model_path=model_path)
    return job.run(retained_topics(spark, data_dir)).read()
