"""Streaming aggregates and rankings over the retained topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.events import to_decoded_schema
from tillflow.functions.time import SECOND
from tillflow.plans import sql
from tillflow.sources.replay import Replay
from tillflow.sources.tables import read_history, retained_topics
from tillflow.storage.scratch import scratch_path
from tillflow.streaming.drills import crash_before_commit
from tillflow.streaming.metrics import (
    ActiveUsers,
    CategoryViews,
    DemandAlerts,
    AverageOrderValue,
    ProductSalesPerMinute,
    SalesPerMinute,
)
from tillflow.streaming.rankings import TopProducts, TrendingProducts

ALERTS_SINCE = datetime(2025, 3, 29, tzinfo=UTC)

_IN_DAILY_BATCHES = f"""{sql.MESSAGES},
batches AS (
    SELECT broker_ts::DATE AS arrival, row_number() OVER (ORDER BY arrival) - 1 AS batch_no
    FROM objects GROUP BY arrival
),
purchases AS (
    SELECT * FROM sent JOIN batches ON arrival = broker_ts::DATE WHERE event_type = 'purchase'
)"""

_BEFORE_CUTOFF = f"""{_IN_DAILY_BATCHES},
kept AS (
    SELECT * FROM purchases p
    WHERE date_trunc('minute', event_ts) + INTERVAL 1 MINUTE > (
        SELECT coalesce(max(event_ts) - INTERVAL 2 MINUTE, '-infinity')
        FROM purchases earlier WHERE earlier.batch_no < p.batch_no - 1)
)"""


def stream_sales_per_minute(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the purchase stream by minute and return the latest totals for each window.

    Orders with a null price are counted; sales are null if every price in the window is null.
    """
    job = SalesPerMinute(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_SALES_PER_MINUTE_SQL = f"WITH {sql.MESSAGES} {sql.minute_sales('sent')}"


def stream_late_purchase_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics in daily batches to reproduce the per-minute totals of a live run.

    A purchase is dropped if its window ends at or before the watermark (the latest purchase time
    minus two minutes). Spark derives it from the batches before the previous one, so the first two
    batches drop nothing.
    """
    replay = Replay(retained_topics(spark, data_dir).read())
    return SalesPerMinute(spark, scratch_path(spark)).replay(replay).read()


STREAM_LATE_PURCHASE_CUTOFF_SQL = f"WITH {_BEFORE_CUTOFF} {sql.minute_sales('kept')}"


def stream_product_sales_cutoff(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 120
) -> DataFrame:
    """Replay daily batches into totals per product and minute, evicting state for closed windows.

    All products share one watermark, which advances as in ``stream_late_purchase_cutoff``.
    """
    job = ProductSalesPerMinute(
        spark, scratch_path(spark), lateness=SECOND * lateness_seconds
    )
    return job.replay(Replay(retained_topics(spark, data_dir).read())).read()


STREAM_PRODUCT_SALES_CUTOFF_SQL = (
    f"WITH {_BEFORE_CUTOFF} {sql.product_minute_sales('kept')}"
)


def stream_product_sales_per_minute(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the purchase stream by product and minute, for detecting demand spikes.

    No watermark is applied, so every purchase counts. Null product ids are grouped together.
    """
    job = ProductSalesPerMinute(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_PRODUCT_SALES_PER_MINUTE_SQL = (
    f"WITH {sql.MESSAGES} {sql.product_minute_sales('sent')}"
)


def stream_avg_ticket(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the purchase stream and return each buyer's current lifetime average order value.

    The average is null if all of a buyer's prices are null.
    """
    job = AverageOrderValue(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_AVG_TICKET_SQL = f"WITH {sql.MESSAGES} {sql.avg_tickets('sent')}"


def stream_ticket_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches into the average order value changelog and return all versions.

    A crash is injected after the last batch is written but before it is committed. The restart
    reprocesses that batch, and each buyer must still have one row per batch in which they bought.
    """
    replay = Replay(retained_topics(spark, data_dir).read())
    job = AverageOrderValue(spark, scratch_path(spark))
    job.replay(replay, before=max(replay.pending, default=None))
    replay.deliver_all()
    crash_before_commit(job, replay.topics)
    changelog_df = job.run(replay.topics).table.read()
    return changelog_df.select(
        col("batch_id").alias("batch_no"), "user_id", "avg_ticket"
    )


STREAM_TICKET_CHANGELOG_SQL = f"""WITH {_IN_DAILY_BATCHES}
SELECT batch_no, user_id, sum(sum(price)) OVER so_far / sum(count(price)) OVER so_far AS avg_ticket
FROM purchases GROUP BY batch_no, user_id
WINDOW so_far AS (PARTITION BY user_id ORDER BY batch_no)"""


def stream_category_views(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate the page view stream and return the current cumulative count per category.

    Category names are not normalized.
    """
    job = CategoryViews(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_CATEGORY_VIEWS_SQL = f"WITH {sql.MESSAGES} {sql.view_counts('sent', 'category')}"


def stream_top_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the top five products in the page view stream and return the latest snapshot.

    Ties are broken by product id as a string. Null ids form one group, which sorts last in a tie.
    """
    job = TopProducts(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_TOP_PRODUCTS_SQL = f"WITH {sql.MESSAGES} {sql.top_products('sent')}"


def stream_trending_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the five most viewed products in one-hour windows that slide every 15 minutes.

    Each view counts in four overlapping windows. Ties are broken by product id as a string.
    """
    job = TrendingProducts(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_TRENDING_PRODUCTS_SQL = f"""WITH {sql.MESSAGES},
counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_ts) - back * INTERVAL 15 MINUTE AS window_start,
           product_id, count(*) AS views_count
    FROM (SELECT *, unnest(range(4)) AS back FROM sent)
    WHERE event_type = 'page_view' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY views_count DESC, product_id)::INT AS place,
       product_id, views_count
FROM counts QUALIFY place <= 5"""


def stream_demand_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime = ALERTS_SINCE,
) -> DataFrame:
    """Flag stock-out risk from ``since`` on, when a product's hourly orders exceed its past peak.

    Peaks are computed once from the history. An hour needs at least three orders to raise an alert,
    so a new product's first sale does not trigger one.
    """
    job = DemandAlerts(spark, root or scratch_path(spark), since=since)
    job.learn_records(to_decoded_schema(read_history(spark, data_dir)))
    return job.run(retained_topics(spark, data_dir)).read()


STREAM_DEMAND_ALERTS_SQL = f"""WITH {sql.HISTORY_AS_TEXT}, {sql.MESSAGES},
past AS (
    SELECT product_id, date_trunc('hour', event_ts), count(*) AS orders FROM history_as_text
    WHERE event_type = 'purchase' AND event_ts < '{ALERTS_SINCE:%F}' GROUP BY ALL
),
live AS (
    SELECT product_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS orders_count
    FROM sent WHERE event_type = 'purchase' AND event_ts >= '{ALERTS_SINCE:%F}' GROUP BY ALL
)
SELECT product_id, hour_start, orders_count, coalesce(max(orders), 0) AS record_orders
FROM live LEFT JOIN past USING (product_id) WHERE product_id IS NOT NULL
GROUP BY ALL HAVING orders_count >= 3 AND orders_count > record_orders"""


def stream_active_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count hourly active users in the event stream for views, cart adds and purchases.

    Event counts are exact; distinct users are estimated from a sketch with about 1% error.
    """
    job = ActiveUsers(spark, root or scratch_path(spark))
    return job.run(retained_topics(spark, data_dir)).read()
