"""End-to-end runs of the main streaming application."""

from contextlib import closing, suppress
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from tillflow.messages import ALL_TOPICS
from tillflow.operators.rows import stacked
from tillflow.plans import sql
from tillflow.sources.replay import Replay
from tillflow.sources.tables import retained_topics, shop_events_to_publish
from tillflow.sources.topics import BrokerTopics, StoredTopics, Topics
from tillflow.storage.plain import PlainTable, read_snapshot
from tillflow.storage.scratch import scratch_path
from tillflow.streaming.application import ShopApplication

MIDWAY = datetime(2025, 4, 1, tzinfo=UTC)


def _build_source(
    spark: SparkSession, data_dir: str, broker: str | None, topics: str
) -> Topics | Replay:
    """Return a broker source at the latest offsets, or else a daily replay of retained topics."""
    if broker:
        return BrokerTopics(spark, broker, topics)
    return Replay(replace(retained_topics(spark, data_dir), topics=topics).read())


def _suppress_broker_interrupt(broker: str | None) -> suppress:
    """Suppress ``KeyboardInterrupt`` for broker runs, where it is the normal way to shut down."""
    return suppress(KeyboardInterrupt) if broker else suppress()


def _panels(spark: SparkSession, root: str) -> DataFrame:
    """Read a snapshot of the panels under ``root``, as a separate dashboard process would."""
    return read_snapshot(
        lambda: stacked(ShopApplication(spark, root).panel_figures(), "panel")
    )


def shop_stream_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Process the retained topics with the main application and summarise its output.

    The result contains daily totals for the three archives and the latest version of every metric
    row, all as ``item``, ``n`` and ``amount``. The backlog is one batch, so no purchase is late.
    """
    application = ShopApplication(spark, root or scratch_path(spark))
    return application.run(retained_topics(spark, data_dir)).stored_figures()


SHOP_STREAM_JOB_SQL = f"""WITH {sql.MESSAGES}
{sql.panel_figures("sent", "dataset", "orders_avg_ticket")}
UNION ALL SELECT {sql.ARCHIVE_NAME}, event_ts::DATE::VARCHAR, count(*), sum(price)
FROM sent WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY ALL"""


def shop_stream_restart(
    spark: SparkSession, data_dir: str, stop: datetime = MIDWAY
) -> DataFrame:
    """Simulate a redeployment: run the application up to ``stop``, then restart from the same root.

    The stored outputs must match those of an uninterrupted run. Per-minute sales are excluded from
    the result, because the second run may receive late purchases whose window has closed.
    """
    root = scratch_path(spark)
    batch_label = when(col("broker_ts") < stop, "earlier").otherwise("later")
    replay = Replay(retained_topics(spark, data_dir).read(), batch_label)
    replay.deliver_all(before="later")
    ShopApplication(spark, root).run(replay.topics)
    replay.deliver_all()
    restarted = ShopApplication(spark, root).run(replay.topics)
    return restarted.stored_figures().where(col("dataset") != restarted.sales.name)


SHOP_STREAM_RESTART_SQL = (
    f"FROM ({SHOP_STREAM_JOB_SQL}) WHERE dataset <> 'sales_per_minute'"
)


def events_to_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the shop events through the publisher, application and dashboard under one root.

    A new application instance loads the panels from the stored files alone, as a separate
    dashboard process would.
    """
    root = root or scratch_path(spark)
    topics = StoredTopics(spark, f"{root}/topics")
    topics.publish(shop_events_to_publish(spark, data_dir))
    ShopApplication(spark, root).run(topics)
    return stacked(ShopApplication(spark, root).panel_figures(), "panel")


EVENTS_TO_DASHBOARD_SQL = f"""WITH {sql.HISTORY_AS_TEXT}
{sql.panel_figures("history_as_text", "panel", "avg_ticket")}"""


def live_broker_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: str | None = None,
    topics: str = ALL_TOPICS,
    every_seconds: int = 10,
    start: date = MIDWAY.date(),
) -> DataFrame:
    """Run from the latest offsets, refreshing the panels throughout, and return the last snapshot.

    With a ``broker``, the application runs until stopped. Without one, retained messages are
    replayed: those before ``start`` are preloaded and skipped, and the rest arrive day by day.
    """
    root = root or scratch_path(spark)
    source = _build_source(spark, data_dir, broker, topics)
    panels = None
    if isinstance(source, Replay):
        source.deliver_all(before=start.isoformat())
        source.topics = source.topics.from_latest()
    refreshes = ShopApplication(spark, root).refreshes(
        source, timedelta(seconds=every_seconds)
    )
    with _suppress_broker_interrupt(broker), closing(refreshes):
        for _ in refreshes:
            panels = _panels(spark, root)
    return _panels(spark, root) if panels is None else panels


def broker_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    broker: str | None = None,
    topics: str = ALL_TOPICS,
    every_seconds: int = 10,
) -> DataFrame:
    """Record an end-of-day dashboard snapshot for each day the application runs.

    Reads from ``broker`` until stopped or, without one, replays the retained messages day by day.
    The sales chart is recorded as one row with the total orders across all its minutes.
    """
    root = root or scratch_path(spark)
    snapshot_table = PlainTable(spark, f"{root}/dashboard_record", ["delivery_date"])
    panel_ddl = "panel string, item string, n long, amount double, charted_orders long"
    snapshot_table.declare(StructType.fromDDL(f"delivery_date date, {panel_ddl}"))
    source = _build_source(spark, data_dir, broker, topics)
    refreshes = ShopApplication(spark, root).refreshes(
        source, timedelta(seconds=every_seconds)
    )
    with _suppress_broker_interrupt(broker), closing(refreshes):
        for day in refreshes:
            panels, is_chart = _panels(spark, root), col("panel") == "sales_per_minute"
            chart = panels.where(is_chart).agg(
                lit("sales_per_minute").alias("panel"),
                zeroifnull(F.sum("n")).alias("charted_orders"),
            )
            snapshot = panels.where(~is_chart).unionByName(
                chart, allowMissingColumns=True
            )
            snapshot_table.replace(snapshot.withColumn("delivery_date", lit(day)))
    return snapshot_table.read()
