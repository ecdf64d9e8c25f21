"""The main streaming application, which builds all dashboard datasets from the topics.

It runs in two stages. The first reads and decodes each message once into a short-lived landing
table. The archives and the metric jobs then stream from there, each reading only the event types
and columns that it needs, instead of fetching and parsing all topics again.
"""

import time
from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.dashboard import metric_columns
from tillflow.analytics.metrics import DEFAULT_TOP_N
from tillflow.events import SALES_LATENESS
from tillflow.functions.time import format_minute
from tillflow.operators.rows import stacked
from tillflow.sources.replay import Replay
from tillflow.sources.topics import Topics
from tillflow.streaming.console import ConsoleFeed
from tillflow.streaming.intake import Archiving, LandingJob
from tillflow.streaming.job import (
    AS_FAST_AS_POSSIBLE,
    StreamJob,
    catch_up,
    running,
    await_queries,
)
from tillflow.streaming.metrics import CategoryViews, AverageOrderValue, SalesPerMinute
from tillflow.streaming.rankings import TopProducts

SALES_FEED = ConsoleFeed("sales per minute")


class ShopApplication:
    """Three archives, three changelogs, a top-products snapshot and a console feed under one root.

    ``extra_jobs`` run in the second stage and receive view, cart add and purchase events.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        top_size: int = DEFAULT_TOP_N,
        lateness: timedelta = SALES_LATENESS,
        console: ConsoleFeed | None = SALES_FEED,
        extra_jobs: Sequence[StreamJob] = (),
    ):
        self.landing = LandingJob(spark, root)
        self.archiving = Archiving(spark, root)
        self.sales = SalesPerMinute(spark, root, lateness=lateness, on_stored=console)
        self.tickets = AverageOrderValue(spark, root)
        self.categories = CategoryViews(spark, root)
        self.top_products = TopProducts(spark, root, size=top_size)
        self.changelogs = [self.sales, self.tickets, self.categories]
        self.outputs = [
            self.archiving,
            *self.changelogs,
            self.top_products,
            *extra_jobs,
        ]

    def run(self, topics: Topics) -> Self:
        """Process all available data, then stop."""
        self._work_off_landed()
        self.landing.run(topics)
        await_queries(job.start(self.landing) for job in self.outputs)
        return self

    def start(self, topics: Topics, interval: timedelta) -> Iterator[StreamingQuery]:
        """Start and yield each long-running query, upstream first, for ``running`` to manage."""
        self._work_off_landed()
        yield self.landing.start(topics, interval)
        for job in self.outputs:
            yield job.start(self.landing, interval, idle_batches=True)

    def run_forever(self, topics: Topics, interval: timedelta) -> None:
        """Run until interrupted. If a query fails, stop the others and raise its error."""
        await_queries(self.start(topics, interval))

    def refreshes(self, source: Topics | Replay, interval: timedelta) -> Iterator[date]:
        """Run the queries while the caller iterates, yielding a date for each dashboard refresh.

        For topics, yield the current UTC date every ``interval`` until a query stops. For a replay,
        yield each delivery's date once that delivery has been written.
        """
        if isinstance(source, Replay):
            with running(self.start(source.topics, AS_FAST_AS_POSSIBLE)) as queries:
                for label in source.deliveries():
                    for query in queries:
                        catch_up(query)
                    yield date.fromisoformat(label)
            return
        with running(self.start(source, interval)) as queries:
            while not (
                terminated := [query for query in queries if not query.isActive]
            ):
                time.sleep(interval.total_seconds())
                yield datetime.now(UTC).date()
            for query in terminated:
                query.awaitTermination()

    def panel_jobs(self) -> dict[str, StreamJob]:
        """Return the jobs that back the four dashboard panels, keyed by panel name."""
        return {
            "sales_per_minute": self.sales,
            "avg_ticket": self.tickets,
            "views_by_category": self.categories,
            "top_products": self.top_products,
        }

    def panel_figures(self) -> dict[str, DataFrame]:
        """Return each panel's metrics in the common schema ``item``, ``n``, ``amount``."""
        columns = {
            "sales_per_minute": metric_columns(
                format_minute("window_start"), col("total_orders"), col("total_sales")
            ),
            "avg_ticket": metric_columns(col("user_id"), amount=col("avg_ticket")),
            "views_by_category": metric_columns(col("category"), col("views_count")),
            "top_products": metric_columns(col("product_id"), col("views_count")),
        }
        return {
            name: job.read().select(*columns[name])
            for name, job in self.panel_jobs().items()
        }

    def stored_figures(self) -> DataFrame:
        """Union all seven stored outputs, labelled by ``dataset``; archives as daily totals."""
        metrics = self.panel_figures()
        metrics[self.tickets.name] = metrics.pop("avg_ticket")
        by_day = self.archiving.read().groupBy(
            col("archive").alias("dataset"), "event_date"
        )
        archives = by_day.agg(
            *metric_columns(col("event_date"), count("*"), F.sum("price"))
        )
        return archives.drop("event_date").unionByName(stacked(metrics, "dataset"))

    def _work_off_landed(self) -> None:
        """Drain the landing backlog, as new batches could expire unread files after downtime."""
        if self.landing.holds_batches():
            await_queries(job.start(self.landing) for job in self.outputs)
