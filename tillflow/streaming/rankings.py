"""Streaming rankings of the most viewed products."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillflow.analytics.metrics import DEFAULT_TOP_N, view_ranking_order, count_views
from tillflow.events import BEHAVIOUR_LATENESS, VIEW, has_product
from tillflow.functions.time import HOUR, utc_date
from tillflow.operators.event_time import aggregate_by_window
from tillflow.operators.rows import empty_dataframe, top_n_rows
from tillflow.storage.plain import PlainTable, read_snapshot
from tillflow.streaming.job import BatchJob, EventSource

_SIZE_FILE = "_size.txt"


@dataclass(kw_only=True)
class RankingJob(BatchJob):
    """Maintains the top ``size`` products per group by running view count.

    Counts only increase, so each batch needs to rank only the previous top N and the updated
    products rather than the full streaming state. Readers see only complete rankings.
    """

    group: ClassVar[tuple[str, ...]] = ()
    partition_by: ClassVar[tuple[str, ...]] = ()

    size: int = DEFAULT_TOP_N

    @cached_property
    def table(self) -> PlainTable:
        return PlainTable(self.spark, self.path, self.partition_by)

    def prepare(self, results_df: DataFrame) -> None:
        stored_size = self.table.folder.read_text(_SIZE_FILE)
        if stored_size is None:
            self.table.folder.write_text(_SIZE_FILE, str(self.size))
        elif int(stored_size) != self.size:
            raise ValueError(
                f"{self.path} ranks {stored_size} products; use a new root to resize"
            )
        self.table.declare(
            self._leaders(empty_dataframe(self.spark, results_df.schema)).schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(self._leaders(batch_df), self._reranked, batch_id)

    def read(self) -> DataFrame:
        output_group_cols = [
            name for name in self.group if name not in self.partition_by
        ]
        return self.table.read().select(
            *output_group_cols, "place", "product_id", "views_count"
        )

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_n_rows(counts_df, view_ranking_order(), self.size, per=self.group)

    def _reranked(self, candidates_df: DataFrame) -> DataFrame:
        latest_count = F.max("views_count").alias("views_count")
        return self._leaders(
            candidates_df.groupBy(*self.group, "product_id").agg(latest_count)
        )


class TopProducts(RankingJob):
    """A snapshot of the most viewed products of all time, overwritten on every batch."""

    name = "top_products"

    def results(self, source: EventSource) -> DataFrame:
        return count_views(source.events(VIEW), "product_id")

    def read(self) -> DataFrame:
        return read_snapshot(super().read)


@dataclass(kw_only=True)
class TrendingProducts(RankingJob):
    """The most viewed products per sliding window, reranked when the window's counts change."""

    name = "trending_products"
    group = ("event_date", "window_start", "window_end")
    partition_by = ("event_date",)

    width: timedelta = HOUR
    slide: timedelta = timedelta(minutes=15)
    lateness: timedelta = BEHAVIOUR_LATENESS

    def results(self, source: EventSource) -> DataFrame:
        views = source.events(VIEW).where(has_product())
        agg_exprs = [count("*").alias("views_count")]
        counts_df = aggregate_by_window(
            views, ["product_id"], agg_exprs, self.width, self.lateness, self.slide
        )
        return counts_df.withColumn("event_date", utc_date("window_start"))
