"""Backfills, merges, repairs and compactions of the stored outputs."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from tillflow.analytics.dashboard import metric_columns
from tillflow.analytics.sales import aggregate_daily_product_sales
from tillflow.events import PURCHASE, SHOP_TYPES, to_decoded_schema
from tillflow.functions.time import format_minute
from tillflow.maintenance.archives import TARGET_FILE_BYTES, compact, merge_new_events
from tillflow.maintenance.backfill import rebuild_conversions, rebuild_sales
from tillflow.maintenance.late_sales import LateSalesRepair
from tillflow.operators.rows import stacked
from tillflow.plans import sql
from tillflow.sources.replay import Replay
from tillflow.sources.tables import (
    read_history,
    read_table,
    read_retained_events,
    retained_topics,
)
from tillflow.storage.archives import ARCHIVE_BY_EVENT_TYPE, PARTITION_COLUMNS, Archives
from tillflow.storage.current_values import CurrentValues
from tillflow.storage.scratch import materialize, scratch_path
from tillflow.streaming.intake import Archiving

REPORT_FROM = date(2025, 3, 10)
REPORT_TO = date(2025, 3, 16)


def backfill_sales_per_minute(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill per-minute sales from the history into a date-partitioned table and return it.

    Unlike the stream, this applies no watermark. Partitions outside the history are preserved.
    """
    path = f"{root or scratch_path(spark)}/rebuilt_sales_per_minute"
    return rebuild_sales(read_history(spark, data_dir), path).read()


BACKFILL_SALES_PER_MINUTE_SQL = f"""WITH {sql.HISTORY}
SELECT window_start::DATE AS event_date, * FROM ({sql.minute_sales("history")})"""


def backfill_cart_conversions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill cart conversions from the history, partitioned by purchase date, and return them.

    The join uses the same 20-minute window as the streaming job, and pairs may span midnight.
    """
    path = f"{root or scratch_path(spark)}/rebuilt_cart_conversions"
    return rebuild_conversions(read_history(spark, data_dir), path).read()


BACKFILL_CART_CONVERSIONS_SQL = f"""WITH {sql.HISTORY}
SELECT purchase_ts::DATE AS event_date, * FROM ({sql.cart_pairs("history")})"""


def merge_topics_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the retained topics into the archived history and report row counts per partition.

    Events that are already archived are skipped; the rest are deduplicated before being
    appended.
    """
    archives = Archives(spark, scratch_path(spark))
    archives.append(to_decoded_schema(read_history(spark, data_dir)))
    before_df = (
        archives.read().groupBy(*PARTITION_COLUMNS).agg(count("*").alias("rows_before"))
    )
    merge_new_events(archives, read_retained_events(spark, data_dir, *SHOP_TYPES))
    agg_exprs = count("*").alias("rows_after"), F.sum("price").alias("price_sum")
    after_df = archives.read().groupBy(*PARTITION_COLUMNS).agg(*agg_exprs)
    return after_df.join(before_df, list(PARTITION_COLUMNS), "left").select(
        *PARTITION_COLUMNS,
        zeroifnull("rows_before").alias("rows_before"),
        (col("rows_after") - zeroifnull("rows_before")).alias("rows_added"),
        "rows_after",
        "price_sum",
    )


MERGE_TOPICS_INTO_ARCHIVE_SQL = f"""WITH {sql.HISTORY_AS_TEXT}, {sql.MESSAGES},
added AS (SELECT {sql.EVENT_COLUMNS} FROM sent EXCEPT FROM history_as_text)
SELECT {sql.ARCHIVE_NAME} AS archive, event_ts::DATE AS event_date,
       count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after, sum(price) AS price_sum
FROM (SELECT *, false AS is_new FROM history_as_text UNION ALL SELECT *, true FROM added)
WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY ALL"""


def repair_late_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Correct per-minute totals that missed late-arriving purchases and return the result.

    A purchase is late if it reached the broker two minutes or more after its window ended.
    ``outcome`` indicates whether each row was unchanged, updated or inserted.
    """
    repair_job = LateSalesRepair(spark, root or scratch_path(spark))
    repair_job.record(read_retained_events(spark, data_dir, PURCHASE))
    repair_job.repair()
    return repair_job.read()


REPAIR_LATE_SALES_SQL = f"""WITH {sql.MESSAGES}
SELECT date_trunc('minute', event_ts) AS window_start, sum(price) AS total_sales,
       count(*) AS total_orders,
       count(*) FILTER (broker_ts >= date_trunc('minute', event_ts) + INTERVAL 3 MINUTE)
           AS late_orders,
       CASE late_orders WHEN 0 THEN 'unchanged' WHEN total_orders THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM sent WHERE event_type = 'purchase' GROUP BY window_start"""


def compact_changelogs(
    spark: SparkSession, data_dir: str, root: str | None = None, instalments: int = 2
) -> DataFrame:
    """Compact each changelog to the latest row per key, so readers need not scan every version.

    The three logs are upserted concurrently, each in ``instalments`` chunks ordered by batch id.
    ``versions`` counts the distinct batches that contain the key.
    """
    root = root or scratch_path(spark)
    columns_by_log = {
        "minute_sales_log": metric_columns(
            format_minute("minute_window.start_ts"),
            col("total_orders"),
            col("total_sales"),
        ),
        "avg_ticket_log": metric_columns(col("user_id"), amount=col("avg_ticket")),
        "category_views_log": metric_columns(col("category"), col("views_count")),
    }

    @inheritable_thread_target(spark)
    def compact_log(name: str) -> DataFrame:
        changelog_df = read_table(spark, data_dir, name).select(
            "batch_id", *columns_by_log[name]
        )
        target_table = CurrentValues(
            spark, f"{root}/current/{name}", ["item"], ["n", "amount"]
        )
        target_table.catch_up(changelog_df, instalments)
        return target_table.read()

    with ThreadPoolExecutor(len(columns_by_log)) as pool:
        return stacked(
            dict(zip(columns_by_log, pool.map(compact_log, columns_by_log))), "log_name"
        )


COMPACT_CHANGELOGS_SQL = """WITH logs(log_name, item, batch_id, n, amount) AS (
    SELECT 'minute_sales_log',
           strftime(make_timestamp(epoch_us(minute_window.start_ts)), '%Y-%m-%d %H:%M'),
           batch_id, total_orders, total_sales FROM minute_sales_log
    UNION ALL SELECT 'avg_ticket_log', user_id, batch_id, NULL, avg_ticket FROM avg_ticket_log
    UNION ALL SELECT 'category_views_log', category, batch_id, views_count, NULL
    FROM category_views_log
)
SELECT *, count(DISTINCT batch_id) OVER (PARTITION BY log_name, item) AS versions FROM logs
QUALIFY row_number() OVER (PARTITION BY log_name, item
    ORDER BY batch_id DESC, n DESC NULLS LAST, amount DESC NULLS LAST) = 1"""


def compact_daily_archive(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Stream daily batches into the archives, then compact each partition for faster reads.

    Returns each partition's totals after compaction, with its file counts before and after.
    """
    replay = Replay(retained_topics(spark, data_dir).read())
    archives = Archiving(spark, root or scratch_path(spark)).replay(replay).table
    file_count = count_distinct("_metadata.file_path")
    before_df = materialize(
        archives.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(file_count.alias("files_before"))
    )
    compact(archives, file_bytes)
    after_df = (
        archives.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("price").alias("price_sum"),
            file_count.alias("files_after"),
        )
    )
    measures = ("event_count", "user_count", "price_sum", "files_before", "files_after")
    return after_df.join(before_df, list(PARTITION_COLUMNS)).select(
        *PARTITION_COLUMNS, *measures
    )


def archive_date_range_sales(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_FROM,
    last: date = REPORT_TO,
) -> DataFrame:
    """Return daily orders, buyers and revenue per product from ``first`` to ``last``, inclusive.

    All purchases are archived first. The report then reads only the partitions in that range.
    """
    archives = Archives(spark, scratch_path(spark))
    archives.append(to_decoded_schema(read_history(spark, data_dir, PURCHASE)))
    orders_df = archives.read(
        archives.dated(first, last, ARCHIVE_BY_EVENT_TYPE[PURCHASE])
    )
    report_df = aggregate_daily_product_sales(orders_df)
    return report_df.withColumn("product_id", col("product_id").cast("bigint"))


ARCHIVE_DATE_RANGE_SALES_SQL = f"""WITH {sql.HISTORY}
SELECT event_ts::DATE AS event_date, product_id, count(*) AS orders_count,
       count(DISTINCT user_id) AS buyers, sum(price) AS product_revenue
FROM history WHERE event_type = 'purchase' AND event_date BETWEEN '{REPORT_FROM}' AND '{REPORT_TO}'
GROUP BY ALL"""
