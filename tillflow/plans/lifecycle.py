"""Data lifecycle: external reads, quarantine replay, user erasure, retention and file cleanup."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, some, zeroifnull

from tillflow.analytics.dashboard import metric_columns
from tillflow.events import to_decoded_schema, is_valid
from tillflow.functions.time import utc_date
from tillflow.maintenance.archives import RetentionPolicy, compact
from tillflow.maintenance.backfill import rebuild_conversions, rebuild_sales
from tillflow.maintenance.erasure import erase_users
from tillflow.maintenance.quarantine import release
from tillflow.maintenance.superseded import (
    delete_current_run_files,
    list_superseded_files,
)
from tillflow.messages import POSITION_COLUMNS
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import stacked
from tillflow.plans import sql
from tillflow.plans.maintenance import (
    BACKFILL_CART_CONVERSIONS_SQL,
    BACKFILL_SALES_PER_MINUTE_SQL,
)
from tillflow.plans.stream_records import (
    HANDOVER,
    QUARANTINE_BAD_MESSAGES_SQL,
    STREAM_CUSTOMER_UPSERT_SQL,
    STREAM_DAILY_ARCHIVES_SQL,
)
from tillflow.sources.replay import Replay
from tillflow.sources.tables import (
    read_history,
    read_table,
    retained_topics,
    shop_events,
)
from tillflow.storage.archives import ARCHIVE_BY_EVENT_TYPE, Archives
from tillflow.storage.changelog import ClosedChangelog
from tillflow.storage.declared import DeclaredTable
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import materialize_as_parquet, materialize, scratch_path
from tillflow.streaming.activity import CustomerTable
from tillflow.streaming.carts import OpenCarts
from tillflow.streaming.intake import Archiving, LandingJob, Quarantine
from tillflow.streaming.job import run_replay, await_queries
from tillflow.streaming.metrics import AverageOrderValue
from tillflow.streaming.rankings import TopProducts

ACTIVE_SINCE = datetime(2025, 3, 17, tzinfo=UTC)
RETENTION_DAYS = 3

_SUPERSEDED_LIST = pa.schema(
    {
        "dataset": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "may_be_deleted": pa.bool_(),
    }
)


def plain_parquet_outputs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the jobs that overwrite stored rows, then aggregate each output read as plain Parquet.

    The archives, the top-five snapshot and the customer table are streamed day by day, the
    archives are compacted, and both backfills run twice. Superseded rows must not be visible. The
    three streams share a landing table, so each message is decoded once.
    """
    root = root or scratch_path(spark)
    archive_job = Archiving(spark, root)
    ranking_job = TopProducts(spark, root)
    customer_job = CustomerTable(spark, root, since=HANDOVER)
    customer_job.seed(to_decoded_schema(read_history(spark, data_dir)))
    replay = Replay(retained_topics(spark, data_dir).read())
    list(
        run_replay(
            [archive_job, ranking_job, customer_job],
            replay,
            through=LandingJob(spark, root, types=()),
        )
    )
    compact(archive_job.table)
    customer_job.fold()
    sales_path = f"{root}/rebuilt_sales_per_minute"
    conversions_path = f"{root}/rebuilt_cart_conversions"
    for _ in range(2):
        rebuild_sales(read_history(spark, data_dir), sales_path)
        rebuild_conversions(read_history(spark, data_dir), conversions_path)

    def compute_totals(
        path: str, key_col: Column, amount_col: str | None, *extra_keys: Column
    ) -> DataFrame:
        grouped = (
            DeclaredTable(spark, path).read().groupBy(*extra_keys, key_col.alias("key"))
        )
        return grouped.agg(
            *metric_columns(key_col, count("*"), amount_col and F.sum(amount_col))
        ).drop("key")

    date_col = col("event_date")
    totals_by_dataset = {
        "sales_per_minute": compute_totals(sales_path, date_col, "total_sales"),
        "cart_conversions": compute_totals(conversions_path, date_col, None),
        "customers": compute_totals(
            customer_job.path, utc_date("first_seen"), "total_orders"
        ),
        "top_products": compute_totals(
            ranking_job.path, col("product_id"), "views_count"
        ),
    }
    archive_totals_df = compute_totals(
        archive_job.path, date_col, "price", col("archive").alias("dataset")
    )
    return archive_totals_df.unionByName(stacked(totals_by_dataset, "dataset"))


PLAIN_PARQUET_OUTPUTS_SQL = f"""
SELECT archive AS dataset, event_date::VARCHAR AS item, count(*) AS n, sum(price) AS amount
FROM ({STREAM_DAILY_ARCHIVES_SQL}) GROUP BY ALL
UNION ALL SELECT 'sales_per_minute', event_date::VARCHAR, count(*), sum(total_sales)
FROM ({BACKFILL_SALES_PER_MINUTE_SQL}) GROUP BY ALL
UNION ALL SELECT 'cart_conversions', event_date::VARCHAR, count(*), NULL
FROM ({BACKFILL_CART_CONVERSIONS_SQL}) GROUP BY ALL
UNION ALL SELECT 'customers', first_seen::DATE::VARCHAR, count(*), sum(total_orders)
FROM ({STREAM_CUSTOMER_UPSERT_SQL}) GROUP BY ALL
UNION ALL SELECT 'top_products', product_id, 1, views_count
FROM (WITH {sql.MESSAGES} {sql.top_products("sent")})"""


def replay_quarantined_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Repair quarantined messages where possible, archive them once, and report each outcome.

    The repairs handle three producer errors: events wrapped in an array, ``userId`` instead of
    ``user_id``, and epoch-millisecond timestamps. ``reason`` is the original quarantine reason.
    """
    root = root or scratch_path(spark)
    archive_job = Archiving(spark, root)
    quarantine_job = Quarantine(spark, root)
    await_queries(
        job.start(retained_topics(spark, data_dir))
        for job in (archive_job, quarantine_job)
    )
    released_table = PlainTable(spark, f"{quarantine_job.path}_released")
    release(quarantine_job.read(), archive_job.table, released_table)
    outcomes_df = quarantine_job.read().join(
        released_table.read(), list(POSITION_COLUMNS), "left"
    )
    output_cols = ("archive", "user_id", "product_id", "price", "event_ts")
    is_recovered = col("archive").isNotNull().alias("recovered")
    return outcomes_df.select(*POSITION_COLUMNS, "reason", is_recovered, *output_cols)


REPLAY_QUARANTINED_MESSAGES_SQL = rf"""WITH held AS ({QUARANTINE_BAD_MESSAGES_SQL}),
unwrapped AS (
    SELECT * REPLACE (encode(regexp_replace(try(decode(payload)), '^\s*\[(.*)\]\s*$', '\1', 's'))
                      AS payload)
    FROM topic_messages),
{sql.MESSAGES.replace("topic_messages", "unwrapped")},
repaired AS (
    SELECT topic, partition_no, offset_no, {sql.ARCHIVE_NAME} AS archive,
           coalesce(user_id, body->>'userId') AS user_id, product_id, price,
           CASE WHEN json_type(body, 'timestamp') = 'UBIGINT' AND len(timestamp_text) <= 13
                THEN make_timestamp(timestamp_text::BIGINT * 1000) ELSE event_ts END AS event_ts
    FROM decoded JOIN objects USING (topic, partition_no, offset_no))
SELECT topic, partition_no, offset_no, reason, archive IS NOT NULL AS recovered,
       archive, user_id, product_id, price, event_ts
FROM held LEFT JOIN (
    FROM repaired WHERE archive IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
) USING (topic, partition_no, offset_no)"""


def erase_user_data(
    spark: SparkSession, data_dir: str, active_since: datetime = ACTIVE_SINCE
) -> DataFrame:
    """Archive the history, then erase users with no valid events at or after ``active_since``.

    Their rows are deleted from the three archives and the average order value changelog, including
    old versions. Returns row counts before and after erasure for each dataset and date.
    """
    root = scratch_path(spark)
    archives = Archiving(spark, root).table
    changelog = ClosedChangelog(spark, AverageOrderValue(spark, root).path)
    changelog_df = read_table(spark, data_dir, "avg_ticket_log")
    archives.append(to_decoded_schema(read_history(spark, data_dir)))
    changelog.append(changelog_df)

    is_active = (is_valid() & (col("event_ts") >= active_since)).alias("active")
    activity_df = to_decoded_schema(shop_events(spark, data_dir)).select(
        "user_id", is_active
    )
    activity_df = activity_df.union(changelog_df.select("user_id", lit(False)))
    inactive_users_df = materialize_as_parquet(
        activity_df.groupBy("user_id").agg(some("active").alias("a")).where("NOT a")
    )

    keys = ["dataset", "event_date"]
    before_df = (
        _user_rows(archives, changelog)
        .groupBy(*keys)
        .agg(count("*").alias("rows_before"))
    )
    before_df = materialize(before_df)
    for table in (archives, changelog):
        erase_users(table, inactive_users_df)
    after_df = _user_rows(archives, changelog).groupBy(*keys)
    after_df = after_df.agg(
        count("*").alias("rows"),
        count_distinct("user_id").alias("users"),
        F.sum("amount").alias("amount_after"),
    )
    return lookup_join(before_df, after_df, keys, "left").select(
        *before_df.columns,
        (col("rows_before") - zeroifnull("rows")).alias("rows_erased"),
        zeroifnull("rows").alias("rows_after"),
        zeroifnull("users").alias("users_after"),
        "amount_after",
    )


def _user_rows(archives: Archives, changelog: ClosedChangelog) -> DataFrame:
    events_df = archives.read().select("archive", "event_date", "user_id", "price")
    changelog_df = changelog.read().select(
        lit(AverageOrderValue.name), lit(None), "user_id", "avg_ticket"
    )
    return events_df.union(changelog_df).toDF(
        "dataset", "event_date", "user_id", "amount"
    )


ERASE_USER_DATA_SQL = f"""WITH {sql.HISTORY_AS_TEXT},
stored(dataset, event_date, user_id, amount) AS (
    SELECT {sql.ARCHIVE_NAME}, event_ts::DATE, user_id, price FROM history_as_text
    WHERE {sql.IS_SHOP_EVENT_TYPE}
    UNION ALL SELECT 'orders_avg_ticket', NULL, user_id, avg_ticket FROM avg_ticket_log),
judged AS (
    SELECT *, user_id IN (SELECT user_id FROM history_as_text
                          WHERE event_ts >= '{ACTIVE_SINCE:%F}') AS stays
    FROM stored)
SELECT dataset, event_date, count(*) AS rows_before, count(*) FILTER (NOT stays) AS rows_erased,
       count(*) FILTER (stays) AS rows_after, count(DISTINCT user_id) FILTER (stays) AS users_after,
       sum(amount) FILTER (stays) AS amount_after
FROM judged GROUP BY ALL"""


def expire_archive_dates(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Archive the topics day by day, rolling up expired dates into daily totals per product.

    After each replayed day, dates at least ``retention_days`` older are removed from the archives.
    Returns totals for the raw and summary tiers, which match those of archives without expiry.
    """
    archive_job = Archiving(spark, scratch_path(spark))
    retention = RetentionPolicy(archive_job.table)
    for day in run_replay(
        [archive_job], Replay(retained_topics(spark, data_dir).read())
    ):
        retention.expire(date.fromisoformat(day) - timedelta(days=retention_days))
    return retention.daily_totals()


EXPIRE_ARCHIVE_DATES_SQL = f"""
SELECT archive, event_date, product_id,
       CASE WHEN event_date + {RETENTION_DAYS} <= last_day THEN 'summary' ELSE 'raw' END AS tier,
       count(*) AS event_count, sum(price) AS price_sum
FROM (SELECT *, (SELECT make_timestamp(epoch_us(max(broker_ts)))::DATE
                 FROM topic_messages) AS last_day
      FROM ({STREAM_DAILY_ARCHIVES_SQL}))
GROUP BY ALL"""


def retire_superseded_files(
    spark: SparkSession, data_dir: str, root: str | None = None, only_list: bool = False
) -> DataFrame:
    """Run compactions and upserts that retain superseded files, then list and delete those files.

    The listing is written to ``ROOT/superseded_files``. Returns each dataset's data file counts
    before and after cleanup, plus totals over its current rows, which cleanup must not change.
    """
    root = root or scratch_path(spark)
    archive_job = Archiving(spark, root)
    carts_job = OpenCarts(spark, root, keep_superseded=True)
    list(
        run_replay(
            [archive_job, carts_job], Replay(retained_topics(spark, data_dir).read())
        )
    )
    compact(Archives(spark, archive_job.path, keep_superseded=True))
    carts_job.fold()
    return _clean_up(spark, root, only_list)


def _clean_up(spark: SparkSession, root: str, only_list: bool) -> DataFrame:
    archives = Archiving(spark, root).table
    carts = OpenCarts(spark, root).carts
    datasets = {
        name: (archives, f"archive={name}", "price")
        for name in ARCHIVE_BY_EVENT_TYPE.values()
    }
    datasets[OpenCarts.name] = carts, "", "last_price"
    superseded_by_dataset = {
        name: [
            entry
            for entry in list_superseded_files(table)
            if entry.former_path.startswith(partition_dir)
        ]
        for name, (table, partition_dir, _) in datasets.items()
    }
    listing_rows = [
        dict(
            zip(
                _SUPERSEDED_LIST.names,
                (name, entry.file.path, entry.size, entry.may_be_deleted),
            )
        )
        for name, entries in superseded_by_dataset.items()
        for entry in entries
    ]
    listing_df = spark.createDataFrame(
        pa.Table.from_pylist(listing_rows, _SUPERSEDED_LIST)
    )
    PlainTable(spark, f"{root}/superseded_files").replace(listing_df)

    def clean_up_dataset(
        name: str, table: PlainTable, partition_dir: str, price_col: str
    ) -> DataFrame:
        files_before = len(table.files([partition_dir])) + len(
            superseded_by_dataset[name]
        )
        deleted_files = (
            [] if only_list else delete_current_run_files(superseded_by_dataset[name])
        )
        file_stats = {
            "files_before": files_before,
            "files_retired": len(deleted_files),
            "files_after": files_before - len(deleted_files),
            "bytes_retired": sum(entry.size for entry in deleted_files),
        }
        return table.read([partition_dir]).agg(
            *(
                lit(value).cast("bigint").alias(column)
                for column, value in file_stats.items()
            ),
            count("*").alias("current_rows"),
            count_distinct("user_id").alias("user_count"),
            F.sum(price_col).alias("price_sum"),
        )

    return stacked(
        {name: clean_up_dataset(name, *dataset) for name, dataset in datasets.items()},
        "dataset",
    )
