"""Tests for physical plan properties that only matter on large or skewed data."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tests.builders import (
    naive_ts,
    make_event,
    make_df,
    message,
    purchase,
    view,
    write_tables,
)
from tests.compare import assert_rows_equal
from tillflow.events import to_decoded_schema
from tillflow.maintenance.archives import compact
from tillflow.operators.joins import lookup_join
from tillflow.operators.timeline import flag_followed
from tillflow.plans import application, audits, events, lifecycle, metrics, products
from tillflow.session import settings
from tillflow.sources.topics import StoredTopics
from tillflow.storage.archives import Archives
from tillflow.storage.plain import PlainTable

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def record_max_file_writers(monkeypatch, writer_cls: type, method: str) -> list[int]:
    """Record, for each call to `method`, the open-file limit at which a task falls back to sorting."""
    writer_limits = []
    original_write = getattr(writer_cls, method)

    def spy(*args):
        writer_limits.append(int(args[0]._spark.conf.get(MAX_FILE_WRITERS_KEY)))
        return original_write(*args)

    monkeypatch.setattr(writer_cls, method, spy)
    return writer_limits


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    plan = get_query_plan(metrics.user_avg_ticket(spark, sample_dir), capsys)
    assert "EqualTo(event_type,purchase)" in plan
    assert (
        "struct<user_id:bigint,event_type:string,price:double,event_ts:timestamp>"
        in plan
    )


def test_filters_do_not_reparse_payload(spark, sample_dir, capsys):
    plan = get_query_plan(events.purchase_events(spark, sample_dir), capsys)
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        products.top_products_per_category_day(spark, sample_dir), capsys
    )
    assert re.search(r"row_number\(\), 5, Partial", plan)


def test_lookup_join_between_aggregations_splits_skewed_partition(spark, capsys):
    key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(0, 100_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        result = joined.groupBy("key").agg(F.max("value"), F.max("count"))
        result.collect()
    assert "skew=true" in get_query_plan(result, capsys)


def test_flag_followed_avoids_join_explosion_on_hot_key(spark):
    # These events share one key and one second, so a pairwise join would take 10 ** 12 comparisons.
    hot_key_df = spark.range(1_000_000).selectExpr(
        "1 AS key", "timestamp_micros(id) AS event_ts"
    )
    flagged = flag_followed(
        hot_key_df, hot_key_df, ["key"], timedelta(minutes=20), "followed"
    )
    assert flagged.where("followed").count() == 1_000_000


def test_resend_detection_does_not_broadcast(spark, tmp_path, capsys):
    order = purchase("10:00", price=2.0)
    messages = [message(order, broker_ts=naive_ts(time)) for time in ("10:00", "10:05")]
    result = audits.resend_delay_profile(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert result.collect() == [(10, 1, 1, 2.0)]
    assert "Broadcast" not in get_query_plan(result, capsys)


def test_publish_does_not_sort_or_buffer_entire_partition(spark, tmp_path, monkeypatch):
    writer_limits = record_max_file_writers(monkeypatch, DataFrameWriter, "parquet")
    topics = StoredTopics(spark, str(tmp_path))
    topics.publish(
        make_df(spark, [purchase("10:00")]).crossJoin(spark.range(50_000)).coalesce(1)
    )
    (metadata,) = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert (metadata.num_rows, metadata.num_row_groups) == (50_000, 3)
    assert min(writer_limits) > len(topics.names)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_dashboard_pipeline_does_not_sort_messages(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, shop_events=[purchase("10:00", price=2.0)])
    writer_limits = record_max_file_writers(monkeypatch, DataFrameWriter, "parquet")
    panels = application.events_to_dashboard(spark, data_dir)
    assert panels.select("amount").collect() == [(2.0,), (2.0,)]
    assert writer_limits[0] > len(StoredTopics(spark, data_dir).names)


def test_plain_parquet_streams_decode_each_message_once(spark, tmp_path, monkeypatch):
    decode_calls = []
    original_decode = StoredTopics.events
    root = str(tmp_path / "outputs")

    def spy(*args):
        decode_calls.append(args)
        return original_decode(*args)

    monkeypatch.setattr(StoredTopics, "events", spy)
    input_events = [
        view(naive_ts("10:00", "2025-03-30")),
        make_event("wish", naive_ts("10:00", "2025-03-31"), user_id=2),
    ]
    data_dir = write_tables(tmp_path, topic_messages=[*map(message, input_events)])
    assert_rows_equal(
        lifecycle.plain_parquet_outputs(spark, data_dir, root),
        [
            ("views", "2025-03-30", 1, None),
            ("top_products", "10", 1, 1.0),
            ("customers", "2025-03-30", 1, 0.0),
            ("customers", "2025-03-31", 1, 0.0),
        ],
    )
    assert len(decode_calls) == 1
    for name in ("archives", "top_products", "customers"):
        assert PlainTable(spark, f"{root}/{name}").last_batch() == 1


def test_compaction_runs_only_shuffle_and_write_jobs(spark, root):
    archives = Archives(spark, root)
    sc = spark.sparkContext
    for _ in range(2):
        archives.append(
            to_decoded_schema(make_df(spark, [view("10:00", product_id=None)] * 2))
        )
    sc.setLocalProperty("spark.jobGroup.id", root)
    try:
        compact(archives)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(archives.files()) == 1
    assert_rows_equal(
        archives.read().select("user_id", "product_id"), [("1", None)] * 4
    )
    assert len(sc.statusTracker().getJobIdsForGroup(root)) == 2


def test_compaction_merges_empty_files(spark, root):
    table = PlainTable(spark, root)
    for _ in range(2):
        table.append(spark.range(0))
    compact(table)
    assert (len(table.files()), table.read().count()) == (1, 0)
