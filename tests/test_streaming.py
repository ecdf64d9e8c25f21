"""Tests for streaming job output and state across micro-batches."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tests.builders import (
    ONE_MICROSECOND,
    naive_ts,
    cart,
    make_df,
    with_read_counter,
    purchase,
    as_utc,
    view,
)
from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tillflow import session
from tillflow.analytics.metrics import count_views
from tillflow.events import CART_KEYS, to_decoded_schema
from tillflow.plans import application, sql, stream_carts
from tillflow.streaming.activity import CustomerTable, SilentStores, UserSessions
from tillflow.streaming.application import ShopApplication
from tillflow.streaming.carts import AbandonedCarts, CartConversions, OpenCarts
from tillflow.streaming.console import ConsoleFeed, TopicTail
from tillflow.streaming.intake import Deduplication, LandingJob
from tillflow.streaming.job import AS_FAST_AS_POSSIBLE, AppendJob, await_queries
from tillflow.streaming.metrics import (
    DemandAlerts,
    AverageOrderValue,
    ProductSalesPerMinute,
    SalesPerMinute,
)
from tillflow.streaming.rankings import TopProducts


def get_last_progress(job, topics):
    query = job.start(topics, idle_batches=True)
    await_queries([query])
    return query.lastProgress


def test_late_purchases_are_dropped_one_batch_after_watermark_passes_window(
    spark, root, inbox
):
    job = SalesPerMinute(spark, root)
    job.run(
        inbox.send(purchase("10:00:10"), purchase("10:00:59.999999"), view("23:00"))
    )
    job.run(inbox.send(purchase("10:00:30"), purchase("10:03")))
    job.run(inbox.send(purchase("10:00:40")))
    job.run(inbox.send(purchase("10:00:45"), purchase("10:01")))
    assert_rows_equal(
        job.table.read().select("batch_id", "window_start", "total_orders"),
        [
            (0, naive_ts("10:00"), 2),
            (1, naive_ts("10:00"), 3),
            (1, naive_ts("10:03"), 1),
            (2, naive_ts("10:00"), 4),
            (3, naive_ts("10:01"), 1),
        ],
    )


@pytest.mark.parametrize(
    ("lateness", "open_minutes"), [(None, 2), (timedelta(minutes=2), 1)]
)
def test_product_window_state_is_evicted_only_with_watermark(
    spark, root, inbox, lateness, open_minutes
):
    job = ProductSalesPerMinute(spark, root, lateness=lateness)
    progress = get_last_progress(job, inbox.send(purchase("10:00"), purchase("11:00")))
    assert progress.stateOperators[0].numRowsTotal == open_minutes
    assert job.read().count() == 2


def test_cluster_state_uses_rocksdb_and_persists_across_runs(
    spark, root, inbox, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    job = AverageOrderValue(spark, root).run(
        inbox.send(purchase("10:00", price=30), purchase("10:00"))
    )
    progress = get_last_progress(job, inbox.send(purchase("09:00", price=10)))

    assert progress.numInputRows == 1
    assert "rocksdbSstFileSize" in progress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert_rows_equal(spark.read.parquet(job.path), [("1", 30.0, 0), ("1", 20.0, 1)])
    assert_rows_equal(job.read(), [("1", 20.0)])


def test_small_batch_writes_one_file_regardless_of_state_partitions(spark, root, inbox):
    job = AverageOrderValue(spark, root)
    job.run(inbox.send(*(purchase("10:00", user_id=user_id) for user_id in range(100))))
    assert len(job.table.read().inputFiles()) == 1


def test_changelog_compaction_retains_at_most_two_batches(spark, root, inbox):
    job = AverageOrderValue(spark, root)
    for batch in range(4):
        job.run(
            inbox.send(
                purchase("10:00", price=10 * batch), purchase("10:00", user_id=-batch)
            )
        )
        job.fold()
        assert len(job.table.partitions()) == min(batch + 1, 2)
    assert_rows_equal(
        job.read(), [("1", 15.0), *((str(-batch), None) for batch in range(4))]
    )
    assert spark.read.parquet(job.path).count() == 4 + 2


def test_retention_bounds_landing_file_sink_log(spark, root, inbox):
    landing = LandingJob(spark, root, retention=timedelta(milliseconds=1))
    file_counts = []
    with session.settings(
        spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
    ):
        for _ in range(5):
            file_counts.append(
                len(landing.run(inbox.send(view("10:00"))).read().inputFiles())
            )
    assert max(file_counts) == 1


def test_landing_writes_one_file_per_task_without_sorting(spark, root, inbox):
    events = [purchase("10:00"), view("10:01"), purchase("10:02"), view("10:03")]
    landed = LandingJob(spark, root).run(inbox.send(*events)).read()
    assert len(landed.inputFiles()) == 1
    assert [row.event_type for row in landed.collect()] == [
        row["event_type"] for row in events
    ]


def test_landing_appends_to_existing_table_partitioned_by_event_type(
    spark, root, inbox
):
    class PartitionedLandingJob(LandingJob):
        partition_by = ("event_type",)

    PartitionedLandingJob(spark, root).run(
        inbox.send(purchase("10:00", price=2.0), view("10:00"))
    )
    landing = LandingJob(spark, root).run(inbox.send(purchase("10:01", price=4.0)))
    assert_rows_equal(AverageOrderValue(spark, root).run(landing).read(), [("1", 3.0)])


def test_customer_table_upsert_writes_only_changed_rows(spark, root, inbox):
    job = CustomerTable(spark, root, since=as_utc(naive_ts("09:00")))
    job.seed(
        to_decoded_schema(
            make_df(spark, [view("08:00", user_id=user_id) for user_id in range(5000)])
        )
    )
    files_before = set(Path(root).rglob("*.parquet"))
    job.run(
        inbox.send(
            *(purchase("10:00", user_id=user_id) for user_id in range(4990, 5020))
        )
    )

    new_files = map(str, set(Path(root).rglob("*.parquet")) - files_before)
    assert spark.read.parquet(*new_files).count() == 30
    totals = count("*"), F.sum("total_orders")
    assert_rows_equal(job.read().agg(*totals), [(5020, 30)])
    assert_rows_equal(spark.read.parquet(job.fold().path).agg(*totals), [(5020, 30)])


def test_deduplication_keeps_one_state_row_per_distinct_event(spark, root, inbox):
    job = Deduplication(spark, root).run(inbox.send(*[view("10:00")] * 500))
    (state,) = get_last_progress(
        job, inbox.send(view("10:00"), view("11:00"))
    ).stateOperators
    assert state.numRowsTotal == 2
    assert_rows_equal(
        job.read().select("event_ts"), [(naive_ts("10:00"),), (naive_ts("11:00"),)]
    )


def test_product_outside_top_n_retains_its_count(spark, root, inbox):
    def send_views(*product_ids):
        return inbox.send(
            *(view("10:00", product_id=product_id) for product_id in product_ids)
        )

    job = TopProducts(spark, root, size=2)
    assert_rows_equal(
        job.run(send_views(9, 9, 10, 10, None, None, 8)).read(),
        [(1, "10", 2), (2, "9", 2)],
    )
    assert_rows_equal(
        job.run(send_views(8, 8, None)).read(), [(1, "8", 3), (2, None, 3)]
    )
    assert_rows_equal(spark.read.parquet(job.path), [("8", 3, 1), (None, 3, 2)])
    with pytest.raises(ValueError, match="resize"):
        replace(job, size=3).run(inbox.topics)


def test_conversions_match_out_of_order_events_and_evict_expired_state(
    spark, root, inbox
):
    job = CartConversions(spark, root)
    times = [
        naive_ts("10:00") - ONE_MICROSECOND,
        naive_ts("10:00"),
        naive_ts("10:20"),
        naive_ts("10:20") + ONE_MICROSECOND,
    ]
    job.run(inbox.send(*map(purchase, times), purchase("10:05", product_id=None)))
    later_events = [cart("15:00", user_id=2), purchase("15:00", user_id=3)]
    progress = get_last_progress(
        job, inbox.send(cart("10:00"), cart("10:00", product_id=None), *later_events)
    )

    assert_rows_equal(
        job.read(), [("1", "10", naive_ts("10:00"), ts) for ts in times[1:3]]
    )
    # State retains only the last cart add, plus the last purchase in two time buckets per salt.
    assert progress.stateOperators[0].numRowsTotal == 1 + 2 * job.lanes


def test_hot_key_is_split_across_tasks_and_salt_count_persists(spark, root, inbox):
    job = CartConversions(spark, root).run(inbox.send(cart("10:00", user_id=2)))
    job.run(inbox.send(*[cart("10:00")] * 3000))
    replace(job, lanes=1).run(
        inbox.send(purchase("10:01"), purchase("10:01", user_id=2))
    )

    pairs_by_user = job.read().groupBy("user_id")
    spans_many_files = count_distinct("_metadata.file_name") > 2
    assert_rows_equal(
        pairs_by_user.agg(count("*"), spans_many_files),
        [("1", 3000, True), ("2", 1, False)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_replayed_conversions_drop_only_pairs_with_late_events(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    on_time_sql = f"""WITH {sql.MESSAGES},
    on_time AS (
        FROM sent e WHERE 2 > (
            SELECT count(DISTINCT event_type) FROM sent
            WHERE event_type IN ('add_to_cart', 'purchase') AND broker_ts::DATE < e.broker_ts::DATE
              AND event_ts >= e.event_ts + INTERVAL 30 MINUTE))
    {sql.cart_pairs("on_time")}"""
    required = Counter(collect_rows(run_sql(data_dir, on_time_sql)))
    allowed = Counter(
        collect_rows(run_sql(data_dir, stream_carts.STREAM_CART_CONVERSIONS_SQL))
    )
    actual = Counter(
        collect_rows(stream_carts.stream_late_cart_conversions(spark, data_dir))
    )
    assert Counter() < required <= actual <= allowed


def test_abandoned_cart_is_emitted_only_after_allowed_lateness(spark, root, inbox):
    def make_watermark_events(ts):
        return cart(ts, user_id=99), purchase(ts, user_id=99)

    job = AbandonedCarts(spark, root)
    job.run(
        inbox.send(
            cart("10:00", price=5),
            cart("10:00", user_id=2),
            *make_watermark_events("10:49"),
        )
    )
    assert job.read().isEmpty()
    job.run(inbox.send(purchase("10:20", user_id=2), *make_watermark_events("10:56")))
    assert_rows_equal(
        job.read(), [("1", "10", 5.0, naive_ts("10:00"), naive_ts("10:20"))]
    )


def test_purchase_matches_cart_adds_in_every_salt_bucket(spark, root, inbox):
    carts = [cart("10:00"), cart("10:02")] * 1500
    job = AbandonedCarts(spark, root)
    abandoned = (
        job.finish(inbox.send(*carts, purchase("10:01"))).read().groupBy("cart_ts")
    )
    spans_many_files = count_distinct("_metadata.file_name") > 2
    assert_rows_equal(
        abandoned.agg(count("*"), spans_many_files), [(naive_ts("10:02"), 1500, True)]
    )


def test_late_event_merges_two_open_sessions(spark, root, inbox):
    job = UserSessions(spark, root)
    job.run(inbox.send(view("10:00"), purchase("10:59", price=4)))
    assert job.read().isEmpty()
    job.run(inbox.send(cart("10:30"), view("12:00")))
    assert_rows_equal(
        job.read(), [("1", naive_ts("10:00"), naive_ts("10:59"), 3, 1, 1, 1, 4.0)]
    )


def test_end_of_input_follows_last_batch_of_rate_limited_source(spark, root, inbox):
    for ts in ("10:00", "10:30", "11:01"):
        inbox.send(view(ts))
    sessions = (
        UserSessions(spark, root).finish(replace(inbox.topics, batch_limit=1)).read()
    )
    expected = [(naive_ts("10:00"), 2), (naive_ts("11:01"), 1)]
    assert_rows_equal(sessions.select("session_start", "event_count"), expected)


def test_pre_epoch_gaps_split_sessions_and_finished_job_rejects_events(
    spark, root, inbox
):
    days = ("0001-01-01", "1960-05-05", "1969-12-31", "1970-01-01")
    job = UserSessions(spark, root).finish(
        inbox.send(*(view(naive_ts("00:10", day)) for day in days))
    )
    job.finish(inbox.topics)
    with pytest.raises(StreamingQueryException, match="takes no further events"):
        job.finish(inbox.send(view("10:00")))
    assert_rows_equal(
        job.read().select("session_start"), [(naive_ts("00:10", day),) for day in days]
    )


def test_open_carts_are_inserted_updated_and_deleted(spark, root, inbox):
    job = OpenCarts(spark, root)
    job.run(
        inbox.send(
            cart("10:00", price=1), cart("11:00", price=2), cart("11:00", price=3)
        )
    )
    assert_rows_equal(
        job.read(), [("1", "10", 3, naive_ts("10:00"), naive_ts("11:00"), 3.0)]
    )
    job.run(inbox.send(purchase("10:30"), cart("10:15")))
    assert_rows_equal(
        job.read(), [("1", "10", 2, naive_ts("11:00"), naive_ts("11:00"), 3.0)]
    )
    assert job.run(inbox.send(purchase("11:00"))).read().isEmpty()


def test_cart_change_batch_is_read_once_before_upsert(spark, root, monkeypatch):
    events = [
        cart("10:00"),
        cart("10:00"),
        cart("10:00", user_id=2),
        purchase("10:00", user_id=2),
    ]
    adds_expr = "bigint(event_type = 'add_to_cart') AS adds"
    changes = to_decoded_schema(make_df(spark, events)).coalesce(1)
    batch, rows_read = with_read_counter(
        changes.selectExpr(*CART_KEYS, "event_ts", adds_expr, "price")
    )
    job = OpenCarts(spark, root)
    reads_before_upsert = []
    original_upsert = job.table.upsert

    def upsert_spy(*args):
        reads_before_upsert.append(rows_read.value)
        original_upsert(*args)

    monkeypatch.setattr(job.table, "upsert", upsert_spy)
    job.prepare(batch)
    job.store(batch, 0)
    job.store(batch.limit(0), 1)
    assert_rows_equal(
        job.read(), [("1", "10", 2, naive_ts("10:00"), naive_ts("10:00"), None)]
    )
    assert job.table.has_batch(1)
    assert reads_before_upsert == [len(events), len(events)]


def test_demand_alert_fires_above_historical_peak_and_updates(spark, root, inbox):
    job = DemandAlerts(spark, root, since=as_utc(naive_ts("09:00")))
    job.learn_records(make_df(spark, [purchase("08:10")] * 3 + [purchase("09:10")] * 9))
    assert job.run(inbox.send(*[purchase("10:10")] * 3)).read().isEmpty()
    assert_rows_equal(
        job.run(inbox.send(purchase("10:59"))).read(), [("10", naive_ts("10:00"), 4, 3)]
    )
    assert_rows_equal(
        job.run(inbox.send(purchase("10:00"))).read(), [("10", naive_ts("10:00"), 5, 3)]
    )


def test_inactivity_gap_is_stored_while_open_and_closed_by_next_event(
    spark, root, inbox
):
    job = SilentStores(spark, root)
    job.run(inbox.send(view("10:00", store_id="A"), view("13:00", store_id="B")))
    assert_rows_equal(job.read(), [("A", naive_ts("10:00"), None, 10800.0)])
    job.run(inbox.send(view("15:00", store_id="A")))
    assert_rows_equal(
        job.read(), [("A", naive_ts("10:00"), naive_ts("15:00"), 18000.0)]
    )


def test_application_archives_by_date_and_prints_updated_windows(
    spark, root, inbox, capsys
):
    midnight = naive_ts("00:00", "2025-03-11")
    topics = inbox.send(
        purchase(midnight - ONE_MICROSECOND, price=12.5), view(midnight), cart(midnight)
    )
    ShopApplication(spark, root).run(topics)

    partitions = {
        "/".join(file.parts[-3:-1])
        for file in Path(root, "archives").rglob("*.parquet")
    }
    assert partitions == {
        "archive=orders/event_date=2025-03-10",
        "archive=views/event_date=2025-03-11",
        "archive=cart/event_date=2025-03-11",
    }
    output = capsys.readouterr().out
    assert "sales per minute, batch 0" in output and "12.5" in output


def test_console_prints_all_events_and_updated_windows(spark, root, inbox, capsys):
    topics = inbox.send(
        *(purchase(naive_ts("00:00") + timedelta(minutes=n)) for n in range(100))
    )
    TopicTail(spark, root, on_stored=ConsoleFeed("events", chunk_rows=30)).run(topics)
    ShopApplication(spark, root).run(topics)
    lines = set(capsys.readouterr().out.splitlines())
    assert sum("offset_no" in line for line in lines) == 100
    assert sum("window_start" in line for line in lines) == 100


def test_console_prints_all_chunks_in_one_job_and_removes_temp_files(
    spark, tmp_path, capsys
):
    sc = spark.sparkContext
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "tillflow.storage.scratch._shared_folder", lambda _: str(tmp_path)
        )
        sc.setLocalProperty("spark.jobGroup.id", "console")
        try:
            ConsoleFeed("ids", chunk_rows=10)(
                spark.range(200).withColumn("city", lit("Lé")), 3
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    header, *lines = capsys.readouterr().out.splitlines()
    assert header == "--- ids, batch 3 ---"
    assert sorted(lines) == sorted(f'{{"id":{n},"city":"Lé"}}' for n in range(200))
    assert len(sc.statusTracker().getJobIdsForGroup("console")) == 1
    assert not list(tmp_path.iterdir())


def test_dashboard_shows_cumulative_metrics_after_each_delivery(spark, awkward_dir):
    snapshots = application.broker_dashboard_refresh(spark, awkward_dir)
    days = collect_rows(
        run_sql(awkward_dir, "SELECT DISTINCT broker_ts::DATE FROM topic_messages")
    )
    assert_rows_equal(snapshots.select("delivery_date").distinct(), days)
    for (day,) in days:
        cumulative_cte = f"WITH {sql.MESSAGES}, so_far AS (FROM sent WHERE broker_ts::DATE <= '{day}')"
        metrics_sql = f"{cumulative_cte} FROM ({sql.panel_figures('so_far', 'panel', 'avg_ticket')})"
        snapshot = snapshots.where(col("delivery_date") == day)
        exact_metrics = snapshot.where("panel <> 'sales_per_minute'").select(
            "panel", "item", "n", "amount"
        )
        assert_results_equal(
            exact_metrics,
            run_sql(awkward_dir, f"{metrics_sql} WHERE panel <> 'sales_per_minute'"),
        )
        bounds_sql = f"""{cumulative_cte}, bought AS (FROM so_far WHERE event_type = 'purchase')
        SELECT count(*) FILTER (NOT EXISTS (
            FROM bought earlier WHERE earlier.broker_ts::DATE < p.broker_ts::DATE
              AND earlier.event_ts >= date_trunc('minute', p.event_ts) + INTERVAL 3 MINUTE)),
            count(*)
        FROM bought p"""
        ((min_orders, max_orders),) = collect_rows(run_sql(awkward_dir, bounds_sql))
        assert (
            min_orders <= snapshot.agg(F.sum("charted_orders")).first()[0] <= max_orders
        )


def test_live_run_counts_only_messages_received_after_start(spark, awkward_dir, root):
    received_cte = f"WITH {sql.MESSAGES}, {sql.received_after(application.MIDWAY)}"
    metrics_sql = (
        f"{received_cte} FROM ({sql.panel_figures('received', 'panel', 'avg_ticket')})"
    )
    panels = application.live_broker_job(spark, awkward_dir, root)
    no_watermark = "panel <> 'sales_per_minute'"
    assert_results_equal(
        panels.where(no_watermark),
        run_sql(awkward_dir, f"{metrics_sql} WHERE {no_watermark}"),
    )


def test_failing_query_stops_all_other_queries(spark, root, inbox):
    class FailingJob(AppendJob):
        name = "failing"

        def results(self, source):
            return source.events().selectExpr(
                "string(raise_error('made-up failure')) AS never"
            )

    app = ShopApplication(
        spark, root, console=None, extra_jobs=[FailingJob(spark, root)]
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        app.run_forever(inbox.send(view("10:00")), AS_FAST_AS_POSSIBLE)
    assert not spark.streams.active


@pytest.mark.parametrize("limit", [20, None])
def test_console_feed_names_query_and_prints_untruncated_values(inbox, capsys, limit):
    category = "long " * 50
    counts = count_views(
        inbox.send(view("10:00", category=category)).events(), "category"
    )
    query = ConsoleFeed("views", limit).start(counts)
    await_queries([query])
    assert query.name == "views"
    assert category in capsys.readouterr().out
