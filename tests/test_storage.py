"""Tests for atomic table writes and table maintenance jobs."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    naive_ts,
    cart,
    make_df,
    message,
    with_read_counter,
    purchase,
    view,
)
from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tillflow.events import to_decoded_schema
from tillflow.maintenance.archives import RowCountMismatch, compact, merge_new_events
from tillflow.maintenance.backfill import rebuild_conversions, rebuild_sales
from tillflow.maintenance.late_sales import LateSalesRepair
from tillflow.maintenance.superseded import (
    delete_current_run_files,
    list_superseded_files,
)
from tillflow.messages import valid_events
from tillflow.plans import sql
from tillflow.plans.maintenance import compact_daily_archive
from tillflow.storage import folder, scratch
from tillflow.storage.archives import Archives
from tillflow.storage.current_values import CurrentValues
from tillflow.storage.folder import Folder
from tillflow.storage.plain import Change, PlainTable, read_snapshot
from tillflow.storage.upserts import UpsertTable
from tillflow.streaming.intake import Archiving

MONDAY, TUESDAY, WEDNESDAY = (
    naive_ts("10:00", f"2025-03-{day}") for day in (10, 11, 12)
)


def list_data_files(root: str, pattern: str = "*") -> set[Path]:
    return set(Path(root).rglob(f"{pattern}/*.parquet"))


@contextmanager
def killed_at_rename(number: int):
    """Allow ``number`` renames, then simulate a crash without cleanup on the next one."""
    rename_counter = count()
    original_move_to = Folder.move_to

    def move_or_crash(source, target):
        if next(rename_counter) >= number:
            raise KeyboardInterrupt
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", move_or_crash)
        yield


def test_failed_write_leaves_table_unchanged(spark, root):
    table = PlainTable(spark, root)
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(9).where("assert_true(id < 8, 'made-up failure') IS NULL")
        )
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_write_text_does_not_overwrite_existing_file(spark, root):
    directory = Folder(spark, root)
    directory.write_text("note", "first")
    with pytest.raises(FileExistsError):
        directory.write_text("note", "second")
    assert (directory.names(), directory.read_text("note")) == (["note"], "first")


def test_replace_is_atomic_at_every_crash_point(spark, root, monkeypatch):
    def make_version(number):
        return spark.range(2).withColumn("version", lit(number))

    table = PlainTable(spark, root, ["id"])
    committed_ids = []
    table.replace(make_version(-1), batch_id=-1)
    for number in range(10):
        monkeypatch.setattr(folder, "_RUN", f"abc{number}")
        with killed_at_rename(number):
            table.replace(make_version(number), batch_id=number)
        committed_ids.append(table.last_batch())
        for df in (table.read(), spark.read.parquet(root).select("id", "version")):
            assert_rows_equal(df, [(0, committed_ids[-1]), (1, committed_ids[-1])])
    assert committed_ids == [-1, -1, *range(2, 10)]


def test_only_current_run_files_are_deleted(spark, root, monkeypatch):
    table = PlainTable(spark, root)
    with monkeypatch.context() as patch:
        patch.setattr(folder, "_RUN", "ea71")
        table.replace(spark.range(0, 1, numPartitions=1))
    for start in (1, 2):
        table.replace(spark.range(start, start + 1, numPartitions=1))

    (superseded,) = list_superseded_files(table)
    assert superseded.may_be_deleted and delete_current_run_files([superseded]) == []
    with pytest.raises(PermissionError):
        superseded.file.discard()
    assert len(set(Path(root).rglob("*.parquet"))) == 2
    assert_rows_equal(spark.read.parquet(root), [(2,)])


def test_snapshots_are_consistent_during_concurrent_writes(spark, root):
    def write_version(version):
        table.replace(
            spark.range(0, 4, numPartitions=4).withColumn("version", lit(version))
        )

    table = PlainTable(spark, root)
    write_version(0)
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(write_version, version) for version in range(1, 6)]
        while not futures[-1].done():
            rows = collect_rows(read_snapshot(table.read))
            assert sorted(rows) == [(key, rows[0][1]) for key in range(4)]
    assert not any(future.exception() for future in futures)


def test_upserts_are_idempotent_and_merged_when_larger_than_base_table(spark, root):
    counts = spark.range(1000).withColumn("n", lit(1).cast("bigint")).coalesce(1)
    table = UpsertTable(
        spark, root, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.declare(counts.schema)
    for batch_id, batch in (
        (0, counts),
        (1, counts.where("id = 5")),
        (1, counts.where("id = 5")),
    ):
        table.upsert(batch, batch_id)
    assert_rows_equal(table.waiting.read(), [(5, 1)])
    assert_rows_equal(table.read(), [(key, 1 + (key == 5)) for key in range(1000)])
    table.upsert(counts, 2)
    assert_rows_equal(
        spark.read.parquet(root), [(key, 2 + (key == 5)) for key in range(1000)]
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark)


def test_backfill_overwrites_only_covered_dates(spark, root):
    initial_events = [purchase(day, price=1) for day in (MONDAY, TUESDAY, WEDNESDAY)]
    rebuild_sales(make_df(spark, initial_events), root)
    table = rebuild_sales(
        make_df(spark, [purchase(TUESDAY, price=7), view(WEDNESDAY)]), root
    )
    assert_rows_equal(
        table.read().select("window_start", "total_sales"),
        [(MONDAY, 1.0), (TUESDAY, 7.0)],
    )


def test_conversion_backfill_is_idempotent(spark, root, monkeypatch):
    purchase_ts = naive_ts("00:05", "2025-03-11")
    events = make_df(spark, [cart("23:50"), purchase(purchase_ts)] * 2)
    rebuild_conversions(events, root)
    monkeypatch.setattr(folder, "_RUN", "5ec0d")
    pairs = rebuild_conversions(events, root).read()
    assert spark.read.parquet(root).count() == 4
    assert_rows_equal(
        pairs, [(purchase_ts.date(), 1, 10, naive_ts("23:50"), purchase_ts)] * 4
    )


@pytest.mark.parametrize("rebuild", [rebuild_sales, rebuild_conversions])
def test_backfill_rerun_reads_same_number_of_rows(spark, root, rebuild):
    conversion_events = [
        build(day) for day in (MONDAY, TUESDAY) for build in (cart, purchase)
    ]
    events, rows_read = with_read_counter(
        make_df(spark, [*conversion_events, view(WEDNESDAY)]).coalesce(1)
    )
    rebuild(events, root)
    first_run_reads = rows_read.value
    assert rebuild(events, root).read().count() == 2
    assert rows_read.value == 2 * first_run_reads > 0


def test_backfill_without_conversions_clears_only_covered_dates(spark, root):
    conversion_events = [
        build(day) for day in (MONDAY, TUESDAY) for build in (cart, purchase)
    ]
    rebuild_conversions(make_df(spark, conversion_events), root)
    assert rebuild_conversions(make_df(spark, []), root).read().count() == 2
    unmatched = [
        cart(MONDAY, product_id=None),
        purchase(MONDAY, product_id=None),
        view(None),
    ] * 2
    pairs = rebuild_conversions(make_df(spark, unmatched), root).read()
    assert_rows_equal(pairs.select("purchase_ts"), [(TUESDAY,)])


def test_late_sales_repair_is_idempotent(spark, root):
    arrivals = [
        ("10:00:59", "10:02:59", 1),
        ("10:00", "10:03", 2),
        ("11:00", "12:00", None),
    ]
    messages = [message(purchase(TUESDAY))] + [
        message(purchase(ts, price=price), broker_ts=naive_ts(arrival))
        for ts, arrival, price in arrivals
    ]
    sales = LateSalesRepair(spark, root)
    sales.record(valid_events(make_df(spark, messages, "topic_messages")))
    unchanged_row = (TUESDAY, None, 1, 0, "unchanged")
    assert_rows_equal(
        sales.read(), [(naive_ts("10:00"), 1.0, 1, 0, "unchanged"), unchanged_row]
    )
    tuesday_files = list_data_files(root, "event_date=2025-03-11")
    for _ in range(2):
        sales.repair()
        repaired = [
            (naive_ts("10:00"), 3.0, 2, 1, "updated"),
            (naive_ts("11:00"), None, 1, 1, "inserted"),
        ]
        assert_rows_equal(sales.read(), [*repaired, unchanged_row])
    assert list_data_files(root, "event_date=2025-03-11") == tuesday_files


def test_current_values_skip_already_applied_batches(spark, root):
    versions = [
        (1, "a", 9.0),
        (1, "a", 9.5),
        (1, "b", 2.0),
        (4, "a", None),
        (4, "c", 3.0),
    ]
    changelog = make_df(
        spark,
        [
            dict(zip(("batch_id", "user_id", "avg_ticket"), version))
            for version in versions
        ],
        "avg_ticket_log",
    )
    current = CurrentValues(spark, root, ["user_id"], ["avg_ticket"])
    for max_batch_id in (2, 2, 4, 4, 2):
        current.apply(changelog, max_batch_id)
    assert_rows_equal(
        current.read(), [("a", 4, None, 2), ("b", 1, 2.0, 1), ("c", 4, 3.0, 1)]
    )


def test_merge_inserts_new_events_once_and_preserves_other_partitions(
    spark, root, inbox
):
    existing = [purchase(MONDAY), purchase(TUESDAY), purchase(TUESDAY)]
    archives = Archiving(spark, root).run(inbox.send(*existing)).table
    monday_files = list_data_files(root, "event_date=2025-03-10")
    incoming = to_decoded_schema(
        make_df(spark, [purchase(TUESDAY), *[purchase(TUESDAY, price=2)] * 2])
    )
    for _ in range(2):
        merge_new_events(archives, incoming)
        actual = archives.read().select("event_ts", "price")
        assert_rows_equal(
            actual, [(MONDAY, None), (TUESDAY, None), (TUESDAY, None), (TUESDAY, 2.0)]
        )
    assert list_data_files(root, "event_date=2025-03-10") == monday_files


def test_date_range_read_prunes_other_partitions(spark, root):
    archives = Archives(spark, root)
    events = [*map(purchase, (MONDAY, TUESDAY, WEDNESDAY)), view(TUESDAY)]
    archives.append(to_decoded_schema(make_df(spark, events)))
    for file in list_data_files(root) - list_data_files(
        root, "archive=orders/event_date=2025-03-11"
    ):
        file.write_text("made-up damage, which fails any reader of this file")
    day = date(2025, 3, 11)
    assert_rows_equal(
        archives.read(archives.dated(day, day, "orders")).select("event_ts"),
        [(TUESDAY,)],
    )


@pytest.fixture
def fragmented(spark, root) -> Archives:
    archives = Archives(spark, root)
    for user_id in range(4):
        archives.append(
            to_decoded_schema(make_df(spark, [view(MONDAY, user_id=user_id)] * 2))
        )
    return archives


def test_compaction_respects_target_file_size(fragmented, root):
    rows_before = collect_rows(fragmented.read())
    compact(
        fragmented,
        target_bytes=int(
            2.5 * max(file.stat().st_size for file in list_data_files(root))
        ),
    )
    assert len(list_data_files(root)) == 2
    compact(fragmented)
    assert len(list_data_files(root)) == 1
    assert_rows_equal(fragmented.read(), rows_before)


def test_compaction_aborts_on_row_count_mismatch(fragmented, root, monkeypatch):
    files_before = list_data_files(root)
    original_add = Change.add
    monkeypatch.setattr(
        Change, "add", lambda change, df: original_add(change, df.limit(7))
    )
    with pytest.raises(RowCountMismatch):
        compact(fragmented)
    assert list_data_files(root) == files_before


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, root, monkeypatch, renames
):
    rows_before = collect_rows(fragmented.read())
    monkeypatch.setattr(folder, "_RUN", "5ec0d")
    with killed_at_rename(renames):
        compact(fragmented)
    assert_rows_equal(fragmented.read(), rows_before)
    compact(fragmented)
    parquet_df = fragmented.spark.read.parquet(root)
    assert (parquet_df.count(), len(parquet_df.inputFiles())) == (8, 1)


def test_read_returns_all_rows_during_concurrent_compaction(
    fragmented, root, monkeypatch
):
    original_read_entries = fragmented.read_entries

    def read_then_compact(names):
        df = original_read_entries(names)
        compact(Archives(fragmented.spark, root))
        return df

    monkeypatch.setattr(fragmented, "read_entries", read_then_compact)
    assert fragmented.read().count() == 8


def test_stream_resumes_after_compaction(spark, root, inbox):
    job = Archiving(spark, root)
    for user_id in range(2):
        job.run(inbox.send(view(MONDAY, user_id=user_id)))
    compact(job.table)
    job.run(inbox.send(view(MONDAY, user_id=2)))
    assert len(list_data_files(job.path)) == 2
    assert_rows_equal(
        spark.read.parquet(job.path).select("user_id"), [("0",), ("1",), ("2",)]
    )


def test_compacting_streamed_sample_preserves_all_rows(spark, sample_dir):
    report = compact_daily_archive(spark, sample_dir).toArrow()
    expected_sql = f"""WITH {sql.MESSAGES}
    SELECT {sql.ARCHIVE_NAME} AS archive, event_ts::DATE AS event_date, count(*) AS event_count,
           count(DISTINCT user_id) AS user_count, sum(price) AS price_sum
    FROM sent WHERE {sql.IS_SHOP_EVENT_TYPE} GROUP BY ALL"""
    assert_results_equal(
        report.drop_columns(["files_before", "files_after"]),
        run_sql(sample_dir, expected_sql),
    )
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1
