"""Test quarantine release, erasure, retention and file cleanup. Malformed payloads are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    naive_ts,
    cart,
    make_df,
    message,
    purchase,
    view,
    write_tables,
)
from tests.compare import assert_rows_equal, assert_results_equal, collect_rows, run_sql
from tests.test_storage import MONDAY, TUESDAY, list_data_files, killed_at_rename
from tillflow.analytics.quality import get_rejected_messages
from tillflow.events import to_decoded_schema
from tillflow.maintenance.archives import RetentionPolicy, compact
from tillflow.maintenance.erasure import erase_users
from tillflow.maintenance.quarantine import (
    release,
    repair_events,
    get_unreleased_messages,
)
from tillflow.maintenance.superseded import (
    delete_current_run_files,
    list_superseded_files,
)
from tillflow.plans import lifecycle
from tillflow.plans.stream_carts import STREAM_OPEN_CARTS_SQL
from tillflow.plans.stream_records import STREAM_DAILY_ARCHIVES_SQL
from tillflow.storage import folder
from tillflow.storage.archives import Archives
from tillflow.storage.plain import PlainTable
from tillflow.streaming.carts import OpenCarts
from tillflow.streaming.metrics import AverageOrderValue


def make_payload(user='"user_id": 1', timestamp='"2025-03-10"', around="{}") -> bytes:
    return around.format(
        f'{{{user}, "event_type": "purchase", "timestamp": {timestamp}}}'
    ).encode()


def make_messages_df(spark, payloads):
    return make_df(spark, map(message, payloads), "topic_messages")


def write_archives(spark, path, *events, **options) -> Archives:
    archives = Archives(spark, path, **options)
    archives.append(to_decoded_schema(make_df(spark, events)))
    return archives


def test_repairs_only_the_three_known_payload_defects(spark):
    repairable = {
        make_payload(around=" [ {}\n]"): ("1", naive_ts("00:00")),
        make_payload(user='"user_id": null, "userId": 2'): ("2", naive_ts("00:00")),
        make_payload(user='"user_id": 3, "userId": 2', timestamp="0"): (
            "3",
            datetime(1970, 1, 1),
        ),
        make_payload('"userId": "x"', "1741601700001", "[{}]"): (
            "x",
            naive_ts("10:15:00.001"),
        ),
    }
    unrepairable = [
        make_payload(around=template)
        for template in ("[{0},{0}]", "[[{}]]", "[{},]", "[{}", "[{}] x")
    ]
    invalid_timestamps = (
        '"1741601700000"',
        "17416017000000",
        "-0",
        "-5",
        "1e3",
        "17.0",
        "[1]",
    )
    unrepairable += [
        *(make_payload(timestamp=ts) for ts in invalid_timestamps),
        make_payload(user='"UserId": 1'),
        None,
    ]
    events_df = repair_events(make_messages_df(spark, [*repairable, *unrepairable]))
    assert_rows_equal(events_df.select("user_id", "event_ts"), repairable.values())


@pytest.mark.parametrize("renames", [3, 5, 6, 99])
def test_messages_are_released_exactly_once_after_crash_and_retry(spark, root, renames):
    quarantined_df = get_rejected_messages(
        make_messages_df(spark, [make_payload(around="[{}]")] * 2 + [b"\xff"])
    )
    archives = Archives(spark, f"{root}/archives")
    released_table = PlainTable(spark, f"{root}/released")
    with killed_at_rename(renames):
        release(quarantined_df, archives, released_table)
    release(quarantined_df, archives, released_table)
    assert_rows_equal(
        archives.read().select("archive", "user_id"), [("orders", "1")] * 2
    )
    assert_rows_equal(
        get_unreleased_messages(quarantined_df, released_table).select("payload"),
        [(b"\xff",)],
    )


@pytest.mark.parametrize("renames", [1, 2, 99])
def test_erasure_purges_rows_from_all_files_and_skips_unaffected_partitions(
    spark, root, renames
):
    for _ in range(2):
        events = (
            view(MONDAY),
            view(MONDAY, user_id=2),
            view(TUESDAY, user_id=2),
            purchase(TUESDAY),
        )
        archives = write_archives(spark, root, *events, keep_superseded=True)
    compact(archives)
    unaffected_files = archives.files(["archive=views/event_date=2025-03-11"])
    accounts_df = spark.range(1, 2).toDF("user_id")
    with killed_at_rename(renames):
        erase_users(archives, accounts_df)
    assert erase_users(archives, accounts_df) == []

    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        *map(str, list_data_files(root, "*"))
    )
    assert {user_id for (user_id,) in collect_rows(on_disk_df.select("user_id"))} == {
        "2"
    }
    assert_rows_equal(archives.read().select("event_ts"), [(MONDAY,), (TUESDAY,)] * 2)
    assert unaffected_files.keys() < archives.files().keys()


def test_erasure_writes_multi_batch_log_to_single_file(
    spark, tmp_path, root, monkeypatch
):
    log_rows = [
        {"batch_id": n, "user_id": str(n % 2), "avg_ticket": float(n)}
        for n in range(100)
    ]
    active_user_event = view(naive_ts("10:00", "2025-03-20"))
    data_dir = write_tables(
        tmp_path, shop_events=[active_user_event], avg_ticket_log=log_rows
    )
    monkeypatch.setattr(lifecycle, "scratch_path", lambda _: root)
    report_df = lifecycle.erase_user_data(spark, data_dir).where("event_date IS NULL")
    assert_rows_equal(report_df.select("rows_before", "rows_erased"), [(100, 50)])

    order_value_job = AverageOrderValue(spark, root)
    (file,) = Path(order_value_job.path).rglob("*.parquet")
    assert_rows_equal(
        spark.read.parquet(str(file)), [(n, "1", float(n)) for n in range(1, 100, 2)]
    )
    assert_rows_equal(order_value_job.read(), [("1", 99.0)])


def test_erasure_reports_undeleted_files_from_previous_runs(spark, root, monkeypatch):
    archives = write_archives(spark, root, view(MONDAY))
    monkeypatch.setattr(folder, "_RUN", "5ec0d")
    (undeleted,) = erase_users(archives, spark.range(1, 2).toDF("user_id"))
    assert list_data_files(root) == {Path(undeleted.file.path)}
    assert archives.read().isEmpty()


@pytest.mark.parametrize("renames", [2, 4, 5, 99])
def test_expiry_counts_each_event_once_including_late_arrivals(
    spark, root, monkeypatch, renames
):
    retention = RetentionPolicy(
        write_archives(spark, root, purchase(MONDAY, price=2), view(TUESDAY))
    )
    monkeypatch.setattr(folder, "_RUN", "5ec0d")
    with killed_at_rename(renames):
        retention.expire(MONDAY.date())
    write_archives(spark, root, purchase(MONDAY, price=3), purchase(MONDAY))
    retention.expire(MONDAY.date())
    assert_rows_equal(
        retention.daily_totals(),
        [
            ("orders", MONDAY.date(), "10", "summary", 3, 5.0),
            ("views", TUESDAY.date(), "10", "raw", 1, None),
        ],
    )
    assert_rows_equal(spark.read.parquet(root).select("event_ts"), [(TUESDAY,)])


def test_cleanup_preserves_unknown_files_and_stream_resumes(spark, root, inbox):
    job = OpenCarts(spark, root, keep_superseded=True)
    for user_id in range(2):
        job.run(inbox.send(cart(MONDAY, user_id=user_id))).fold()
    Path(job.path, "_superseded", "notes.parquet").write_text(
        "made up by somebody else"
    )
    assert len(delete_current_run_files(list_superseded_files(job.carts))) == 1
    assert delete_current_run_files(list_superseded_files(job.carts)) == []
    assert [entry.file.name for entry in list_superseded_files(job.carts)] == [
        "notes.parquet"
    ]
    assert_rows_equal(
        job.run(inbox.send(purchase(TUESDAY))).read().select("user_id"), [("0",)]
    )


def test_cleanup_reports_actual_file_counts_and_preserves_rows(
    spark, awkward_dir, root
):
    report = lifecycle.retire_superseded_files(spark, awkward_dir, root).toArrow()
    totals_sql = "count(*) AS current_rows, count(DISTINCT user_id) AS user_count"
    expected = run_sql(
        awkward_dir,
        f"""SELECT archive AS dataset, {totals_sql}, sum(price) AS price_sum
        FROM ({STREAM_DAILY_ARCHIVES_SQL}) GROUP BY ALL
        UNION ALL SELECT 'open_carts', {totals_sql}, sum(last_price) FROM ({STREAM_OPEN_CARTS_SQL})""",
    )
    assert_results_equal(report.select(expected.column_names), expected)
    table_dirs = Path(root, "archives"), Path(root, "open_carts")
    files_on_disk = [
        file for table_dir in table_dirs for file in table_dir.rglob("*.parquet")
    ]
    report_columns = report.to_pydict()
    assert sum(report_columns["files_after"]) == len(files_on_disk)
    assert min(report_columns["files_retired"]) > 0
    assert (
        sum(report_columns["files_retired"])
        == spark.read.parquet(f"{root}/superseded_files").count()
    )
