"""Streaming jobs must produce the same output after crash recovery as in an uninterrupted run."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_edge_case_tables, cart, purchase
from tests.compare import assert_rows_equal, assert_results_equal, run_sql
from tillflow import session
from tillflow.events import to_decoded_schema
from tillflow.plans import application, stream_carts, stream_metrics, stream_records
from tillflow.sources.tables import read_history
from tillflow.streaming.activity import CustomerTable, SilentStores, UserSessions
from tillflow.streaming.application import ShopApplication
from tillflow.streaming.carts import AbandonedCarts, CartConversions, OpenCarts
from tillflow.streaming.intake import Archiving, Deduplication, Quarantine
from tillflow.streaming.job import TimeoutJob
from tillflow.streaming.metrics import DemandAlerts, ProductSalesPerMinute
from tillflow.streaming.rankings import TrendingProducts

# Messages arrive in random order, so use a watermark delay long enough that none are dropped.
LONG_WATERMARK_OPTIONS = {"lateness": timedelta(days=100 * 365)}

JOBS = [
    (ProductSalesPerMinute, {}, stream_metrics.STREAM_PRODUCT_SALES_PER_MINUTE_SQL),
    (
        TrendingProducts,
        LONG_WATERMARK_OPTIONS,
        stream_metrics.STREAM_TRENDING_PRODUCTS_SQL,
    ),
    (
        DemandAlerts,
        {"since": stream_metrics.ALERTS_SINCE},
        stream_metrics.STREAM_DEMAND_ALERTS_SQL,
    ),
    (CartConversions, LONG_WATERMARK_OPTIONS, stream_carts.STREAM_CART_CONVERSIONS_SQL),
    (AbandonedCarts, LONG_WATERMARK_OPTIONS, stream_carts.STREAM_ABANDONED_CARTS_SQL),
    (OpenCarts, {}, stream_carts.STREAM_OPEN_CARTS_SQL),
    (Deduplication, {}, stream_records.STREAM_DEDUPLICATE_EVENTS_SQL),
    (Quarantine, {}, stream_records.QUARANTINE_BAD_MESSAGES_SQL),
    (
        CustomerTable,
        {"since": stream_records.HANDOVER},
        stream_records.STREAM_CUSTOMER_UPSERT_SQL,
    ),
    (UserSessions, LONG_WATERMARK_OPTIONS, stream_records.STREAM_USER_SESSIONS_SQL),
    (SilentStores, {}, stream_records.STREAM_SILENT_STORES_SQL),
]
DISK_STATE_JOBS = [job for job in JOBS if job[0] in (CartConversions, UserSessions)]


@pytest.fixture(scope="module")
def halves() -> tuple[list[dict], list[dict]]:
    messages = make_edge_case_tables()["topic_messages"]
    random.Random(3).shuffle(messages)
    return messages[::2], messages[1::2]


def delete_last_commits(root: str) -> int:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    commit_dirs = list(Path(root).glob("checkpoints/*/commits"))
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink()
    return len(commit_dirs)


def list_data_files(root: str) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))


@pytest.mark.parametrize(
    ("kind", "options", "sql"), JOBS, ids=[job[0].name for job in JOBS]
)
def test_job_survives_a_crash(
    spark, root, inbox, awkward_dir, halves, kind, options, sql
):
    def create_job():
        job = kind(spark, root, **options)
        if isinstance(job, CustomerTable):
            job.seed(to_decoded_schema(read_history(spark, awkward_dir)))
        if isinstance(job, DemandAlerts):
            job.learn_records(to_decoded_schema(read_history(spark, awkward_dir)))
        return job

    create_job().run(inbox.send(*halves[0]))
    assert delete_last_commits(root) == 1
    job = create_job()
    run_to_completion = job.finish if isinstance(job, TimeoutJob) else job.run
    run_to_completion(inbox.send(*halves[1]))

    expected = run_sql(awkward_dir, sql)
    assert_results_equal(job.read().select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("kind", "options", "sql"),
    DISK_STATE_JOBS,
    ids=[job[0].name for job in DISK_STATE_JOBS],
)
def test_job_survives_a_crash_with_cluster_state_store(
    spark, root, inbox, awkward_dir, halves, monkeypatch, kind, options, sql
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    test_job_survives_a_crash(
        spark, root, inbox, awkward_dir, halves, kind, options, sql
    )
    assert any(Path(root).glob("checkpoints/*/state/**/*.changelog"))


def test_application_survives_a_crash_and_a_restart_without_new_data(
    spark, root, inbox, awkward_dir, halves
):
    def create_app() -> ShopApplication:
        return ShopApplication(spark, root, console=None, **LONG_WATERMARK_OPTIONS)

    create_app().run(inbox.send(*halves[0]))
    assert delete_last_commits(root) == 6
    create_app().run(inbox.send(*halves[1]))
    files_before_restart = list_data_files(root)
    metrics_df = create_app().run(inbox.topics).stored_figures()

    assert list_data_files(root) == files_before_restart
    assert_results_equal(
        metrics_df, run_sql(awkward_dir, application.SHOP_STREAM_JOB_SQL)
    )


def test_open_carts_survive_a_crash_between_upsert_and_compaction(
    spark, root, inbox, monkeypatch
):
    def crash(*_):
        raise OSError("made-up failure")

    job = OpenCarts(spark, root)
    monkeypatch.setattr(job.table, "fold", crash)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.run(inbox.send(cart("10:00"), cart("10:05")))
    assert job.table.has_batch(0)
    assert_rows_equal(
        OpenCarts(spark, root).run(inbox.topics).read().select("open_adds"), [(2,)]
    )
    assert_rows_equal(
        spark.read.parquet(OpenCarts(spark, root).fold().path).select("open_adds"),
        [(2,)],
    )


@pytest.mark.parametrize(
    "kind", [Archiving, Quarantine, ProductSalesPerMinute, SilentStores]
)
def test_rejects_existing_output_with_missing_checkpoint(
    spark, root, inbox, monkeypatch, kind
):
    kind(spark, root).run(inbox.send(purchase("10:00")))
    monkeypatch.setattr(kind, "checkpoint", f"{root}/another checkpoint")
    with pytest.raises(ValueError, match="lost its checkpoint"):
        kind(spark, root).run(inbox.topics)
