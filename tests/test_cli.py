"""Test the CLI end to end, from publishing events to building the dashboard."""

from datetime import date

import pytest
from pyspark.sql.streaming import DataStreamReader

from tests.builders import naive_ts, cart, make_df, purchase, view, write_tables
from tests.compare import assert_rows_equal, collect_rows
from tillflow.cli import main
from tillflow.messages import valid_events
from tillflow.plans import application, catalog
from tillflow.sources.topics import StoredTopics
from tillflow.streaming.carts import OpenCarts
from tillflow.streaming.intake import Archiving

KAFKA_COLUMNS = ("partition", "offset", "timestamp", "value", "topic")


def test_commands_share_state_through_root_directory(spark, tmp_path, root, capsys):
    events = [
        view("10:00", category="Toys"),
        cart("10:01"),
        purchase("10:02", price=8.0),
    ]
    events_path = f"{write_tables(tmp_path, shop_events=events)}/shop_events.parquet"
    for _ in range(2):
        main(["publish", "--events", events_path, "--root", root])
    main(
        [
            "stream",
            "--root",
            root,
            "--once",
            "--quiet",
            "--conversions",
            "--product-sales",
        ]
    )
    main(["merge", "--root", root, "--messages", f"{root}/topics"])
    main(["tidy", "--root", root])
    main(["dashboard", "--root", root, "--out", f"{tmp_path}/panels"])

    expected_panels = {
        "sales_per_minute": (naive_ts("10:02"), naive_ts("10:03"), 16.0, 2),
        "avg_ticket": ("1", 8.0),
        "views_by_category": ("Toys", 2),
        "top_products": (1, "10", 2),
    }
    for name, row in expected_panels.items():
        assert_rows_equal(spark.read.parquet(f"{tmp_path}/panels/{name}"), [row])
    assert spark.read.parquet(f"{root}/cart_conversions").count() == 4
    assert spark.read.parquet(f"{root}/product_sales_per_minute").count() == 1
    assert Archiving(spark, root).read().count() == 6

    spark.range(1, 2).toDF("user_id").write.parquet(
        accounts_path := f"{tmp_path}/accounts"
    )
    capsys.readouterr()
    main(["erase", "--root", root, "--accounts", accounts_path])
    erase_output = capsys.readouterr().out
    main(["superseded", "--root", root])
    assert "orders_avg_ticket/_superseded" in erase_output == capsys.readouterr().out
    assert Archiving(spark, root).read().isEmpty()

    main(
        [
            "tail",
            "--root",
            root,
            "--once",
            "--offsets",
            "earliest",
            "--topics",
            "page_views",
        ]
    )
    assert (
        capsys.readouterr().out.count('"event_ts":"2025-03-10T10:00:00.000000Z"') == 2
    )


def test_follow_mode_publishes_each_new_file_once(spark, tmp_path, root):
    events_dir = f"{tmp_path}/events"
    checkpoint_dir = f"{tmp_path}/checkpoint"
    for user_id in (1, 2):
        make_df(spark, [view("10:00", user_id=user_id)]).write.mode("append").parquet(
            events_dir
        )
        main(
            [
                "publish",
                "--events",
                events_dir,
                "--root",
                root,
                "--follow",
                checkpoint_dir,
                "--once",
            ]
        )
    published_df = valid_events(StoredTopics(spark, f"{root}/topics").read())
    assert_rows_equal(published_df.select("user_id"), [("1",), ("2",)])


def test_job_subscribes_to_configured_broker(spark, root, inbox, monkeypatch):
    # Stub the Kafka source with stored messages using its column names; the broker address is fake.
    kafka_df = inbox.send(cart("10:00")).messages().toDF(*KAFKA_COLUMNS)
    captured_options = {}

    def fake_load(_, **options):
        captured_options.update(options)
        return kafka_df

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    main(
        [
            "job",
            "open_carts",
            "--root",
            root,
            "--broker",
            "broker.invalid:9092",
            "--once",
        ]
    )

    assert (
        captured_options["format"],
        captured_options["kafka.bootstrap.servers"],
    ) == ("kafka", "broker.invalid:9092")
    assert OpenCarts(spark, root).read().count() == 1


def test_live_broker_job_runs_until_interrupted(spark, root, inbox, monkeypatch):
    # Stub the Kafka source with stored messages using its column names; the broker address is fake.
    kafka_df = (
        inbox.send(view("10:00", category="Toys")).messages().toDF(*KAFKA_COLUMNS)
    )
    monkeypatch.setattr(DataStreamReader, "load", lambda *_, **__: kafka_df)
    load_panels, seen_rows = application._panels, []

    def load_panels_or_interrupt(*args):
        if ("views_by_category", "Toys", 1, None) in seen_rows:
            raise KeyboardInterrupt
        seen_rows.extend(collect_rows(panels_df := load_panels(*args)))
        return panels_df

    monkeypatch.setattr(application, "_panels", load_panels_or_interrupt)
    panels_df = application.live_broker_job(
        spark, "", root, "broker.invalid:9092", every_seconds=1
    )
    assert ("views_by_category", "Toys", 1, None) in collect_rows(panels_df)
    assert not spark.streams.active


def test_run_parses_typed_options_and_rejects_unknown_options(spark, awkward_dir, root):
    query = "archive_date_range_sales"
    options = ["first=2025-03-03", "last=2025-03-03"]
    main(["run", query, *options, "--data", awkward_dir, "--out", root])
    dates_df = spark.read.parquet(f"{root}/{query}").select("event_date").distinct()
    assert_rows_equal(dates_df, [(date(2025, 3, 3),)])
    with pytest.raises(SystemExit, match="no option"):
        main(["run", query, "colour=red", "--data", awkward_dir])


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(
        catalog.discover_queries()
    )
