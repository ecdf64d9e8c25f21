"""Tests for how events are matched when reconciling the history with the topics."""

import math
import re
from datetime import date
from itertools import product

from pyspark.sql.functions import unhex

from tests.builders import make_df, view
from tests.compare import assert_rows_equal
from tillflow.analytics.quality import reconcile_events
from tillflow.events import to_decoded_schema

MONDAY = date(2025, 3, 10)


def run_reconciliation(spark, history_rows: list[dict], topic_rows: list[dict]):
    return reconcile_events(
        to_decoded_schema(make_df(spark, history_rows)),
        to_decoded_schema(make_df(spark, topic_rows)),
    )


def test_duplicates_are_preaggregated_before_shuffle_with_single_string_key(
    spark, capsys
):
    run_reconciliation(spark, [view("10:00")], [view("10:00")]).explain()
    shuffle_pattern = (
        r"hashpartitioning\(price#\d+, event_ts#\d+, \w+#\d+, \d+\).*\n.*partial_count"
    )
    assert re.search(shuffle_pattern, capsys.readouterr().out)


def test_nulls_and_delimiters_in_adjacent_fields_cause_no_key_collisions(spark):
    # Synthetic values that would collide under naive concatenation.
    values = [
        None,
        "",
        "a",
        "N",
        "|",
        "a|",
        "|a",
        "\\",
        "\\\\",
        "\\|",
        "|\\",
        "\\N",
        "\0",
    ]
    events = [
        view("10:00", store_type=store_type, city=city, province=province)
        for store_type, city, province in product(values, repeat=3)
    ]
    size = len(events)
    report = run_reconciliation(spark, events[1:] + events[5:8], events[:-2])
    assert_rows_equal(report, [(MONDAY, size + 2, size - 2, size - 3, 2, 1, 3)])


def test_events_differing_in_any_field_do_not_match(spark):
    string_cols = (
        "category",
        "event_type",
        "store_id",
        "store_type",
        "city",
        "province",
    )
    changes = [
        {"user_id": 2},
        {"product_id": None},
        {"price": 0.0},
        *({name: ""} for name in string_cols),
    ]
    topic_rows = [
        view("10:00:00.000001"),
        *(view("10:00") | change for change in changes),
    ]
    assert_rows_equal(
        run_reconciliation(spark, [view("10:00")], topic_rows),
        [(MONDAY, 1, 10, 0, 1, 10, 0)],
    )


def test_prices_are_compared_as_numbers(spark):
    history_rows = [view("10:00", price=price) for price in (0.0, None, math.nan, 0.3)]
    topic_rows = [
        view("10:00", price=price) for price in (-0.0, None, math.nan, 0.1 + 0.2)
    ]
    assert_rows_equal(
        run_reconciliation(spark, history_rows, topic_rows),
        [(MONDAY, 4, 4, 3, 1, 1, 0)],
    )


def test_strings_are_compared_byte_for_byte(spark):
    # Simulate corruption with two city values that are invalid UTF-8.
    events = to_decoded_schema(
        make_df(spark, [view("10:00", city=hex_byte) for hex_byte in ("FE", "FF")])
    )
    events = events.withColumn("city", unhex("city").cast("string"))
    assert_rows_equal(reconcile_events(events, events), [(MONDAY, 2, 2, 2, 0, 0, 0)])


def test_empty_input_counts_as_zero(spark):
    assert_rows_equal(
        run_reconciliation(spark, [], [view("10:00")] * 2), [(MONDAY, 0, 2, 0, 0, 1, 0)]
    )
    assert_rows_equal(run_reconciliation(spark, [], []), [])
