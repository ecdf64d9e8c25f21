"""Tests for message encoding, decoding and topics. The malformed payloads are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import naive_ts, make_df, message, purchase, as_utc, view
from tests.compare import assert_rows_equal, collect_rows
from tillflow.analytics.quality import profile_schema_drift, get_rejected_messages
from tillflow.events import EVENT_FIELDS, PURCHASE
from tillflow.messages import decode, valid_events
from tillflow.plans.events import publish_events
from tillflow.session import settings
from tillflow.sources.topics import (
    BrokerTopics,
    StoredTopics,
    from_kafka_records,
    to_kafka_records,
)

NON_OBJECT_PAYLOADS = [
    b"ping",
    b"42",
    b"null",
    b" ",
    b'[{"user_id": 1}]',
    b'{"user_id": 1',
    b'{"user_id": 1, "location": {"lat": 1}',
    b'{"user_id": 1} trailing',
    b'{"user_id": 1}{"user_id": 2}',
    b'{"user_id": 1}, {"user_id": 2}',
    b'{"user_id": 1}]',
    b'{"user_id": 1}]}',
    b'{"user_id": 1}],"sealed":true} junk',
    b'{"user_id": 1}],"x":[1',
    b'{"user_id": 1}],"body":[{"user_id": 2}',
    b'{"user_id": 1},{"user_id": "seal"}]}',
    b'{"user_id": 1,}',
    b"{'user_id': 1}",
    b'{"user_id": 01}',
    b'{"user_id": 1, "price": NaN}',
    b'{"user_id": 1, "city": "\xff"}',
    b'{"user_id": 1, "city": "raw\nbreak"}',
    b'{"user_id": 1, "extra": "\\x"}',
]

FIELDS_BY_PAYLOAD = {
    b"{}": {},
    b' {"user_id": 7}\n': {"user_id": "7"},
    b'{"user_id": "7", "userId": 8, "USER_ID": 9}': {"user_id": "7"},
    b'{"user_id": 1, "user_id": 2}': {"user_id": "2"},
    b'{"user_id": 1, "user_id": null}': {},
    b'{"user_id": 123456789012345678901234567890}': {
        "user_id": "123456789012345678901234567890"
    },
    b'{"city": " R\\u00edo\\t", "category": ""}': {"city": " Río\t", "category": ""},
    b'{"city": true, "category": [1, {"a": 2}]}': {
        "city": "true",
        "category": '[1,{"a":2}]',
    },
    b'{"extra": {"user_id": 1}, "sealed": false, "fault": "x", "city": "A"}': {
        "city": "A"
    },
    b'{"price": 12}': {"price": 12.0},
    b'{"price": -1.25e2}': {"price": -125.0},
    b'{"price": 0.1234567890123456789}': {"price": 0.1234567890123456789},
    b'{"price": "12.5", "city": "A"}': {"city": "A"},
    b'{"price": "NaN", "city": "A"}': {"city": "A"},
    b'{"price": true, "city": "A"}': {"city": "A"},
    b'{"price": {"a": {"b": 1, "b": 2}, "province": "X"}, "city": "A"}': {"city": "A"},
    b'{"price": 5, "price": "x"}': {},
    b'{"price": "x", "price": 5}': {"price": 5.0},
}

TIMESTAMPS_BY_TEXT = {
    "2025-03-09T02:30:00.000001": naive_ts("02:30:00.000001", "2025-03-09"),
    "2025-03-10 10:15:00": naive_ts("10:15"),
    "2025-03-10T10:15:00.5Z": naive_ts("10:15:00.5"),
    "2025-03-10T10:15:00-05:00": naive_ts("15:15"),
    "2025-03-10T10:15:00+0530": naive_ts("04:45"),
    "2025-03-10T10:15+01": naive_ts("09:15"),
    "2025-03-10T10:15": naive_ts("10:15"),
    "2025-03-10": naive_ts("00:00"),
    "0001-01-01T00:00:00": datetime.min,
    "2025-02-30T10:00:00": None,
    "2025-03-10T25:61:00": None,
    "2025-03-10T10:15:00 Europe/Oslo": None,
    "2025-03-10\n": None,
    "10/03/2025 10:15": None,
    "10:15:00": None,
    "2025": None,
    "now": None,
    "": None,
    1741601700000: None,
    2025: None,
}


def make_messages_df(spark, payloads):
    return make_df(spark, map(message, payloads), "topic_messages")


def test_non_object_payloads_decode_to_null_fields(spark):
    payloads = [None, b"", *NON_OBJECT_PAYLOADS]
    decoded = decode(make_messages_df(spark, payloads)).select(
        "payload", "is_object", *EVENT_FIELDS
    )
    assert_rows_equal(decoded, [(payload, False, *[None] * 10) for payload in payloads])


def test_decoded_fields_match_declared_schema(spark):
    decoded = decode(make_messages_df(spark, FIELDS_BY_PAYLOAD))
    expected = [
        (payload, True, *map(fields.get, EVENT_FIELDS))
        for payload, fields in FIELDS_BY_PAYLOAD.items()
    ]
    assert_rows_equal(
        decoded.select("payload", "is_object", *EVENT_FIELDS), expected, tolerance=0
    )


def test_parses_only_valid_iso_timestamps(spark):
    payloads = [json.dumps({"timestamp": text}).encode() for text in TIMESTAMPS_BY_TEXT]
    decoded = decode(make_messages_df(spark, payloads)).select(
        "timestamp_text", "event_ts"
    )
    assert_rows_equal(
        decoded, [(str(text), ts) for text, ts in TIMESTAMPS_BY_TEXT.items()]
    )


def parse_strict_json(payload: bytes) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload.decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_decode_matches_strict_parser_on_fuzzed_payloads(spark):
    valid_payload = b'{"user_id": 7, "price": 1.5, "at": {"a": [1, null]}, "city": "R\\u00edo \xc3\xa9"}'
    fragments = [
        b"",
        *(bytes([byte]) for byte in b'{}[]",:\\ \n0-+.e/\x00\xff'),
        b"null",
        b"//",
    ]
    fragments += [
        b"}]}",
        b'}],"x":[{',
        b"},{",
        b'],"fault":null,"x":[',
        b',{"user_id":"seal"}]}',
    ]
    choose = random.Random(11).choice

    def mutate(payload: bytes) -> bytes:
        start = choose(range(len(payload) + 1))
        return (
            payload[:start]
            + choose(fragments)
            + payload[start + choose([0, 1, 1, 3, 20]) :]
        )

    payloads = {
        mutate(choose([valid_payload, mutate(valid_payload)])) for _ in range(20_000)
    }
    decoded = decode(make_messages_df(spark, payloads)).select(
        "payload", "is_object", "price", "city"
    )
    for payload, is_object, price, city in collect_rows(decoded):
        parsed = parse_strict_json(payload)
        assert is_object == (parsed is not None), payload
        parsed_price, parsed_city = map((parsed or {}).get, ("price", "city"))
        assert price == (
            parsed_price if type(parsed_price) in (int, float) else None
        ), payload
        assert city == parsed_city or not isinstance(parsed_city, str | None), payload


def test_event_type_filter_matches_unicode_escapes_and_ignores_other_fields(spark):
    escaped = b'{"user_id": 1, "event_type": "\\u0070urch\\u0061se", "timestamp": "2025-03-10"}'
    view_event = view("10:00", user_id=2, category="purchase")
    events = valid_events(make_messages_df(spark, [escaped, view_event]), PURCHASE)
    assert_rows_equal(events.select("user_id"), [("1",)])


def test_rejected_messages_report_first_reason_and_keep_payload(spark):
    reasons = {
        None: "no_payload",
        b"": "no_payload",
        b"\x8b\xfe": "not_json_object",
        b"{}": "missing_event_type",
        b'{"event_type": "", "user_id": null}': "missing_user_id",
        b'{"event_type": "", "user_id": ""}': "missing_timestamp",
        b'{"event_type": "", "user_id": 1, "timestamp": ""}': "bad_timestamp",
        b'{"event_type": "view", "user_id": 1, "timestamp": "2025-03-10"}': "unknown_event_type",
    }
    messages = make_messages_df(
        spark, [*reasons, purchase("10:00", price="on request")]
    )
    assert_rows_equal(
        get_rejected_messages(messages).select("payload", "reason"), reasons.items()
    )


def test_schema_drift_distinguishes_json_types(spark):
    payloads = [
        b'{"price": "1", "a": "true", "b": "{", "c": "", "d\\"": "\\\\"}',
        b'{"price": null, "a": false, "b": {"x": 1, "x": 2}, "c": [], "price": -1e3}',
    ]
    drift = profile_schema_drift(
        make_messages_df(spark, [*payloads, payloads[0], *NON_OBJECT_PAYLOADS])
    )
    string_rows = [
        (name, "string", 2, name == "price") for name in ("price", "a", "b", "c", 'd"')
    ]
    non_string_rows = [
        ("price", "number", 1, True),
        ("a", "boolean", 1, False),
        ("b", "object", 1, False),
        ("c", "array", 1, False),
    ]
    assert_rows_equal(
        drift.drop("first_seen", "last_seen"), string_rows + non_string_rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_events_round_trip_exactly(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    topics = {"page_view": "page_views", "add_to_cart": "cart_events"}
    expected = []
    for row in pq.read_table(f"{data_dir}/shop_events.parquet").to_pylist():
        geo = row.pop("geo") or {}
        row["event_ts"] = (
            row["event_ts"] and row["event_ts"].replace(tzinfo=None).isoformat()
        )
        topic = topics.get(row["event_type"], "orders")
        expected.append((topic, *row.values(), geo.get("lat"), geo.get("lon")))

    published = publish_events(spark, data_dir).toArrow()
    assert_rows_equal(published.drop_columns("payload"), expected, tolerance=0)
    for row in published.drop_columns("topic").to_pylist():
        parsed = json.loads(row.pop("payload"))
        parsed |= parsed.get("location", {}) | {
            "timestamp_text": parsed.get("timestamp")
        }
        assert row == {name: parsed.get(name) for name in row}


def test_from_latest_reads_only_new_messages_from_subscribed_topics(spark, root):
    topics = StoredTopics(spark, root, topics="orders, cart_events")
    topics.publish(
        make_df(spark, [purchase("10:00", user_id=user) for user in range(20)])
    )
    subscription = topics.from_latest()
    topics.publish(
        make_df(spark, [purchase("09:00", user_id=50), view("11:00", user_id=51)])
    )
    assert_rows_equal(valid_events(subscription.read()).select("user_id"), [("50",)])
    offsets = collect_rows(topics.read().select("topic", "partition_no", "offset_no"))
    assert len(set(offsets)) == 21


def test_publish_does_not_read_existing_data_files(spark, root):
    topics = StoredTopics(spark, root)
    topics.publish(make_df(spark, [view("10:00")] * 3))
    for file in Path(root).rglob("*.parquet"):
        file.write_text("made-up damage, which fails any reader of this file")
    topics.publish(make_df(spark, [purchase("10:00")]))
    assert_rows_equal(
        StoredTopics(spark, root, "orders").read().select("offset_no"), [(3,)]
    )


def test_messages_are_repartitioned_only_when_configured(spark, inbox):
    topics = inbox.send(view("10:00"))
    assert topics.read().rdd.getNumPartitions() == 1
    with settings(spark, {"spark.tillflow.messageTasks": "5"}):
        assert topics.read().rdd.getNumPartitions() == 5


def test_from_latest_skips_by_offset_not_timestamp(spark, inbox):
    arrivals = [(0, 1, "11:00"), (0, 2, "09:00"), (0, 3, "10:00"), (1, 1, "12:00")]
    topics = inbox.send(
        *(
            message(
                b"", partition_no=partition, offset_no=offset, broker_ts=naive_ts(time)
            )
            for partition, offset, time in arrivals
        )
    )
    received = topics.from_latest(as_of=as_utc(naive_ts("10:00"))).read()
    assert_rows_equal(received.select("partition_no", "offset_no"), [(0, 3), (1, 1)])


def test_broker_subscription_starts_at_latest_offsets(spark):
    options = BrokerTopics(spark, "broker.invalid:9092", batch_limit=500).subscription()
    assert options["subscribe"] == "orders,cart_events,page_views"
    assert options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "500"
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"


def test_kafka_records_round_trip(spark):
    records = to_kafka_records(make_df(spark, [view("10:00", price=5.5)]))
    assert records.dtypes == [("topic", "string"), ("value", "binary")]
    with_metadata = records.selectExpr(
        "*", "2 AS partition", "40L AS offset", "now() AS timestamp"
    )
    events = valid_events(from_kafka_records(with_metadata))
    actual = events.select("topic", "partition_no", "offset_no", "price", "event_ts")
    assert_rows_equal(actual, [("page_views", 2, 40, 5.5, naive_ts("10:00"))])
