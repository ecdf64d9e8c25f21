"""Test data builders. All shops, locations, accounts and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from tillflow.events import CART_ADD, PURCHASE, VIEW
from tillflow.sources.topics import StoredTopics

INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "shop_events": pa.schema(
        {
            "user_id": pa.int64(),
            "product_id": pa.int64(),
            "category": pa.string(),
            "event_type": pa.string(),
            "price": pa.float64(),
            "event_ts": INSTANT,
            "store_id": pa.string(),
            "store_type": pa.string(),
            "city": pa.string(),
            "province": pa.string(),
            "geo": pa.struct({"lat": pa.float64(), "lon": pa.float64()}),
        }
    ),
    "topic_messages": pa.schema(
        {
            "offset_no": pa.int64(),
            "topic": pa.string(),
            "partition_no": pa.int32(),
            "broker_ts": INSTANT,
            "payload": pa.binary(),
        }
    ),
    "minute_sales_log": pa.schema(
        {
            "batch_id": pa.int64(),
            "minute_window": pa.struct({"start_ts": INSTANT, "end_ts": INSTANT}),
            "total_sales": pa.float64(),
            "total_orders": pa.int64(),
        }
    ),
    "avg_ticket_log": pa.schema(
        {"batch_id": pa.int64(), "user_id": pa.string(), "avg_ticket": pa.float64()}
    ),
    "category_views_log": pa.schema(
        {"batch_id": pa.int64(), "category": pa.string(), "views_count": pa.int64()}
    ),
}

ONE_MICROSECOND = timedelta(microseconds=1)
_offsets = count(1000)


def naive_ts(time: str, day: str = "2025-03-10") -> datetime:
    """Build a naive UTC timestamp, the form used to compare results."""
    return datetime.fromisoformat(f"{day}T{time}")


def as_utc(ts: datetime) -> datetime:
    """Attach the UTC time zone, since the library expects timezone-aware timestamps."""
    return ts.replace(tzinfo=UTC)


def make_event(event_type: str | None, ts: datetime | str | None, **fields) -> dict:
    """Build a shop event for user 1 and product 10, unless overridden by ``fields``."""
    ts = naive_ts(ts) if isinstance(ts, str) else ts
    return {
        "user_id": 1,
        "product_id": 10,
        "event_type": event_type,
        "event_ts": ts,
    } | fields


def view(ts: datetime | str, **fields) -> dict:
    return make_event(VIEW, ts, **fields)


def cart(ts: datetime | str, **fields) -> dict:
    return make_event(CART_ADD, ts, **fields)


def purchase(ts: datetime | str, **fields) -> dict:
    return make_event(PURCHASE, ts, **fields)


def message(content: dict | bytes | None, **envelope) -> dict:
    """Build a topic message at the next offset, with an event or raw bytes as its payload."""
    broker_ts = naive_ts("12:00")
    if isinstance(content, dict):
        fields = dict(content)
        ts = fields.pop("event_ts")
        broker_ts = ts or broker_ts
        content = json.dumps(fields | {"timestamp": ts and ts.isoformat()}).encode()
    position = {"topic": "orders", "partition_no": 0, "offset_no": next(_offsets)}
    return position | {"broker_ts": broker_ts, "payload": content} | envelope


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = "shop_events"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


class TopicProducer:
    """Test producer that appends messages to stored topics, one file per send."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.topics = StoredTopics(spark, str(folder))

    def send(self, *events_or_messages: dict) -> StoredTopics:
        rows = [row if "payload" in row else message(row) for row in events_or_messages]
        staging_path = self.folder / "_draft"
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS["topic_messages"]), staging_path
        )
        staging_path.rename(self.folder / f"{next(_offsets)}.parquet")
        return self.topics


def make_edge_case_events(seed: int, size: int, days: Sequence[str]) -> list[dict]:
    """Generate events with ties, boundary values, nulls, unusual text, duplicates and user skew."""
    choose = random.Random(seed).choice
    unknown_types = ["view", "Purchase", "purchase ", "", None]
    event_types = [VIEW] * 8 + [CART_ADD] * 5 + [PURCHASE] * 6 + unknown_types
    spellings = ["Café", "Café", "Café", " CAFÉ "]
    categories = [*spellings, "Toys", "Toys", 'a"b\t\n', "😀", "", " ", None]
    locations = [
        {"lat": -31.25, "lon": 10.0},
        {"lat": -0.1, "lon": 180.0},
        {"lat": 91.0, "lon": 0.0},
    ]

    def random_event_ts() -> datetime:
        base_ts = naive_ts(choose(["00:00", "10:00", "12:00", "23:40"]), choose(days))
        delta = timedelta(minutes=choose([0, 0, 1, 10, 20, 30, 60]))
        return base_ts + delta + choose([-1, 0, 0, 1]) * ONE_MICROSECOND

    events = [
        make_event(
            choose(event_types),
            choose([random_event_ts()] * 30 + [None]),
            user_id=choose([9999] * 4 + [0, -1, 2, 3, 10, 2**40, 2**62, None]),
            product_id=choose(
                [7, 7, 7, 8, 9, 10, 100, 2**40, -5, None, choose(range(200, 240))]
            ),
            category=choose(categories),
            price=choose(
                [10.0, 10.0, 12.5, 19.99, 50.0, 0.125, 0.0, -0.0, -2.005, 1999.0, None]
            ),
            store_id=choose(["S1", "S1", "S2", "s1", "", None]),
            store_type=choose(["web", "app", "Web", "", None]),
            city=choose(["Ås", "Zed", "zed", "", None]),
            province=choose(["North", "South", None]),
            geo=choose(
                [
                    *locations,
                    {"lat": None, "lon": 1.0},
                    {"lat": None, "lon": None},
                    None,
                ]
            ),
        )
        for _ in range(size)
    ]
    burst_start = naive_ts("09:59:40", days[-1])
    crawler_fields = {"user_id": 77, "category": "Always one price", "price": 19.99}
    burst = [
        view(burst_start + timedelta(seconds=2 * n), **crawler_fields)
        for n in range(100)
    ]
    return events + burst + events[: size // 10] + events[:5] * 3


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for all five tables, including clock resets and a DST transition."""
    choose = random.Random(seed).choice
    history_days = [
        "1969-12-31",
        "2000-01-01",
        *(f"2025-03-{day:02}" for day in (3, 9, 10, 16, 17, 25)),
    ]
    shared_events = make_edge_case_events(seed, 300, ["2025-03-29", "2025-03-30"])
    topic_events = shared_events[20:] + make_edge_case_events(
        seed + 1, 900, ["2025-03-31", "2025-04-01", "2025-04-03"]
    )
    topic_events += [
        purchase(naive_ts("00:00", "2000-01-01")),
        cart(naive_ts("23:59", "1969-12-31"), user_id=5),
    ]
    malformed_payloads = [
        None,
        b"",
        b"ping",
        b"null",
        b'[{"price": 1}]',
        b'{"price": 1',
        b"\x8b\xfe",
        b"{}",
    ]

    def random_broker_ts(content: dict | bytes | None) -> datetime:
        min_ts = naive_ts("00:00", "2025-03-29")
        ts = (isinstance(content, dict) and content["event_ts"]) or min_ts
        delay = timedelta(
            seconds=choose([0, 0, 0, 1, -1, -5, 120, 180, 1800, 7200, 200_000])
        )
        return max(ts + delay, min_ts).replace(microsecond=0)

    messages = [
        message(
            content,
            broker_ts=random_broker_ts(content),
            topic=choose(["orders", "cart_events", "page_views"]),
            partition_no=choose([0, 0, 1]),
        )
        for content in topic_events + malformed_payloads
    ]
    messages.sort(key=lambda row: row["broker_ts"])
    for i, row in enumerate(messages):
        row["offset_no"] = 2**16 - 500 + i

    def make_minute_window(start: datetime) -> dict:
        return {"start_ts": start, "end_ts": start + timedelta(minutes=1)}

    batch_ids = [0, 3, 4, 9, 2**33]
    amounts = [None, -1.0, 5.5, 5.500000000000001, 80.0]
    return {
        "shop_events": make_edge_case_events(seed + 2, 1500, history_days)
        + shared_events[:-30],
        "topic_messages": messages,
        "minute_sales_log": [
            {
                "batch_id": choose(batch_ids),
                "minute_window": make_minute_window(
                    naive_ts(f"02:{choose(range(10, 40))}", "2025-03-09")
                ),
                "total_sales": choose(amounts),
                "total_orders": choose([1, 2]),
            }
            for _ in range(150)
        ],
        "avg_ticket_log": [
            {
                "batch_id": choose(batch_ids),
                "user_id": choose(["7", "07", "7 ", "", *"abcdefgh"]),
                "avg_ticket": choose(amounts),
            }
            for _ in range(60)
        ],
        "category_views_log": [
            {
                "batch_id": batch_id,
                "category": category,
                "views_count": 50 - batch_id % 7,
            }
            for category in ["Toys", "toys", "", None]
            for batch_id in [choose(batch_ids) for _ in range(4)]
        ],
    }
