"""Repair and release quarantined messages whose only errors are known producer format issues."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, regexp_replace, timestamp_millis

from tillflow.events import is_valid
from tillflow.functions.json import parse_object, extract_integer_field
from tillflow.messages import POSITION_COLUMNS, decode, payload_text
from tillflow.storage.archives import COLUMNS, Archives, with_archive
from tillflow.storage.plain import PlainTable
from tillflow.storage.scratch import cached

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_MAX_MILLISECOND_DIGITS = 13


def repair_events(messages: DataFrame) -> DataFrame:
    """Apply three repairs and return the messages that decode to valid events.

    Unwraps single-object arrays, falls back to ``userId`` when ``user_id`` is missing, and parses
    numeric timestamps of up to 13 digits as epoch milliseconds.
    """
    unwrapped = regexp_replace(payload_text(), _JSON_ARRAY_PATTERN, "$1").cast("binary")
    decoded = decode(messages.select(*POSITION_COLUMNS, unwrapped.alias("payload")))
    fallback_user_id = parse_object(payload_text(), "struct<userId: string>", "userId")[
        "userId"
    ]
    epoch_millis = extract_integer_field(
        payload_text(), "timestamp", _MAX_MILLISECOND_DIGITS
    )
    repairs = {
        "user_id": coalesce("user_id", fallback_user_id),
        "event_ts": coalesce("event_ts", timestamp_millis(epoch_millis)),
    }
    return decoded.withColumns(repairs).where(is_valid())


def release(quarantined: DataFrame, archives: Archives, released: PlainTable) -> None:
    """Archive repairable messages that have not been released, and record them in ``released``.

    Both writes share a transaction, so each message stays quarantined or is archived exactly once.
    """
    archives.settle()
    events = with_archive(repair_events(get_unreleased_messages(quarantined, released)))
    with cached(
        events.select(*POSITION_COLUMNS, *COLUMNS)
    ) as events, archives.change() as transaction:
        transaction.add(archives.in_large_files(events.select(*COLUMNS)))
        transaction.add(events.hint("rebalance"), to=released)


def get_unreleased_messages(quarantined: DataFrame, released: PlainTable) -> DataFrame:
    """Return the quarantined messages that have not been released, with their original payloads."""
    if not released.exists():
        return quarantined
    return quarantined.join(released.read(), list(POSITION_COLUMNS), "left_anti")
