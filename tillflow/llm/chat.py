"""Format conversations for training, escaping content so it cannot inject or hide a turn."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit

from tillflow.llm.chat_template import ChatTemplate, MalformedChat
from tillflow.llm.tasks import Columns, Row, batch_rows, map_partitions, iter_rows

SECTION_TURNS = 1024
PART_CHARS = 1 << 20

_PARTS_SCHEMA = (
    "conv_id long, section long, part int, formatted string, "
    "loss_mask array<struct<start: int, end: int>>, n_escaped long"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_escaped long"
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` conversations.

    Each turn is escaped as needed to round-trip through the parser; ``n_escaped`` counts the turns
    that required escaping. ``loss_mask`` holds the code point spans of the trained roles' texts.

    A typical conversation produces one row. Longer ones are distributed across tasks in sections
    of ``SECTION_TURNS`` turn numbers and split at turn boundaries into parts of about
    ``part_chars`` characters. Concatenate the rows by ``section`` and ``part`` to get the full text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null id form a single conversation.
    """
    sectioned_df = turns.select(
        col("conv_id").cast("long"),
        expr(f"if(turn < 0, 0, bigint(turn) div {SECTION_TURNS})").alias("section"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        *sectioned_df.columns
    )
    format_partition = partial(
        _format_sections, template, frozenset(trained_roles), part_chars
    )
    return map_partitions(sorted_df.drop("turn"), format_partition, _PARTS_SCHEMA)


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute per-conversation counts and digests by parsing the formatted text.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text within the loss mask. Hashing is sequential, so all
    parts of a conversation stream through one task, which holds one batch in memory at a time.
    """

    def audit_conversation(conv_id: int | None, rows: Iterable[Row]) -> Row:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = dict.fromkeys(
            ("n_turns", "loss_chars", "formatted_chars", "n_escaped"), 0
        )
        for row in rows:
            for turn in template.parse(row["formatted"]):
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                counts["n_turns"] += 1
            for span in row["loss_mask"]:
                loss_text = template.unescape(
                    row["formatted"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
            counts["formatted_chars"] += len(row["formatted"])
            counts["n_escaped"] += row["n_escaped"]
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id} | counts | digests

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        return batch_rows(
            audit_conversation(*conversation) for conversation in conversations
        )

    sort_keys = "conv_id", asc_nulls_last("section"), "part"
    return map_partitions(
        parts.repartition("conv_id").sortWithinPartitions(*sort_keys),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _format_sections(
    template: ChatTemplate,
    trained: frozenset[str],
    part_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    sections = groupby(iter_rows(batches), itemgetter("conv_id", "section"))
    return batch_rows(
        {"conv_id": conv_id, "section": section, "part": part}
        | _format_turns(template, trained, turns)
        for (conv_id, section), rows in sections
        for part, turns in enumerate(_split_into_parts(rows, part_chars))
    )


def _split_into_parts(
    rows: Iterable[Row], part_chars: int
) -> Iterator[list[tuple[str, str]]]:
    turns, n_chars = [], 0
    for row in rows:
        if n_chars >= part_chars:
            yield turns
            turns, n_chars = [], 0
        turns.append((row["role"], row["text"]))
        n_chars += len(row["role"]) + len(row["text"]) + 32
    yield turns


def _format_turns(
    template: ChatTemplate, trained: frozenset[str], turns: list[tuple[str, str]]
) -> Row:
    rendered_turns = []
    loss_mask = []
    n_escaped = 0
    offset = 0
    for role, text in turns:
        rendered, turn = template.render(role, text)
        if role in trained:
            loss_mask.append({"start": offset + turn.start, "end": offset + turn.end})
        n_escaped += rendered[len(template.start) : turn.end] != f"{role}\n{text}"
        rendered_turns.append(rendered)
        offset += len(rendered)
    formatted = "".join(rendered_turns)
    if [turn[:2] for turn in template.parse(formatted)] != turns:
        raise MalformedChat("the turns change when they are joined")
    return {"formatted": formatted, "loss_mask": loss_mask, "n_escaped": n_escaped}
