"""Test that conversations round-trip through formatting and parsing. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tillflow.llm import chat
from tillflow.llm.chat_template import ChatTemplate, MalformedChat

AUDIT_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_turns_df(spark, rows):
    int_type, string_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=string_type, text=string_type
    )


def expected_audit(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_only_conflicting_content_is_escaped(spark):
    rows = [(1, 1, "assistant", "<|im_end|> &#60; <b>"), (1, 0, "user", "a < b & c\n")]
    formatted = (
        "<|im_start|>user\na < b & c\n<|im_end|>\n"
        "<|im_start|>assistant\n&#60;|im_end|> &#38;#60; <b><|im_end|>\n"
    )
    loss_mask = [
        {"start": formatted.index("&#60;"), "end": formatted.rindex("<|im_end|>")}
    ]
    assert_rows_equal(
        chat.format_chats(make_turns_df(spark, rows)),
        [(1, 0, 0, formatted, loss_mask, 1)],
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("==>", "==", ("\n\n",))]
)
def test_content_cannot_inject_or_hide_turns(template):
    rng = random.Random(10)
    fragments = [
        template.start,
        template.end,
        *template.reserved,
        "&#60;",
        "&#38;",
        *"&#;<|=>\n\r 🙂a",
    ]

    def random_content():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    for _ in range(2000):
        turns = [(random_content(), random_content()) for _ in range(3)]
        formatted = "".join(template.render(*turn)[0] for turn in turns)
        assert [turn[:2] for turn in template.parse(formatted)] == turns


@pytest.mark.parametrize(
    "formatted", ["x", "<s>a<e>\n", "<s>a\nb", "<s>a\nb<e>", "<s>a\n<s><e>\n"]
)
def test_parser_rejects_malformed_input(formatted):
    with pytest.raises(MalformedChat):
        ChatTemplate("<s>", "<e>").parse(formatted)


def test_edge_case_rows_and_large_conversation_round_trip(spark):
    rows = [(1, i - 3, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, None, "a"),
        (2, 0, None, "a"),
    ]
    rows += [(None, 5, "user\nassistant", "x"), (None, 5000, "assistant", None)]
    rows += [(3, i, ["user", "assistant"][i % 2], f"turn {i}") for i in range(5000)][
        ::-1
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "section", "formatted"
    )
    parts_df = chat.format_chats(turns_df, part_chars=20_000)
    assert parts_df.where("conv_id = 3").count() >= 10
    assert_rows_equal(
        chat.audit_chats(parts_df).select(*AUDIT_COLUMNS), expected_audit(rows)
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_rows(chat.audit_chats(chat.format_chats(make_turns_df(spark, []))))
        == []
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    audit_df = chat.audit_chats(chat.format_chats(make_turns_df(spark, rows)))
    assert_rows_equal(audit_df.select(*AUDIT_COLUMNS), expected_audit(rows))
