"""Test the relational encoder against the SentencePiece library."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tillflow.llm import lattice, queries
from tillflow.llm.piece_model import PieceModel

# Protobuf fields appended to a model file to override its algorithm or whitespace handling.
UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(queries.PIECE_MODEL))


def make_fuzz_texts(model, count):
    rng = random.Random(11)
    pieces = [*model.ids]
    piece_texts = ("".join(rng.choices(pieces, k=4)) for _ in range(count))
    char_texts = (
        "".join(rng.choices("aab e-=.", k=rng.randint(1, 40))) for _ in range(count)
    )
    return [
        *piece_texts,
        *char_texts,
        *(" " * num_spaces + "a" for num_spaces in range(40)),
        "▁a ▁",
        "𒀀𒀀",
    ]


@pytest.mark.parametrize(
    ("override", "common"), [(b"", 50), (REMOVE_EXTRA_WHITESPACE_OVERRIDE, 0)]
)
def test_bpe_ids_match_sentencepiece(spark, model, tmp_path, override, common):
    Path(path := tmp_path / "model").write_bytes(model.content + override)
    processor = SentencePieceProcessor(model_file=str(path))
    rows = [
        *enumerate(EDGE_CASE_TEXTS + make_fuzz_texts(model, 2000)),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "others", "all", "ids"
    )
    encoded_df = lattice.encode(docs, PieceModel.load(path), common)
    assert encoded_df.columns == ["doc_id", "others", "all", "ids"]
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, "clash", "clash", processor.encode(text or ""))
            for doc_id, text in rows
        ],
    )


def test_unigram_selects_highest_scoring_segmentation(spark, model, tmp_path):
    @cache
    def best_score(text):
        prefixes = (text[:n] for n in range(1, len(text) + 1) if text[:n] in model.ids)
        scores = (
            model.scores[model.ids[prefix]] + best_score(text[len(prefix) :])
            for prefix in prefixes
        )
        return max(scores, default=0)

    Path(path := tmp_path / "model").write_bytes(model.content + UNIGRAM_OVERRIDE)
    texts = [
        text for text in make_fuzz_texts(model, 500) if set(text) <= model.ids.keys()
    ]
    ids_by_doc = dict(
        collect_rows(
            lattice.encode(
                make_documents_df(spark, enumerate(texts)), PieceModel.load(path)
            )
        )
    )
    for doc_id, text in enumerate(texts):
        assert (
            "".join(model.pieces[piece_id] for piece_id in ids_by_doc[doc_id])
            == f" {text}"
        )
        assert sum(
            model.scores[piece_id] for piece_id in ids_by_doc[doc_id]
        ) == best_score(f" {text}")


def test_texts_round_trip_including_very_long_words(spark, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    rows = list(enumerate([*EDGE_CASE_TEXTS, "1é" + "ée" * 30_000, " " * 5000 + "a"]))
    decoded_df = lattice.decode(
        lattice.encode(make_documents_df(spark, rows), model), model
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows],
    )


def test_encodes_input_with_only_text_column(spark, model):
    texts_df = make_documents_df(spark, [(1, "word"), (2, None)]).select("text")
    assert_rows_equal(lattice.encode(texts_df, model), [([model.ids[" word"]],), ([],)])


def test_decodes_null_control_and_invalid_ids(spark, model):
    word_id = model.ids[" word"]
    lead_byte_id = model.byte_ids["C3"]
    rows = [
        (None,),
        ([],),
        ([1, word_id, word_id, 2],),
        ([lead_byte_id],),
        ([word_id, -1, 10**6, None],),
    ]
    decoded_df = lattice.decode(
        table(spark, rows, ids=pa.list_(pa.int32())), model
    ).drop("ids")
    assert_rows_equal(
        decoded_df, [("",), ("",), ("word word",), ("\ufffd",), ("word" + " ⁇ " * 3,)]
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_rows(
            lattice.decode(lattice.encode(make_documents_df(spark, []), model), model)
        )
        == []
    )


def test_query_ids_match_sentencepiece(spark, model, sample_dir):
    processor = SentencePieceProcessor(model_proto=model.content)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(ids := processor.encode(text)), ids, True) for doc_id, text in rows
    ]
    assert_rows_equal(queries.encode_sentencepiece_ids(spark, sample_dir), expected)
