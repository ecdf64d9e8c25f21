"""Test full and random-access reads of token files against the tokenizers library."""

import io
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tillflow.llm import addressable_codes, queries, token_files, tokenizer


def reference_token_ids(texts, tokenizer_name=queries.WORD_TOKENIZER):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def expected_documents(rows):
    rows = sorted(rows, key=lambda row: (row[0], row[1] or ""))
    token_arrays = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids(text for _, text in rows)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, token_arrays)
    ]


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 5000])
@pytest.mark.parametrize("bits", [0, 1, 16, 32])
def test_codes_round_trip_with_bounded_bytes_per_lookup(count, bits):
    rng = np.random.default_rng(count)
    shifts = rng.integers(0, bits + 1, count)
    values = (rng.integers(0, 1 << bits, count) >> shifts).astype(np.uint32)
    file = CountingFile(b"pad" + addressable_codes.encode(values))
    codes = addressable_codes.AddressableCodes(file, 3)
    assert codes.decode().tolist() == values.tolist()
    file.bytes_read = 0
    assert list(codes) == values.tolist()
    assert file.bytes_read <= 77 * count * len(
        addressable_codes.find_optimal_widths(values)
    )


def test_mostly_small_values_encode_compactly():
    values = np.array([3] * 9900 + [60_000] * 100, np.uint32)
    assert addressable_codes.find_optimal_widths(values) == (2, 14)
    assert len(addressable_codes.encode(values)) < 4300


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_even_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 300)
    rng = random.Random(6)
    alphabet = [*"aeS's1.  \n\t\x0b\x1f\x85\xa0\u0301Σİ日", "<|endoftext|>"]
    encoder = tokenizer.BatchTokenizer(get_tokenizer_path(name))
    fuzzed_batches = [
        ["".join(rng.choices(alphabet, k=20)) for _ in range(60)] for _ in range(4)
    ]
    for texts in [[None], *fuzzed_batches, EDGE_CASE_TEXTS]:
        expected, batch = reference_token_ids(texts, name), pa.array(texts, pa.string())
        assert [ids.tolist() for ids in encoder.encode(batch)] == expected
        assert encoder.count(batch).tolist() == list(map(len, expected))


def test_edge_case_documents_are_stored_in_order_and_support_random_access(spark, root):
    rows = [(50 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3, "b"), (3, "a"), (3, "a")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "left out")]), "start", "shard"
    )
    token_files.write_tokens(
        docs_df, root, get_tokenizer_path(queries.WORD_TOKENIZER), 2, shard_tokens=9
    )
    Path(root, "shards", "00000000-00000000-of-a-lost-attempt.dac").write_bytes(b"")

    expected = expected_documents(rows)
    assert_rows_equal(token_files.read_documents(spark, root), expected)
    ids = np.frombuffer(b"".join(row[-1] for row in expected), "<u4").tolist()
    valid_positions = [*range(0, len(ids), 97), 0, len(ids) - 1]
    positions_df = table(
        spark, zip([*valid_positions, -1, len(ids), None]), position=pa.int64()
    )
    assert_rows_equal(
        token_files.lookup_tokens(positions_df, root),
        [(pos, ids[pos]) for pos in valid_positions],
    )


def test_empty_input_produces_empty_sequence(spark, root):
    token_files.write_tokens(
        make_documents_df(spark, []),
        root,
        get_tokenizer_path(queries.WORD_TOKENIZER),
        2,
    )
    assert collect_rows(token_files.read_documents(spark, root)) == []


def test_query_checksums_match_reference_token_ids(spark, sample_dir):
    reference_docs = expected_documents(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [(*row[:-1], zlib.crc32(row[-1])) for row in reference_docs]
    assert_rows_equal(queries.stored_token_ids(spark, sample_dir), expected)
