"""Test WARC round trips, reading both whole files and byte-range splits."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tillflow.llm import queries, warc, warc_format


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_blocks_by_split(content, split_bytes):
    file, size = io.BytesIO(content), len(content)
    return [
        record.block
        for start in range(0, size, split_bytes)
        for record in warc_format.read_records_in_range(
            file, size, start, start + split_bytes
        )
    ]


def make_archive(blocks, level=6):
    return b"".join(
        warc_format.build_gzip_member({"WARC-Type": "resource"}, block, level)
        for block in blocks
    )


@pytest.mark.parametrize("split_bytes", [1, 97, 5000, 10**9])
def test_each_record_is_read_once_when_payloads_contain_nested_archives(split_bytes):
    rng = random.Random(4)
    nested_archive = make_archive(rng.randbytes(9000) for _ in range(10))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        gzip.compress(b"WARC/1.1\r\n"),
        b"last",
    ]
    assert read_blocks_by_split(make_archive(blocks, level=0), split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [700, 40_000, 10**9])
@pytest.mark.parametrize("at", [0, 5, 100_000, 199_000])
def test_corrupt_or_truncated_archive_raises(split_bytes, at):
    # The archive is corrupted on purpose.
    rng = random.Random(5)
    content = make_archive(rng.randbytes(2000) for _ in range(100))
    with pytest.raises(warc_format.CorruptArchiveError):
        read_blocks_by_split(content[:at] + content[at + 40 :], split_bytes)
    with pytest.raises(warc_format.CorruptArchiveError):
        read_blocks_by_split(content[: at + 40], split_bytes)


def test_edge_case_pages_round_trip_with_duplicates_as_revisit_records(spark, root):
    rows = [
        (100 - i, f"http://example.com/{i}", html)
        for i, html in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [(-1, "http://é.example/a b\r\nWARC-Type: x", "a\r\n\r\nb")]
    rows += [(7, None, "z"), (7, None, "z"), (None, None, "z"), (None, None, "no id")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "content", "payload", "original_id"
    )
    assert warc.write_warc(pages_df, root) == len(rows)

    def expected_row(page_id, _, html):
        payload = (html or "").encode()
        same_payload_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        record_fields = ("response", None, payload)
        if same_payload_ids and min(same_payload_ids) != page_id:
            record_fields = ("revisit", min(same_payload_ids), None)
        return page_id, *record_fields, len(payload), sha1_base32(payload)

    records_df = warc.read_warc(spark, root, split_bytes=300)
    result_df = records_df.select(
        warc.parse_page_id("record_id"),
        "record_type",
        warc.parse_page_id("refers_to"),
        *("payload", "payload_bytes", "payload_digest"),
    )
    assert_rows_equal(result_df, [expected_row(*row) for row in rows])
    urls = {url for (url,) in collect_rows(records_df.select("url"))}
    assert {"about:blank", "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x"} < urls
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(root).iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, root)


def test_empty_input_produces_no_records(spark, root):
    assert warc.write_warc(make_pages_df(spark, []), root) == 0
    assert collect_rows(warc.read_warc(spark, root)) == []


def test_query_returns_payload_size_and_digest_for_every_page(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), sha1_base32(html.encode()))
        for page_id, html in pages
    ]
    result_df = queries.archived_pages(spark, sample_dir)
    assert_rows_equal(
        result_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )
