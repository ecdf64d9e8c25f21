"""Write web pages as WARC archives and read archives of any size in parallel."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    regexp_extract,
    sequence,
    sha2,
    unhex,
)

from tillflow.llm import warc_format
from tillflow.llm.files import creating, open_input_file
from tillflow.llm.tasks import (
    Columns,
    Row,
    batch_rows,
    map_partitions,
    iter_rows,
    materialize,
)
from tillflow.operators.joins import lookup_join
from tillflow.operators.rows import hash_repartition
from tillflow.storage.folder import Folder

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, "
    "url string, captured_at string, payload binary, payload_bytes long, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_warc(pages: DataFrame, path: str, captured_at: datetime | None = None) -> int:
    """Archive ``page_id``, ``url`` and ``html`` in a new directory and return the record count.

    Every row becomes a record, including duplicates. Payloads are deduplicated: the page with the
    smallest id is written as a response, and the others as revisit records that reference it and
    have no payload. Null html becomes an empty payload, a null URL becomes ``about:blank``, and
    invalid URL characters are percent-encoded. The directory must not exist yet and is published
    only after all files are fully written.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = hashed_pages.groupBy("content").agg(
        F.min("page_id").alias("original_id"),
        min_by("url", "page_id").alias("original_url"),
        count("*").alias("copies"),
    )
    duplicate_groups = materialize(originals.where(col("copies") > 1).drop("copies"))
    annotated_pages = lookup_join(
        hashed_pages, duplicate_groups, ["content"], "left"
    ).drop("content")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Folder(pages.sparkSession, path).appearing() as staging_dir:
        write_partition = partial(
            _write_file, staging_dir.create().uri, uuid.uuid4().hex, date
        )
        record_counts = map_partitions(annotated_pages, write_partition, "records long")
        return record_counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read all ``*.warc.gz`` files under a path into a DataFrame with ``RECORD_SCHEMA``.

    No index is needed. Each file is split into byte ranges; a task scans its split for the gzip
    magic bytes, validates candidates by decoding them, and reads the records that start in it. The
    payload is the record block without any HTTP headers. Size and digest are computed from the
    payload, except for revisit records, which have none and report the original's values. A corrupt
    file fails the job.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(path).select("path", "length").where(col("length") > 0)
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = hash_repartition(files.withColumn("start", explode(start_offsets)))
    return map_partitions(splits, partial(_read_splits, split_bytes), RECORD_SCHEMA)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_warc``."""
    return regexp_extract(record_id, r"^<urn:page:\w+:(-?\d+)>$", 1).try_cast("long")


def _write_file(
    folder: str, crawl: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    record_count = 0
    with creating(
        folder, f"pages-{TaskContext.get().partitionId():07d}.warc.gz"
    ) as file:
        for batch in chain([first_batch], batches):
            file.write(
                b"".join(
                    _build_page_member(crawl, date, **page)
                    for page in batch.to_pylist()
                )
            )
            record_count += batch.num_rows
    yield {"records": [record_count]}


def _build_page_member(
    crawl: str,
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{crawl}:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{crawl}:{original_id}>",
            "WARC-Refers-To-Target-URI": quote(original_url, _URL_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return warc_format.build_gzip_member(headers, block)


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def read_split(path: str, length: int, start: int) -> Iterator[Row]:
        end = start + split_bytes
        try:
            with open_input_file(quote(path, "/:@")) as file:
                for record in warc_format.read_records_in_range(
                    file, length, start, end
                ):
                    yield _record_to_row(path, record)
        except warc_format.CorruptArchiveError as error:
            error.add_note(f"in {path}")
            raise

    return batch_rows(
        row for split in iter_rows(batches) for row in read_split(**split)
    )


def _record_to_row(path: str, record: warc_format.Record) -> Row:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.parse_message(payload)
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
        digest = headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
    else:
        size = len(payload)
        digest = warc_format.payload_digest(payload)
    return {
        "file": path,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
