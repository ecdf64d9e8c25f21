"""Encode WARC 1.1 records, one per gzip member, and locate them from any file offset."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from tillflow.llm.files import read_at

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_MAX_STORED_BLOCK_BYTES = 65535
_CHUNK_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an expected record is missing, truncated or malformed."""


class Record(NamedTuple):
    """A record whose gzip member spans ``offset`` to ``end``. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a message in the format shared by WARC records and HTTP messages."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(content: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = content.partition(_BLANK_LINE)
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def build_gzip_member(
    headers: Mapping[str, object], block: bytes, level: int = 6
) -> bytes:
    """Serialize and compress one WARC record as a gzip member."""
    record = build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WINDOW)


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, end: int
) -> Iterator[Record]:
    """Yield the records that start in a byte range, even if they extend past its end.

    A final check confirms that the next range will recognise the next record. Reading all ranges
    of a file therefore yields each record exactly once or raises ``CorruptArchiveError``.
    """
    boundaries = (
        pos
        for pos in _find_magic_offsets(file, start, end)
        if _is_record_boundary(file, file_size, pos)
    )
    offset = next(boundaries, None) if start else 0
    if offset is None:
        return
    while offset < min(end, file_size):
        yield (record := _read_record_at(file, offset))
        offset = record.end
    if not _is_record_boundary(file, file_size, offset):
        raise CorruptArchiveError(f"a record shortly after byte {offset} is damaged")


def _find_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _CHUNK_BYTES):
        chunk = read_at(
            file,
            chunk_start,
            min(_CHUNK_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1,
        )
        pos = -1
        while (pos := chunk.find(_GZIP_MAGIC, pos + 1)) >= 0:
            yield chunk_start + pos


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether ``offset`` is a top-level record boundary.

    A payload may be a nested archive, whose members deflate copies verbatim into stored blocks.
    Stored blocks have a maximum size, so a longer run of contiguous records cannot be nested.
    """
    next_offset = offset
    try:
        while (
            next_offset < file_size and next_offset - offset <= _MAX_STORED_BLOCK_BYTES
        ):
            next_offset = _read_record_at(file, next_offset).end
    except CorruptArchiveError:
        return False
    return True


def _read_record_at(file: BinaryIO, offset: int) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    file.seek(offset)
    end = offset
    try:
        while (
            not decompressor.eof
            and b"WARC/".startswith(content[:5])
            and (data := file.read(_CHUNK_BYTES))
        ):
            content += decompressor.decompress(data)
            end += len(data) - len(decompressor.unused_data)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {offset}") from error
    headers, body = parse_message(bytes(content))
    block = body[: -len(_BLANK_LINE)]
    content_length = headers.get("content-length", "")
    is_complete = (
        decompressor.eof and content.startswith(b"WARC/") and body.endswith(_BLANK_LINE)
    )
    if not (
        is_complete and content_length.isdecimal() and int(content_length) == len(block)
    ):
        raise CorruptArchiveError(
            f"the member at byte {offset} is not one whole WARC record"
        )
    return Record(offset, end, headers, block)
