"""Files that tasks write and read themselves, on any file system that Arrow can reach."""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem


@contextmanager
def creating(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write under a hidden name of this attempt's own, and give the file its name when it is whole.

    A task that is run again replaces the file of its earlier attempt.
    """
    system, folder = FileSystem.from_uri(folder_uri)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = system.open_output_stream(draft, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        system.delete_file(draft)
        raise
    system.move(draft, f"{folder}/{name}")


def open_input_file(uri: str, buffer_bytes: int = 1 << 20) -> BinaryIO:
    """A file for reading at any offset."""
    system, path = FileSystem.from_uri(uri)
    return io.BufferedReader(system.open_input_file(path), buffer_bytes)


def read_at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)
