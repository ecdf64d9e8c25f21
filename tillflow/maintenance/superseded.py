"""Clean up files superseded by committed transactions and not needed for reads or recovery."""

import re
from collections.abc import Iterable
from typing import NamedTuple

from tillflow.storage.folder import Folder
from tillflow.storage.plain import SUPERSEDED, PlainTable

_SPARK_PART_FILE_PATTERN = re.compile(r"([0-9a-f]+-)?part-\d+-[0-9a-f-]{36}.*\.parquet")


class SupersededFile(NamedTuple):
    """A superseded file and its original path within the table."""

    file: Folder
    former_path: str
    size: int

    @property
    def may_be_deleted(self) -> bool:
        """Whether this is a Spark part file. Other files are of unknown origin and must be kept."""
        return _SPARK_PART_FILE_PATTERN.fullmatch(self.file.name) is not None


def list_superseded_files(table: PlainTable) -> list[SupersededFile]:
    table.settle()
    folder = table.folder / SUPERSEDED
    file_sizes = folder.files().items()
    return [
        SupersededFile(folder / name, name.partition("/")[2], size)
        for name, size in file_sizes
    ]


def delete_current_run_files(files: Iterable[SupersededFile]) -> list[SupersededFile]:
    """Delete and return the part files written by this run. All others are left to the operator."""
    current_run_files = [
        entry for entry in files if entry.may_be_deleted and entry.file.is_own()
    ]
    for entry in current_run_files:
        entry.file.discard()
    return current_run_files
