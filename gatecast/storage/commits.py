"""Atomic commits for output directories.

Output is written to a new ``part=<id>`` directory, then committed with an empty marker file. An
interrupted run leaves no marker, so readers never see its files and the next run starts from
scratch. Nothing is overwritten or deleted, so existing readers are unaffected.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from gatecast.storage import files

PART = "part"
_COMMITS_DIR = "_commits"
_PART_NAME_LENGTH = 12


class Part(NamedTuple):
    """A committed directory. It supersedes the earlier parts numbered ``first`` and above."""

    number: int
    token: str
    first: int

    @property
    def id(self) -> str:
        """The part ID. IDs sort in commit order."""
        return f"{self.number:010d}-{self.token}"

    @property
    def content(self) -> str:
        """An ID for the table's logical content as of this commit, unchanged by compaction."""
        return self.token[:_PART_NAME_LENGTH]


class CommitLog:
    """The log of parts committed under one path. Concurrent writers may only append parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, part: Part) -> str:
        return f"{self.path}/{PART}={part.id}"

    def history(self) -> list[Part]:
        """Return all committed parts, oldest first."""
        names = files.list_names(self.spark, f"{self.path}/{_COMMITS_DIR}")
        markers = (name.split("-") for name in names if name[0].isdigit())
        return [
            Part(int(number), token, int(first)) for number, token, first in markers
        ]

    def current(self) -> list[Part]:
        """Return the parts that have not been superseded, oldest first."""
        parts: list[Part] = []
        for part in self.history():
            while part.first < part.number and parts and parts[-1].number >= part.first:
                parts.pop()
            parts.append(part)
        return parts

    @contextmanager
    def commit(
        self, supersede_from: int | None = None, content_id: str = ""
    ) -> Iterator[Part]:
        """Yield a new part to write to, and commit it if the block succeeds.

        A part that only rewrites existing parts should reuse their ``content_id``.
        """
        number = max((part.number for part in self.history()), default=0) + 1
        first = number if supersede_from is None else supersede_from
        part = Part(
            number,
            content_id + uuid.uuid4().hex[: 2 * _PART_NAME_LENGTH - len(content_id)],
            first,
        )
        yield part
        files.create(self.spark, self._marker(part))

    def obsolete_paths(self) -> list[str]:
        """List superseded and uncommitted output, safe to delete while no job uses this path."""
        current_parts = self.current()
        names = files.list_names(self.spark, self.path)
        part_dirs = {
            f"{self.path}/{name}" for name in names if name.startswith(f"{PART}=")
        }
        part_dirs -= set(map(self.folder, current_parts))
        return [
            *(self._marker(p) for p in self.history() if p not in current_parts),
            *sorted(part_dirs),
        ]

    def _marker(self, part: Part) -> str:
        return f"{self.path}/{_COMMITS_DIR}/{part.id}-{part.first}"
