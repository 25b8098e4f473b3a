"""Metadata persisted across Spark sessions: settings, operation history and run logs."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

from freshjoin.sources.folder import Folder

Entry = dict[str, Any]


class Journal:
    """An append-only log stored as sequentially numbered, single-line JSON files."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._counted = 0

    def count(self) -> int:
        """Count entries by exponential search from the cached count, avoiding a file listing."""
        last_step, stride = self._counted, 1
        while self._has(last_step + stride):
            last_step, stride = last_step + stride, 2 * stride
        while stride := stride // 2:
            last_step += stride if self._has(last_step + stride) else 0
        self._counted = last_step
        return last_step

    def append(self, entry: Entry) -> Entry:
        """Append an entry and return it with its 1-based sequence number in ``step``."""
        entry = {**entry, "step": self.count() + 1}
        self.folder.add_text(_file_name(entry["step"]), json.dumps(entry) + "\n")
        self._counted = entry["step"]
        return entry

    def newest_first(self) -> Iterator[Entry]:
        """Lazily yield entries from newest to oldest."""
        for step in range(self.count(), 0, -1):
            yield json.loads(self.folder.read_text(_file_name(step)))

    def last(self) -> Entry | None:
        """Return the latest entry, or None if the journal is empty."""
        return next(self.newest_first(), None)

    def read(self, schema_ddl: str) -> DataFrame:
        """Read all entries as a DataFrame with the given DDL schema. Missing fields are null."""
        return self.folder.spark.read.schema(schema_ddl).json(
            self.folder.create().pattern
        )

    def _has(self, step: int) -> bool:
        return (self.folder / _file_name(step)).exists()


def _file_name(step: int) -> str:
    return f"{step:010d}.json"
