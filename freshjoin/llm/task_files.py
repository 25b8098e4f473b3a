"""Direct file I/O from tasks, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location in ``Folder.qualified`` format."""
    scheme, _, path = location.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    )


class SpillFolder:
    """Temporary folder for one task attempt's sequential spill files, deleted on context exit.

    Attempts never share a file, so a retried or speculative task simply starts again.
    """

    def __init__(self, parent: str):
        self._files, parent_path = resolve_filesystem(parent)
        self._path = f"{parent_path}/attempt_{uuid.uuid4().hex}"

    def __enter__(self) -> SpillFolder:
        self._files.create_dir(self._path)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete_dir(self._path)

    def spill(
        self, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Eagerly write all batches to a new file.

        Returns an iterator that reads them back once and then deletes the file.
        """
        path = f"{self._path}/{uuid.uuid4().hex}.arrows"
        with self._files.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as out:
            for batch in batches:
                out.write_batch(batch)
        return self._consume(path)

    def _consume(self, path: str) -> Iterator[pa.RecordBatch]:
        with self._files.open_input_stream(path) as source:
            yield from pa.ipc.open_stream(source)
        self._files.delete_file(path)
