"""Operation history and version assignment for a source table."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from freshjoin.errors import OutOfDateError
from freshjoin.sources.folder import Folder
from freshjoin.sources.journal import Entry, Journal

FIRST_CHANGE_VERSION = 2
HISTORY_COLUMNS = (
    "step int, operation string, version bigint, delivery int, inserted bigint, updated bigint, "
    "deleted bigint, rows_after bigint, completed_at timestamp"
)
INITIAL_STATE = {
    "rows_after": 0,
    "last_version": None,
    "last_delivery": None,
    "last_run": 0,
}


class Version(NamedTuple):
    """A version number, the delivery it applies, and the run that ingested its raw rows."""

    number: int
    delivery: int | None = None
    run: int | None = None


class History:
    """An append-only log with one entry per completed operation."""

    def __init__(self, folder: Folder):
        self._journal = Journal(folder)

    def read(self) -> DataFrame:
        """Return all operations since the initial load. The ``step`` column gives their order."""
        return self._journal.read(HISTORY_COLUMNS)

    def newest_first(self) -> Iterator[Entry]:
        """Iterate over entries from the latest operation back to the initial load."""
        return self._journal.newest_first()

    def is_empty(self) -> bool:
        """Return True if no operation has completed, including the initial load."""
        return not self._journal.count()

    def lacks(self, version: Version) -> bool:
        """Return whether ``version`` is newer than every recorded version."""
        last_version = self._last()["last_version"]
        return last_version is None or version.number > last_version

    @property
    def rows(self) -> int:
        """The table's row count after the latest operation."""
        return self._last()["rows_after"]

    def sizes_after(self, deliveries: Sequence[int]) -> dict[int, int]:
        """Return the table's row count after each delivery.

        An unrecorded delivery falls back to the preceding delivery, or to the initial load.
        """
        row_counts = {}
        pending = sorted(deliveries)
        entry = INITIAL_STATE
        for entry in takewhile(lambda _: pending, self.newest_first()):
            while (
                pending
                and entry["delivery"] is not None
                and entry["delivery"] <= pending[-1]
            ):
                row_counts[pending.pop()] = entry["rows_after"]
        return row_counts | dict.fromkeys(pending, entry["rows_after"])

    def raw_upserts(self, since_delivery: int | None = None) -> list[Entry]:
        """Return entries that upserted raw rows, optionally from ``since_delivery`` (inclusive)."""

        def is_in_range(delivery: int | None) -> bool:
            return delivery is not None and (
                since_delivery is None or delivery >= since_delivery
            )

        entries = takewhile(
            lambda entry: is_in_range(entry["last_delivery"]), self.newest_first()
        )
        return [
            entry
            for entry in entries
            if entry["run"] and is_in_range(entry["delivery"])
        ]

    def number(
        self, delivery: int | None = None, after: int | None = None
    ) -> list[Version]:
        """Assign a single version, greater than ``after``, to a whole batch.

        Returns an empty list if the delivery was already applied. An out-of-order delivery raises
        ``OutOfDateError``: without row numbers, its current rows cannot be told from stale ones.
        """
        latest = self._last()
        used_versions = [
            number for number in (latest["last_version"], after) if number is not None
        ]
        if delivery is None:
            return [
                Version(
                    max(used_versions) + 1 if used_versions else FIRST_CHANGE_VERSION
                )
            ]
        if latest["last_delivery"] is None or delivery > latest["last_delivery"]:
            return [Version(max([delivery - 1, *used_versions]) + 1, delivery)]
        if any(entry["delivery"] == delivery for entry in self.newest_first()):
            return []
        raise OutOfDateError(
            f"delivery {delivery} comes after {latest['last_delivery']}"
        )

    def number_run(self, deliveries: Sequence[int]) -> list[Version]:
        """Assign versions to a run of raw deliveries, given in ascending order.

        Each version is the delivery number or the next available version, whichever is greater.
        """
        latest, versions = self._last(), []
        number = latest["last_version"]
        for delivery in deliveries:
            number = delivery if number is None else max(delivery, number + 1)
            versions.append(Version(number, delivery, latest["last_run"] + 1))
        return versions

    def record(
        self, operation: str, version: Version | None = None, **metadata: object
    ) -> None:
        """Record a completed operation and its ``inserted``, ``updated`` and ``deleted`` counts."""
        latest, (number, delivery, run) = self._last(), version or (None, None, None)
        deliveries = [d for d in (latest["last_delivery"], delivery) if d is not None]
        entry = {
            "operation": operation,
            "inserted": 0,
            "updated": 0,
            "deleted": 0,
            **metadata,
        }
        entry.update(
            version=number,
            delivery=delivery,
            run=run,
            rows_after=latest["rows_after"] + entry["inserted"] - entry["deleted"],
            last_version=latest["last_version"] if number is None else number,
            last_delivery=max(deliveries, default=None),
            last_run=run or latest["last_run"],
            completed_at=datetime.now(UTC).isoformat(),
        )
        self._journal.append(entry)

    def _last(self) -> Entry:
        return self._journal.last() or INITIAL_STATE
