"""Progress tracking for the change feed on one side of a view."""

from freshjoin.errors import OutOfDateError
from freshjoin.sources.folder import Folder
from freshjoin.sources.journal import Journal


class StreamProgress:
    """A streaming checkpoint (the source of truth for pending data) and logs of completed work."""

    def __init__(self, folder: Folder):
        self.checkpoint = folder / "stream"
        self.runs = Journal(folder / "runs")
        self.rounds = Journal(folder / "rounds")
        self.days = Journal(folder / "days")
        self._start = Journal(folder / "start")

    @property
    def last_started(self) -> float | None:
        """The start time of the last run that drained the feed, in Unix epoch seconds."""
        return (self.runs.last() or {}).get("started")

    def starting_version(self, requested_version: int | None) -> int | None:
        """Return the feed's starting version, which is permanently set by the first run.

        A request for a later version is ignored, since the checkpoint would treat the skipped rows
        as merged. An earlier version raises ``OutOfDateError``, as those rows were already skipped.
        """
        version = (
            self._start.last() or self._start.append({"version": requested_version})
        )["version"]
        if None not in (requested_version, version) and requested_version < version:
            raise OutOfDateError(
                f"the feed is read from version {version} on; repair the view"
            )
        return version
