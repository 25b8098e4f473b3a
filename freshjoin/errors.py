"""Exceptions raised when a job rejects its input."""


class FreshJoinError(Exception):
    """Base class for all freshjoin exceptions."""


class InvalidRowsError(FreshJoinError):
    """Rows have a null key, a duplicate key or a value incompatible with its column type."""


class SchemaMismatchError(FreshJoinError):
    """A column is missing, or two sides of a join have a payload column with the same name."""


class InvalidJoinError(FreshJoinError):
    """A side or join column is unknown, or the join cannot be maintained incrementally by key."""


class AlreadyExistsError(FreshJoinError):
    """A folder or table already exists and must not be overwritten."""


class NotLoadedError(FreshJoinError):
    """A folder does not contain a completed full load."""


class OutOfDateError(FreshJoinError):
    """The operation is stale relative to the stored state and would lose or reorder changes."""


class ConfigurationError(FreshJoinError):
    """The session or a table is not configured for the requested job."""


class DamagedTableError(FreshJoinError):
    """A merge was interrupted while replacing files, so reads of the table could miss rows."""
