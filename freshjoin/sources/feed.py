"""Change feeds stored as append-only Parquet datasets of row-level changes."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from freshjoin.errors import AlreadyExistsError, SchemaMismatchError
from freshjoin.functions.sql_text import long_array, quote
from freshjoin.operators.changes import CHANGE_TYPE, TIMESTAMP, VERSION
from freshjoin.sources.folder import PARQUET_OPTIONS, Folder
from freshjoin.sources.ranges import create_empty_df

log = logging.getLogger(__name__)

FEED_FIELDS = StructType(
    [
        StructField(CHANGE_TYPE, StringType()),
        StructField(VERSION, LongType()),
        StructField(TIMESTAMP, TimestampType()),
    ]
)
LAST_VERSION = "_last_version"


def feed_schema(row_schema: StructType) -> StructType:
    """Return the table schema extended with the change feed metadata columns."""
    return StructType([*row_schema, *FEED_FIELDS])


def check_feed(location: Folder, row_schema: StructType) -> None:
    """Raise if the feed's files are missing expected columns, which Spark would read as nulls."""
    if location.is_file() or any(
        name[0] != "_" or "=" in name for name in location.names()
    ):
        if missing_cols := set(feed_schema(row_schema).names).difference(
            location.read().columns
        ):
            raise SchemaMismatchError(
                f"the feed in {location} lacks {sorted(missing_cols)}"
            )


class ChangeFeed:
    """A change feed exported to a directory or file by an external system.

    The feed may contain duplicate or late-arriving rows.
    """

    def __init__(self, location: Folder, schema: StructType | None = None):
        self.location = location
        self.schema = schema or location.read().schema

    def has_started(self) -> bool:
        """Return whether the feed location exists. It may be missing until the first export."""
        exists = self.location.exists()
        if not exists:
            log.warning("nothing has arrived at %s yet", self.location)
        return exists

    def read(self) -> DataFrame:
        """Read all available changes as a batch."""
        if not self.has_started():
            return create_empty_df(self.location.spark, self.schema)
        return self._own_columns(self.location.read(self.schema))

    def stream(
        self, starting_version: int | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream changes from ``starting_version`` (inclusive)."""
        stream_df = self._own_columns(
            self.location.stream(self.schema, files_per_batch)
        )
        return _filter_from_version(stream_df, starting_version)

    def _own_columns(self, df: DataFrame) -> DataFrame:
        """Drop extra columns that Spark infers from the exporter's partition directories."""
        return df.drop(*set(df.columns).difference(self.schema.names))


class PublishedFeed(ChangeFeed):
    """A change feed written by this library. Versions commit atomically, exactly once and in order.

    Each published batch is one partition directory, named after its last version, that Spark
    renames into place once all of its files are written.
    """

    def __init__(self, folder: Folder, row_schema: StructType):
        super().__init__(folder, feed_schema(row_schema))
        self._stored_schema = StructType(
            [*self.schema, StructField(LAST_VERSION, LongType())]
        )

    def read(self) -> DataFrame:
        """Read all published changes as a batch."""
        return self.location.create().read(self._stored_schema).drop(LAST_VERSION)

    def stream(
        self, starting_version: int | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream changes, ignoring ``files_per_batch`` so that no version spans micro-batches."""
        stream_df = self.location.create().stream(self._stored_schema)
        pruned_df = _filter_from_version(
            stream_df, starting_version, LAST_VERSION
        ).drop(LAST_VERSION)
        return _filter_from_version(pruned_df, starting_version)

    def last_version(self) -> int | None:
        """Return the latest published version, or None if the feed is empty."""
        return max(self.location.partitions(LAST_VERSION), default=None)

    def has(self, last_version: int) -> bool:
        """Return whether a batch ending at ``last_version`` has been published."""
        return self._folder_of(last_version).exists()

    def read_publication(self, last_version: int) -> DataFrame:
        """Read the batch ending at ``last_version``. The result is empty if it had no changes."""
        folder = self._folder_of(last_version)
        return (
            folder.read(self.schema) if folder.exists() else self.read().filter("false")
        )

    def publish(self, changes_df: DataFrame, versions: Sequence[int]) -> None:
        """Add commit timestamps to the changes and append them to the feed.

        ``versions`` must be ascending. They are stamped with the current time, a microsecond apart.
        """
        micros_expr = f"{time.time_ns() // 1000} + array_position({long_array(versions)}, {VERSION})"
        timestamped_df = changes_df.selectExpr(
            "*", f"timestamp_micros({micros_expr}) AS {TIMESTAMP}"
        )
        self.append(timestamped_df, versions[-1])

    def append(self, df: DataFrame, last_version: int) -> None:
        """Append changes that already have commit timestamps. Empty input publishes nothing."""
        if self.has(last_version):
            raise AlreadyExistsError(
                f"version {last_version} is already in {self.location}"
            )
        (
            df.selectExpr(
                *map(quote, self.schema.names), f"{last_version}L AS {LAST_VERSION}"
            )
            .write.mode("overwrite")
            .options(**PARQUET_OPTIONS)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LAST_VERSION)
            .parquet(self.location.path)
        )

    def _folder_of(self, last_version: int) -> Folder:
        return self.location / f"{LAST_VERSION}={last_version}"


def _filter_from_version(
    df: DataFrame, version: int | None, column: str = VERSION
) -> DataFrame:
    return df if version is None else df.filter(f"{column} >= {int(version)}")
