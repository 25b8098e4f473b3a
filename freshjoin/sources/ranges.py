"""A Parquet dataset partitioned by range ID, with partition-level reads and overwrites.

Ranges are replaced using Spark's dynamic partition overwrite, which is not transactional. A marker
file records the ranges being replaced, so an interrupted write is always detected:

* With atomic directory renames, each range is left old, new or missing. Retrying the job handles
  the first two cases, and a missing range raises an error.
* Without them, a range may be partially written. The new rows are therefore first written to a
  plain Parquet staging copy, from which ``recover`` replays the overwrite.
"""

import json
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from freshjoin.concurrency import run_concurrently
from freshjoin.errors import DamagedTableError
from freshjoin.sources.folder import PARQUET_OPTIONS, Folder, unique_name

RANGE_COLUMN = "_range"
REPLACE_MARKER_FILE = "_replacing.json"
FILE_METADATA_FIELD = StructField(
    "_file", StructType().add("name", "string").add("size", "long")
)
# One existence check takes about as long as listing this many directories.
LISTED_PER_LOOKUP = 200


class RangeFolder:
    """Standard partitioned Parquet at ``<folder>/_range=<n>/*.parquet``, readable by any engine."""

    def __init__(
        self,
        folder: Folder,
        row_schema: StructType,
        n_ranges: int = 0,
        via_copy: bool = False,
    ):
        """``n_ranges`` estimates the range count. ``via_copy`` forces staged overwrites."""
        self.folder = folder
        self.schema = StructType(
            [*row_schema, StructField(RANGE_COLUMN, IntegerType())]
        )
        self._n_ranges = n_ranges
        self._via_copy = via_copy
        self._note = folder / REPLACE_MARKER_FILE

    def stored(self, ranges: Collection[int] | None = None) -> list[int]:
        """Return the sorted IDs of existing partitions, optionally limited to ``ranges``."""
        if ranges is not None and len(ranges) * LISTED_PER_LOOKUP <= self._n_ranges:
            return sorted(
                range_id for range_id in ranges if self._part(range_id).exists()
            )
        existing = self.folder.partitions(RANGE_COLUMN)
        return sorted(existing if ranges is None else existing.intersection(ranges))

    def read(
        self, ranges: Collection[int] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read rows with their range ID, without listing files outside the requested ranges.

        ``with_file`` adds a ``_file`` column with the name and size of each row's source file.
        """
        self.check_whole()
        spark = self.folder.spark
        existing = self.stored(ranges)
        if not existing:
            return create_empty_df(
                spark,
                (
                    StructType([*self.schema, FILE_METADATA_FIELD])
                    if with_file
                    else self.schema
                ),
            )
        paths = [self.folder] if ranges is None else map(self._part, existing)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        df = reader.parquet(*(path.pattern for path in paths))
        file_expr = (
            "struct(_metadata.file_name AS name, _metadata.file_size AS size) AS _file"
        )
        return df.selectExpr("*", file_expr) if with_file else df

    def size(self, ranges: Collection[int] | None = None) -> int:
        """Return the total size in bytes of the given ranges, or of all ranges by default."""
        if ranges is None:
            return self.folder.size() - self._note.size()
        return sum(self._part(range_id).size() for range_id in self.stored(ranges))

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each range, ordered by range ID."""
        return {range_id: self._part(range_id).size() for range_id in self.stored()}

    def write(self, df: DataFrame, ranges: Collection[int] = ()) -> None:
        """Overwrite the ranges present in ``df`` and truncate any others listed in ``ranges``.

        ``df`` may read from the ranges being overwritten, because files are replaced only after
        every task has succeeded.
        """
        if self.folder.renames_atomically and not self._via_copy:
            self._replace(df, ranges, copy=None)
            return
        staging_folder = self.folder.parent / unique_name("rows")
        df.write.options(**PARQUET_OPTIONS).parquet(staging_folder.path)
        self._replace(staging_folder.read(self.schema), ranges, staging_folder.name)
        staging_folder.file_system.delete(staging_folder.hadoop_path, True)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing ones."""
        writer = df.write.mode("append").options(**PARQUET_OPTIONS)
        writer.partitionBy(RANGE_COLUMN).parquet(self.folder.path)

    def recover(self) -> list[int]:
        """Validate an interrupted overwrite, or replay it from staging, and return its range IDs.

        Only the table's single writer may call this.
        """
        marker = self._read_note()
        if not marker:
            return []
        if not marker["copy"]:
            self.check_whole()
            self._note.write_text("")
            return marker["ranges"]
        staging_folder = self.folder.parent / marker["copy"]
        self._replace(
            staging_folder.read(self.schema), marker["ranges"], staging_folder.name
        )
        return marker["ranges"]

    def check_whole(self) -> None:
        """Raise ``DamagedTableError`` if an incomplete overwrite may have left rows missing."""
        if not (marker := self._read_note()):
            return
        if marker["copy"]:
            raise DamagedTableError(
                f"a merge into {self.folder} has not ended; run its job again"
            )
        if damaged := [
            range_id
            for range_id in marker["present"]
            if self._was_being_removed(range_id)
        ]:
            raise DamagedTableError(
                f"a merge stopped while replacing the ranges {damaged} of {self.folder}; "
                "rebuild the view or load the source again"
            )

    def _replace(
        self, df: DataFrame, ranges: Collection[int], copy: str | None
    ) -> None:
        existing = self.stored(ranges)
        marker = {"ranges": list(ranges), "present": existing, "copy": copy}
        self._note.write_text(json.dumps(marker))
        write_metrics = Observation()
        (
            df.observe(write_metrics, F.expr(f"collect_set({RANGE_COLUMN}) AS ranges"))
            .write.mode("overwrite")
            .options(**PARQUET_OPTIONS)
            # Set on the writer, because the session default would overwrite every partition.
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RANGE_COLUMN)
            .parquet(self.folder.path)
        )
        if empty_ranges := set(existing).difference(write_metrics.get["ranges"]):
            self._write_empty(empty_ranges)
        self._note.write_text("")

    def _read_note(self) -> dict:
        return json.loads(
            (self._note.exists() and self.folder.read_text(REPLACE_MARKER_FILE)) or "{}"
        )

    def _was_being_removed(self, range_id: int) -> bool:
        """Return whether a partition is missing or partially deleted.

        A partially deleted one was modified after the marker but is empty or still has older files.
        """
        partition = self._part(range_id)
        marker_mtime = self._note.modified()
        if not partition.exists():
            return True
        file_mtimes = [(partition / name).modified() for name in partition.names()]
        return (
            partition.modified() > marker_mtime
            and min(file_mtimes, default=0) < marker_mtime
        )

    def _write_empty(self, ranges: Collection[int]) -> None:
        """Truncate ranges with no remaining rows, which dynamic partition overwrite skips."""
        empty_df = create_empty_df(self.folder.spark, self.schema).drop(RANGE_COLUMN)
        paths = (self._part(range_id).path for range_id in ranges)
        writes = [
            partial(empty_df.write.mode("overwrite").parquet, path) for path in paths
        ]
        run_concurrently(self.folder.spark, writes)

    def _part(self, range_id: int) -> Folder:
        return self.folder / f"{RANGE_COLUMN}={range_id}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return (
        spark.range(0)
        .filter("false")
        .select(F.inline(F.lit(None).cast(ArrayType(schema))))
    )
