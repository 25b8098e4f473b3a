"""Audit log recording the outcome of every raw row delivered to a source."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshjoin.operators.changes import VERSION
from freshjoin.operators.deliveries import DELIVERY, OUTCOME, REASON, RECEIVED, SEQUENCE
from freshjoin.sources.folder import Folder
from freshjoin.sources.ranges import create_empty_df

RUN_COLUMN = "run"


class ReceiptLog:
    """A Parquet table with one row per delivery and row number, partitioned by version.

    It has the columns of ``deliveries.classify_upsert_outcomes``, the ``run`` that first processed
    the row, and the version. Rewriting a version overwrites it, so retries are idempotent.
    """

    def __init__(self, folder: Folder, row_schema: StructType, key: Collection[str]):
        self.folder = folder
        self.schema = (
            StructType()
            .add(DELIVERY, "integer")
            .add(SEQUENCE, "long")
            .add("key", StructType([row_schema[name] for name in key]))
            .add(RUN_COLUMN, "integer")
            .add(OUTCOME, "string")
            .add(REASON, "string")
            .add(RECEIVED, "string")
            .add("before", row_schema)
            .add("after", row_schema)
            .add(VERSION, "long")
        )

    def write(self, receipts_df: DataFrame, versions: Collection[int]) -> None:
        """Write the receipts for one or more versions, overwriting their partitions."""
        # Clear output from an interrupted attempt, even if this one has no rows for that version.
        for partition in self._parts(versions):
            empty_df = create_empty_df(self.folder.spark, self.schema).drop(VERSION)
            empty_df.write.mode("overwrite").parquet(partition.path)
        (
            receipts_df.select(*self.schema.names)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(self.folder.path)
        )

    def read(self, versions: Collection[int]) -> DataFrame:
        """Read the receipts for the given versions, skipping versions that have none."""
        if not (paths := [partition.pattern for partition in self._parts(versions)]):
            return create_empty_df(self.folder.spark, self.schema)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths)

    def _parts(self, versions: Collection[int]) -> list[Folder]:
        partitions = (self.folder / f"{VERSION}={version}" for version in versions)
        return [partition for partition in partitions if partition.exists()]
