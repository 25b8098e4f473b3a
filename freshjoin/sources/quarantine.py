"""Quarantine storage for rejected rows, retained so that the producer can correct them."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from freshjoin.functions.sql_text import quote
from freshjoin.sources.folder import Folder


class Quarantine:
    """A Parquet table of rejected rows, partitioned by batch so that retries are idempotent."""

    def __init__(self, folder: Folder, batch_column: str):
        self.folder = folder
        self.lot_column = batch_column

    def write(self, rejected_df: DataFrame) -> None:
        """Write all rejected rows of one or more batches, overwriting their partitions."""
        (
            rejected_df.hint("rebalance", self.lot_column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.lot_column)
            .parquet(self.folder.path)
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all quarantined rows. ``schema`` is required if the table is empty."""
        df = self.folder.create().read(schema)
        return df if schema is None else df.selectExpr(*map(quote, schema.names))
