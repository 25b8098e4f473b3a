"""Synthetic tables and change batches for load tests at any scale."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SIZE = 10_000_000
DEFAULT_RATIO = 10_000
LOAD_BATCH = 1
ROWS_PER_TASK = 4_000_000


def with_uuid(df: DataFrame, column_name: str) -> DataFrame:
    """Add a random UUIDv4 column, so that any later rewrite of a row is detectable."""
    return df.selectExpr("*", f"uuid() AS {column_name}")


def tag_rows(
    df: DataFrame, side: int, batch: int, label_type: str = "int"
) -> DataFrame:
    """Add join side, batch number and UUID columns, each suffixed with the side number."""
    labelled_df = df.selectExpr(
        "*",
        f"CAST({side:d} AS {label_type}) AS table{side}",
        f"CAST({batch:d} AS {label_type}) AS batch{side}",
    )
    return with_uuid(labelled_df, f"random{side}")


@dataclass(frozen=True)
class KeySpace:
    """The key range ``[0, size)``, with offsets measured in units of ``size / ratio`` keys."""

    size: int = DEFAULT_SIZE
    ratio: int = DEFAULT_RATIO
    key: str = "id"

    def key_at(self, offset: int) -> int:
        """Return the key ``offset`` units past the end, using exact integer arithmetic."""
        return self.size + offset * self.size // self.ratio

    @property
    def tail_start(self) -> int:
        """The lower bound of the newest keys, two units before the end."""
        return self.key_at(-2)

    def table(self, spark: SparkSession, side: int) -> DataFrame:
        """Generate a full load with one row per key."""
        return tag_rows(self._keys(spark, 0, self.size), side, LOAD_BATCH)

    def change_batch(
        self, spark: SparkSession, side: int, batch: int, offset: int
    ) -> DataFrame:
        """Generate two units of rows starting at ``offset``, with string labels as in a raw batch.

        At offset -1, half of the rows are updates and half are inserts.
        """
        keys_df = self._keys(spark, self.key_at(offset), self.key_at(offset + 2))
        return tag_rows(keys_df, side, batch, label_type="string")

    def _keys(self, spark: SparkSession, start: int, end: int) -> DataFrame:
        n_partitions = max(
            spark.sparkContext.defaultParallelism, (end - start) // ROWS_PER_TASK
        )
        return spark.range(start, end, numPartitions=n_partitions).toDF(self.key)
