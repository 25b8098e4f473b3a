"""Reader for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.sources.folder import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return (Folder(spark, data_dir) / f"{name}.parquet").read()
