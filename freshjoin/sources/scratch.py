"""Intermediate results materialized in shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from freshjoin.errors import ConfigurationError
from freshjoin.sources.folder import PARQUET_OPTIONS, Folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not path and not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="freshjoin-"))
    return Folder(spark, path or sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = (get_shared_folder(spark) / unique_name(f"freshjoin_{label}")).create()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it stays readable after its input files are overwritten."""
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "snapshot"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse within the block, and delete its files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.file_system.delete(folder.hadoop_path, True)
        folder.file_system.cancelDeleteOnExit(folder.hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint, which preserves partitioning and ordering."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").options(**PARQUET_OPTIONS).parquet(folder.path)
    return folder.read(rows.schema)
