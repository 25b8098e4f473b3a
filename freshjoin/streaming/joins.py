"""Micro-batch joins between a change stream and a static table."""

from pyspark.sql import DataFrame

from freshjoin.operators.joins import join_change_batch, join_changes
from freshjoin.sources.folder import Folder
from freshjoin.streaming.drain import drain

BATCH_COLUMN = "_batch"


def join_change_stream(
    stream_df: DataFrame,
    static_df: DataFrame,
    key: str,
    folder: Folder,
    *,
    feed_first: bool,
) -> DataFrame:
    """Join new changes to ``static_df``, append them to ``folder``, and return the full output.

    Spark's built-in stream-static join would shuffle all of ``static_df`` for every large
    micro-batch. Each batch overwrites its own partition, so replays do not create duplicates.
    """
    schema = join_changes(stream_df, static_df, key, feed_first=feed_first).schema
    output_folder = (folder / "rows").create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        (
            join_change_batch(batch_df, static_df, key, feed_first=feed_first)
            .selectExpr("*", f"{batch_id}L AS {BATCH_COLUMN}")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(output_folder.path)
        )

    drain(stream_df, folder / "progress", write_batch)
    return output_folder.read(schema).drop(BATCH_COLUMN)
