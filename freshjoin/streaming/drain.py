"""Helpers for running streams to completion with the ``availableNow`` trigger."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future
from functools import partial
from queue import SimpleQueue
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from freshjoin.concurrency import run_concurrently
from freshjoin.sources.folder import Folder, unique_name
from freshjoin.sources.scratch import create_scratch_folder

T = TypeVar("T")


def drain(
    stream_df: DataFrame, checkpoint: Folder, handler: Callable[[DataFrame, int], T]
) -> list[T]:
    """Call ``handler`` with each new micro-batch and its batch ID, and return the results.

    A batch is committed only after ``handler`` returns. If it raises, the error propagates and the
    next run replays the same rows with the same batch ID, so ``handler`` must be idempotent.
    """
    results: list[T] = []
    failures: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            results.append(
                handler(_rebind_to_session(stream_df.sparkSession, batch_df), batch_id)
            )
        except Exception as error:
            failures.append(error)
            raise

    try:
        _run(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            checkpoint,
        )
    except StreamingQueryException:
        if not failures:
            raise
    if failures:
        raise failures[0]
    return results


def drain_streams(
    streams: Mapping[str, tuple[DataFrame, Folder]],
    handler: Callable[[dict[str, DataFrame]], T],
) -> list[T]:
    """Run ``drain`` on several named streams with separate checkpoints and a shared handler.

    The streams run concurrently in lockstep: ``handler`` receives the next micro-batch from each
    active stream. Every batch is passed once, and none is committed until ``handler`` returns.
    """
    # Per step, each active stream enqueues either a batch that it blocks on or None when finished.
    batch_queue: SimpleQueue[tuple[str, DataFrame, Future] | None] = SimpleQueue()

    def submit_and_wait(name: str, batch_df: DataFrame, _: int) -> None:
        future: Future = Future()
        batch_queue.put((name, batch_df, future))
        future.result()

    def run_stream(name: str) -> None:
        try:
            drain(*streams[name], partial(submit_and_wait, name))
        finally:
            batch_queue.put(None)

    def process_batches() -> list[T]:
        results, num_active = [], len(streams)
        while pending := [
            item for _ in range(num_active) if (item := batch_queue.get())
        ]:
            num_active, batches = len(pending), {
                name: batch_df for name, batch_df, _ in pending
            }
            try:
                results.append(
                    handler(
                        {name: batches[name] for name in streams if name in batches}
                    )
                )
            except BaseException as error:
                for _, _, future in pending:
                    future.set_exception(error)
                raise
            for _, _, future in pending:
                future.set_result(None)
        return results

    if not streams:
        return []
    spark = next(iter(streams.values()))[0].sparkSession
    actions = [process_batches, *(partial(run_stream, name) for name in streams)]
    return run_concurrently(spark, actions, max_threads=len(streams))[0]


def drain_to_files(stream_df: DataFrame, folder: Folder) -> DataFrame:
    """Append a stream's new rows to a Parquet sink exactly once, and return the full output."""
    output_folder = folder / "rows"
    _run(
        stream_df.writeStream.format("parquet").option("path", output_folder.path),
        folder / "progress",
    )
    return output_folder.read(stream_df.schema)


def preview(stream_df: DataFrame, view_name: str | None = None) -> DataFrame:
    """Return a snapshot of a stream, and register it as a temp view if ``view_name`` is given.

    Each preview uses a new checkpoint, so it neither reads nor advances any job's offsets. Rows
    are written to shared scratch storage because the memory sink would collect them on the driver.
    """
    snapshot_df = drain_to_files(
        stream_df, create_scratch_folder(stream_df.sparkSession, "preview")
    )
    if view_name:
        snapshot_df.createOrReplaceTempView(view_name)
    return snapshot_df


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, as the stream's temporary session would recompile every plan."""
    view_name = unique_name("batch")
    batch_df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _run(writer: DataStreamWriter, checkpoint: Folder) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
