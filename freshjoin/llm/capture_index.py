"""Build the capture index of a web archive: all records, sorted by URL key and timestamp.

Each archive file produces one locally sorted run of index entries. The entries are split into
balanced range partitions, and each task merges its portion of every run with a loser tree. When a
task's buffer fills, it is merged and spilled to disk; a final merge streams the spilled runs back.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshjoin.llm.documents import NO_ID, restore_null_id
from freshjoin.llm.loser_tree import merge_runs
from freshjoin.llm.task_files import SpillFolder
from freshjoin.llm.text import ascii_lower
from freshjoin.llm.warc import read_archives, resolve_revisits
from freshjoin.sources.folder import Folder
from freshjoin.sources.scratch import create_scratch_folder, snapshot

# Unique, non-null composite key. Partition boundaries may fall within a single URL's captures.
SORT_KEY = ["url_key", "date", "page_id", "archive", "offset"]
BLOCK_ROWS = 512
URL_PARTS_PATTERN = (
    r"(?s)^[^/?#]*://(?:[^/?#]*@)?(?i:www\.)?"
    r"([^/?#]*?)(?::80|:443|(:\d+))?(?=[/?#]|\z)/?([^#]*)"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together, e.g. ``org,example,news)/a?b=1``.

    Host labels are lowercased and reversed. The scheme, user info, ``www.``, ports 80 and 443 and
    the fragment are dropped. A URL without ``://`` is unchanged, and null becomes an empty string.
    """
    host, port, path_query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, i) for i in (1, 2, 3)
    )
    labels = F.reverse(F.split(ascii_lower(host), r"\."))
    key = F.concat(F.array_join(labels, ","), port, F.lit(")/"), path_query)
    return F.coalesce(F.when(url.rlike(URL_PARTS_PATTERN), key), url, F.lit(""))


def index_captures(folder: Folder, buffer_rows: int = 100_000) -> DataFrame:
    """Read an archive folder and merge its records into a single index.

    Returns ``url_key``, the columns of ``resolve_revisits`` and ``position``, the entry's rank by
    URL key, date and page id. Null URLs sort first and null ids sort last among ties. Duplicate
    captures are preserved, and an empty archive produces no rows. Each task buffers up to
    ``buffer_rows`` entries, plus one block per spilled run.
    """
    records = read_archives(folder, with_payloads=False).withColumns(
        {
            "url_key": url_key(F.col("url")),
            "page_id": F.coalesce("page_id", F.lit(NO_ID)),
        }
    )
    entries = records.select(*SORT_KEY, *records.drop(*SORT_KEY).columns)
    sorted_runs = snapshot(entries.sortWithinPartitions(*SORT_KEY))
    merge = partial(
        _merge_range, create_scratch_folder(folder.spark, "runs").qualified, buffer_rows
    )
    merged_df = sorted_runs.repartitionByRange(*SORT_KEY).mapInArrow(
        merge, sorted_runs.schema
    )
    index = snapshot(
        merged_df.withColumns(
            {
                "page_id": restore_null_id("page_id"),
                "range": F.spark_partition_id(),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    joined_df = resolve_revisits(index).join(_compute_range_offsets(index), "range")
    return joined_df.withColumn("position", F.col("place") + F.col("shift")).drop(
        "range", "place", "shift"
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add ``capture_number`` (1-based rank) and ``n_captures`` (total count) per URL key."""
    index = snapshot(index)
    stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    rank = F.col("position") - F.col("first") + 1
    return (
        index.join(snapshot(stats), "url_key")
        .withColumn("capture_number", rank)
        .drop("first")
    )


def _compute_range_offsets(index: DataFrame) -> DataFrame:
    """Compute the offset that maps each partition's consecutive row ids to global positions."""
    ranges = index.groupBy("range").agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    end = F.sum("size").over(Window.orderBy("range"))
    return snapshot(
        ranges.select("range", (end - F.col("size") - F.col("first")).alias("shift"))
    )


def _merge_range(
    spill_location: str, buffer_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with SpillFolder(spill_location) as spill_folder:
        spilled_runs, buffer, schema = [], [], None
        for batch in batches:
            schema = batch.schema
            for entry in _iter_entries([batch]):
                buffer.append(entry)
                if len(buffer) >= buffer_rows:
                    merged_run = _to_record_batches(
                        merge_runs(_split_sorted_runs(buffer)), schema
                    )
                    spilled_runs.append(
                        _iter_entries(spill_folder.spill(schema, merged_run))
                    )
                    buffer = []
        yield from _to_record_batches(
            merge_runs(spilled_runs + _split_sorted_runs(buffer)), schema
        )


def _split_sorted_runs(entries: list[tuple]) -> list[list[tuple]]:
    """Split entries into sorted runs, so the merge is correct regardless of arrival order."""
    boundaries = [i for i in range(1, len(entries)) if entries[i] < entries[i - 1]]
    return [
        entries[start:end] for start, end in pairwise([0, *boundaries, len(entries)])
    ]


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    entries: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in batched(entries, BLOCK_ROWS):
        yield pa.record_batch(list(zip(*block, strict=True)), schema=schema)
