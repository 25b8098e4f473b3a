"""Exact substring deduplication across documents, using column-wise suffix sorting.

In a suffix array, every repeated byte window appears as a run of rows with long common prefixes.
A corpus-wide suffix array would not fit on one machine, so it is sharded without losing matches:

1. Hash-partition documents into blocks and split their texts into segments by anchor (see
   ``anchors``).
2. Count documents per anchor and prune segments whose anchor occurs in only one document.
3. Shuffle the remaining segments to their anchor's shard, which builds their collection BWT and LCP
   array (see ``collection_bwt``) and finds the first document containing each window.
4. Shuffle the duplicate spans back to their blocks, which merge and remove them.

Frequent passages do not skew the shards. A block sends identical segments only for the first
document containing them, and the windows of a very frequent anchor are partitioned by a hash of
their full content.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.anchors import AnchorSegments
from freshjoin.llm.arrays import (
    ByteTexts,
    slice_by_bytes,
    lengths_to_offsets,
    is_run_start,
)
from freshjoin.llm.bundles import pack_bundles, bundle_schema, unpack_bundles
from freshjoin.llm.collection_bwt import Collection, build_transforms
from freshjoin.llm.documents import NO_ID, select_keyed_texts, restore_null_id
from freshjoin.llm.spans import remove_spans, merge_spans_by_text
from freshjoin.llm.task_files import SpillFolder
from freshjoin.sources.scratch import create_scratch_folder

ANCHOR_COUNTS_SCHEMA = bundle_schema(fingerprint="int", n_documents="int")
SHARED_ANCHORS_SCHEMA = bundle_schema(fingerprint="int", frequent="boolean")
SEGMENTS_SCHEMA = bundle_schema(
    fingerprint="int", doc_id="long", start="int", n_windows="byte", text="binary"
)
SPANS_SCHEMA = bundle_schema(start="int", end="int")
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)
MAX_SEGMENT_WINDOWS = 32
COLLECTION_STRINGS = 2048
BLOCKS_PER_PARTITION = 4
MIN_BLOCK_BYTES = 256 << 10


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 16 << 20,
    frequent_documents: int = 20_000,
    rounds_per_pass: int = 16,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matches are computed on the original input and never cross document boundaries. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes,
    which are binary because a span may split a character. The other parameters only control how
    the work is divided and never change the result.

    Null and empty texts have zero bytes, and a very long text only enlarges its block. Matches
    within a document or between rows with the same id are ignored, so duplicate rows get identical
    results. Null ids sort last, other columns are ignored, and an empty table returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    n_blocks = _choose_block_count(texts, block_bytes)
    spill_location = create_scratch_folder(spark, "transforms").qualified
    stages = _DedupStages(
        min_bytes, n_blocks, frequent_documents, rounds_per_pass, spill_location
    )

    def group_by_block():
        # Each use needs distinct column references. Spark reuses the exchange and shuffles once.
        block_id = F.pmod(F.xxhash64("doc_id", "variant"), F.lit(n_blocks)).cast("int")
        assigned = select_keyed_texts(documents).select(
            block_id.alias("block"), "doc_id", "text"
        )
        return assigned.groupBy("block")

    def apply_per_shard(bundles: DataFrame, stage: Callable, schema: str) -> DataFrame:
        return bundles.groupBy("receiver").applyInArrow(
            lambda received: stage(received), schema
        )

    def apply_per_block(bundles: DataFrame, stage: Callable, schema: str) -> DataFrame:
        cogrouped = group_by_block().cogroup(bundles.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda block, received: stage(block, received), schema
        )

    counts = group_by_block().applyInArrow(
        lambda block: stages.count_anchors(block), ANCHOR_COUNTS_SCHEMA
    )
    shared_anchors = apply_per_shard(counts, stages.find_shared, SHARED_ANCHORS_SCHEMA)
    segments = apply_per_block(shared_anchors, stages.send_pieces, SEGMENTS_SCHEMA)
    spans = apply_per_shard(segments, stages.find_spans, SPANS_SCHEMA)
    result = apply_per_block(spans, stages.cut_spans, RESULT_SCHEMA)
    return result.withColumn("doc_id", restore_null_id())


def _choose_block_count(texts: DataFrame, block_bytes: int) -> int:
    """Choose a block count that bounds block size and balances tasks while avoiding tiny blocks."""
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_count = min(
        BLOCKS_PER_PARTITION * n_partitions, n_bytes // MIN_BLOCK_BYTES
    )
    return max(math.ceil(n_bytes / block_bytes), balanced_count)


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side logic for each stage. The shard count equals the block count."""

    window: int
    n_shards: int
    frequent_documents: int
    rounds_per_pass: int
    spill_location: str

    def count_anchors(self, block: pa.Table) -> pa.Table:
        _, texts = _open(block)
        segments = AnchorSegments.of(texts, self.window)
        keys = self._keys(segments.anchors)
        order = np.lexsort([segments.owners, keys])
        keys = keys[order]
        text_indices = segments.owners[order]
        keys = keys[is_run_start(keys) | is_run_start(text_indices)]
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.int32)
        entries = pa.table(
            {"fingerprint": keys[run_starts].astype(np.int32), "n_documents": counts}
        )
        return pack_bundles(block["block"][0].as_py(), keys[run_starts] >> 32, entries)

    def find_shared(self, bundles: pa.Table) -> pa.Table:
        entries = unpack_bundles(bundles)
        _, anchor_indices = np.unique(
            entries["fingerprint"].to_numpy(), return_inverse=True
        )
        doc_counts = np.bincount(anchor_indices, entries["n_documents"].to_numpy())[
            anchor_indices
        ]
        is_frequent = pa.array(doc_counts >= self.frequent_documents)
        shared = entries.append_column("frequent", is_frequent).filter(doc_counts > 1)
        replies = shared.select(["fingerprint", "frequent"])
        return pack_bundles(
            bundles["receiver"][0].as_py(), shared["sender"].to_numpy(), replies
        )

    def send_pieces(self, block: pa.Table, bundles: pa.Table) -> pa.Table:
        doc_ids, texts = _open(block)
        block_id = block["block"][0].as_py()
        shared = unpack_bundles(bundles)
        shared_keys = shared["sender"].to_numpy().astype(np.int64) << 32
        shared_keys |= shared["fingerprint"].to_numpy().view(np.uint32)
        is_frequent = shared["frequent"].to_numpy()

        segments = AnchorSegments.of(texts, self.window)
        keys = pa.array(self._keys(segments.anchors))
        max_windows = min(self.window, MAX_SEGMENT_WINDOWS)
        rare = segments[_is_in(keys, shared_keys[~is_frequent])].cut(max_windows)
        frequent = segments[_is_in(keys, shared_keys[is_frequent])].cut(1)
        frequent = replace(frequent, anchors=self._content_hashes(texts, frequent))
        routed = (
            self._combine(subset, doc_ids, texts, block_id)
            for subset in (rare, frequent)
        )
        entries = pa.concat_tables(routed)
        return pack_bundles(
            block_id, entries["shard"].to_numpy(), entries.drop_columns("shard")
        )

    def find_spans(self, bundles: pa.Table) -> pa.Table:
        segments = unpack_bundles(bundles).sort_by("fingerprint")
        n_windows = segments["n_windows"].to_numpy().astype(np.int32)
        is_duplicate = np.arange(MAX_SEGMENT_WINDOWS) < n_windows[:, None]
        is_unresolved = pc.binary_length(segments["text"]).to_numpy() > 0
        is_duplicate[is_unresolved] = self._in_earlier_document(
            segments.filter(is_unresolved)
        )

        # All windows in a segment overlap, so its duplicate windows form a single span.
        starts = segments["start"].to_numpy()
        first = is_duplicate.argmax(axis=1)
        last = MAX_SEGMENT_WINDOWS - 1 - is_duplicate[:, ::-1].argmax(axis=1)
        bounds = {"start": starts + first, "end": starts + last + self.window}
        matched = is_duplicate.any(axis=1)
        spans = pa.table(
            {name: col[matched].astype(np.int32) for name, col in bounds.items()}
        )
        return pack_bundles(
            bundles["receiver"][0].as_py(),
            segments["sender"].to_numpy()[matched],
            spans,
        )

    def cut_spans(self, block: pa.Table, bundles: pa.Table) -> pa.Table:
        doc_ids, texts = _open(block)
        matches = unpack_bundles(bundles)
        text_indices, starts, ends = merge_spans_by_text(
            matches["start"].to_numpy(), matches["end"].to_numpy(), texts.offsets
        )
        n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        )
        data = remove_spans(
            texts.data.tobytes(), zip(starts.tolist(), ends.tolist(), strict=True)
        )
        deduped = ByteTexts(
            np.frombuffer(data, np.uint8), lengths_to_offsets(texts.lengths - n_removed)
        )
        base = texts.offsets[text_indices]
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": texts.lengths,
                "n_removed": n_removed,
                "spans": slice_by_bytes(
                    np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
                ),
                "kept": deduped.to_arrow().cast(pa.binary()),
            }
        )

    def _keys(self, anchors: np.ndarray) -> np.ndarray:
        """Pack each anchor's shard id (high 32 bits) and fingerprint (low 32 bits) into a key.

        Collisions add work but do not affect the result.
        """
        return ((anchors >> 32) % self.n_shards << 32 | anchors & 0xFFFFFFFF).view(
            np.int64
        )

    def _strings(self, texts: ByteTexts, segments: AnchorSegments) -> pa.Array:
        lengths = segments.n_windows + self.window - 1
        max_len = MAX_SEGMENT_WINDOWS + self.window
        rows = sliding_window_view(np.pad(texts.data, (0, max_len)), max_len)[
            segments.starts
        ]
        data = rows[np.arange(max_len) < lengths[:, None]]
        return ByteTexts(data, lengths_to_offsets(lengths)).to_arrow()

    def _content_hashes(self, texts: ByteTexts, segments: AnchorSegments) -> np.ndarray:
        encoded = self._strings(texts, segments).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def _combine(
        self,
        segments: AnchorSegments,
        doc_ids: np.ndarray,
        texts: ByteTexts,
        block_id: int,
    ) -> pa.Table:
        """Route segments to shards, omitting the text of duplicates resolved within the block."""
        strings = self._strings(texts, segments)
        ids = doc_ids[segments.owners]
        codes = strings.dictionary_encode().indices.to_numpy()
        is_local_duplicate = ids > _min_doc_id_per_group(codes, ids)[codes]
        keys = self._keys(segments.anchors)
        return pa.table(
            {
                "shard": np.where(is_local_duplicate, block_id, keys >> 32),
                "fingerprint": keys.astype(np.int32),
                "doc_id": ids,
                "start": segments.starts.astype(np.int32),
                "n_windows": segments.n_windows.astype(np.int8),
                "text": strings.take(
                    pa.array(np.arange(len(ids)), mask=is_local_duplicate)
                ),
            }
        )

    def _in_earlier_document(self, segments: pa.Table) -> np.ndarray:
        """Flag windows that occur in an earlier document. Segments must be sorted by anchor."""
        encoded = segments["text"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        doc_ids = segments["doc_id"].to_numpy()
        min_doc_ids = _min_doc_id_per_group(codes, doc_ids)

        # Dictionary codes follow first occurrence, so each anchor's rows and codes are contiguous.
        anchor_rows = np.flatnonzero(is_run_start(segments["fingerprint"].to_numpy()))
        first_rows = anchor_rows[is_run_start(codes[anchor_rows] // COLLECTION_STRINGS)]
        row_ranges = [slice(*ends) for ends in pairwise([*first_rows, len(doc_ids)])]
        string_ranges = [
            slice(*ends) for ends in pairwise([*codes[first_rows], len(min_doc_ids)])
        ]
        collections = [
            Collection(ByteTexts.of(encoded.dictionary[s])) for s in string_ranges
        ]

        is_duplicate = np.empty((len(doc_ids), MAX_SEGMENT_WINDOWS), np.bool_)
        with SpillFolder(self.spill_location) as spill_folder:
            transforms = build_transforms(
                collections, spill_folder, self.rounds_per_pass
            )
            for collection, (bwt, lcp), rows, strings in zip(
                collections, transforms, row_ranges, string_ranges, strict=True
            ):
                first_ids = self._first_holders(
                    collection, bwt, lcp, min_doc_ids[strings]
                )
                is_duplicate[rows] = (
                    first_ids[codes[rows] - strings.start] < doc_ids[rows, None]
                )
        return is_duplicate

    def _first_holders(
        self,
        collection: Collection,
        bwt: np.ndarray,
        lcp: np.ndarray,
        min_doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the smallest id of a document containing each window, by string and offset."""
        string_ids, starts = collection.suffix_array(bwt)
        full_windows = np.flatnonzero(
            starts <= (collection.lengths - self.window)[string_ids]
        )
        string_ids = string_ids[full_windows]
        starts = starts[full_windows]
        runs = np.cumsum(lcp[full_windows] < self.window) - 1
        first_ids = np.full((len(min_doc_ids), MAX_SEGMENT_WINDOWS), NO_ID)
        first_ids[string_ids, starts] = _min_doc_id_per_group(
            runs, min_doc_ids[string_ids]
        )[runs]
        return first_ids


def _open(block: pa.Table) -> tuple[np.ndarray, ByteTexts]:
    """Return a block's ids and texts, sorted so that offsets are consistent across stages."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block["doc_id"].to_numpy(), ByteTexts.of(block["text"])


def _min_doc_id_per_group(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the smallest document id in each group, for groups numbered from 0."""
    min_doc_ids = np.full(groups.max(initial=-1) + 1, NO_ID)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return min_doc_ids


def _is_in(keys: pa.Array, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)
