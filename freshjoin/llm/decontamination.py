"""Benchmark contamination detection in training documents, using an FM-index per corpus shard.

Each task splits its documents into shards and indexes each shard's words. It then runs a backward
search for every benchmark window (word n-gram), locates the occurrences and merges their spans.
Words are matched exactly, and the corpus is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.arrays import (
    ByteTexts,
    Words,
    byte_bounded_batches,
    expand_counts,
    slice_by_bytes,
    positions_to_run_ids,
    sorted_distinct,
)
from freshjoin.llm.documents import (
    ROW_KEY,
    coalesced_doc_id,
    document_text,
    select_keyed_texts,
    restore_null_id,
)
from freshjoin.llm.fm_index import FmIndex
from freshjoin.llm.prefix_sums import with_prefix_sums
from freshjoin.llm.spans import remove_spans, merge_spans_by_text
from freshjoin.sources.scratch import snapshot

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Marks document ends and out-of-vocabulary words. Never appears in a benchmark window.
GAP_SYMBOL = 1
FIRST_WORD_SYMBOL = 2
SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in SPAN_FIELDS)}>>"
HITS_SCHEMA = f"doc_id long, variant long, n_words long, item_ids array<string>, spans {SPANS_TYPE}"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = 2 << 20,
    benchmark_block_bytes: int = 16 << 20,
) -> DataFrame:
    """Report the spans of each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or the entire item if it is shorter. Returns the row key, ``n_words``, ``n_hit``,
    ``item_ids`` (as sorted strings), the merged ``spans`` as word and UTF-8 byte offsets, and
    ``contaminated``, which is true if at least one word and at least ``min_hit_percent`` of all
    words match. A benchmark larger than ``benchmark_block_bytes`` is sent to the tasks in blocks,
    with one corpus scan per block.

    Null and empty texts have no words, and such items produce no windows. A very long text gets
    its own shard. Duplicate documents each get a row, including those with null ids. Duplicate
    item ids are listed once, and items with a null id are matched but not listed. Other columns
    are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_keyed_texts(documents)
    block_hits = []
    for items in _iter_benchmark_blocks(benchmark, benchmark_block_bytes):
        # Every shard is searched for all windows, so it should be at least as large as the block.
        shard_size = max(shard_bytes, items["text"].nbytes)
        search = partial(
            _search_shards, _BenchmarkWindows.of(items, window_words), shard_size
        )
        block_hits.append(snapshot(texts.mapInArrow(search, HITS_SCHEMA)))
    hits = block_hits[0] if len(block_hits) == 1 else _combine(block_hits)
    hit_word_count = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda n, span: n + span["end_word"] - span["first_word"],
    )
    n_hit = F.col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return (
        hits.withColumn("n_hit", hit_word_count)
        .select(restore_null_id(), "variant", "n_words", "n_hit", "item_ids", "spans")
        .withColumns(
            {"item_ids": F.sort_array("item_ids"), "contaminated": is_contaminated}
        )
    )


def remove_hit_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each document's text."""

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(
            texts.cast(pa.large_binary()).to_pylist(),
            span_lists.to_pylist(),
            strict=True,
        )
        cleaned_texts = [
            (
                remove_spans(
                    text, ((span["first_byte"], span["end_byte"]) for span in spans)
                )
                if spans
                else None
            )
            for text, spans in rows
        ]
        return pa.array(cleaned_texts, texts.type)

    hits = report.filter("n_hit > 0").dropDuplicates(ROW_KEY)
    hit_struct = F.struct(coalesced_doc_id().alias("doc_id"), "variant", "spans")
    hits = snapshot(hits.select(hit_struct.alias("hit")))
    hit = hits["hit"]
    join_condition = (coalesced_doc_id() == hit["doc_id"]) & (
        F.xxhash64(document_text()) == hit["variant"]
    )
    cleaned_text = F.arrow_udf(strip_spans, "string")(document_text(), hit["spans"])
    joined = documents.join(hits, join_condition, "left")
    return joined.withColumn("text", F.coalesce(cleaned_text, "text")).drop(hit)


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The windows of one benchmark block, stored as slices of its dictionary-encoded words."""

    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_numbers: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _BenchmarkWindows:
        words = Words.of(ByteTexts.of(items["text"]), SEPARATORS)
        encoded = words.lower_cased().dictionary_encode()
        lengths = np.minimum(words.counts, window_words)
        rows, window_offsets = expand_counts(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        ids = items["item_id"].combine_chunks().cast(pa.string()).dictionary_encode()
        return cls(
            vocabulary=encoded.dictionary,
            symbols=encoded.indices.to_numpy() + FIRST_WORD_SYMBOL,
            starts=words.offsets[rows] + window_offsets,
            lengths=lengths[rows],
            item_numbers=ids.indices.fill_null(-1).to_numpy()[rows],
            item_ids=ids.dictionary,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items in blocks that exceed ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), document_text().alias("text")
    )
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(1)
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = with_prefix_sums(items, {"before": item_bytes}, ["item_id", "text"])
    blocks = snapshot(
        with_offsets.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    for (block_id,) in blocks.select("block").distinct().collect():
        yield blocks.filter(F.col("block") == block_id).toArrow()


def _search_shards(
    windows: _BenchmarkWindows, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in byte_bounded_batches(batches, shard_bytes):
        words = Words.of(ByteTexts.of(shard["text"]), SEPARATORS)
        sequence, word_indices = _encode_shard(words, windows.vocabulary)
        window_ids, positions = FmIndex(sequence).find(
            windows.symbols, windows.starts, windows.lengths
        )
        starts = word_indices[positions]
        item_indices = windows.item_numbers[window_ids]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "variant": shard["variant"],
                "n_words": words.counts,
                "item_ids": _build_item_id_lists(
                    words, starts, item_indices, windows.item_ids
                ),
                "spans": _build_span_lists(
                    words, starts, starts + windows.lengths[window_ids]
                ),
            }
        )


def _encode_shard(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's symbols, with consecutive gaps collapsed, and each symbol's word index."""
    vocab_ids = (
        pc.index_in(words.lower_cased(), vocabulary)
        .fill_null(GAP_SYMBOL - FIRST_WORD_SYMBOL)
        .to_numpy()
    )
    symbols = np.insert(vocab_ids + FIRST_WORD_SYMBOL, words.offsets[1:], GAP_SYMBOL)
    word_indices = np.insert(np.arange(len(vocab_ids)), words.offsets[1:], -1)
    keep_mask = (symbols != GAP_SYMBOL) | (np.roll(symbols, 1) != GAP_SYMBOL)
    return symbols[keep_mask], word_indices[keep_mask]


def _build_item_id_lists(
    words: Words, starts: np.ndarray, item_indices: np.ndarray, ids: pa.Array
) -> pa.Array:
    n_items = max(len(ids), 1)
    pairs = sorted_distinct(
        (positions_to_run_ids(starts, words.offsets) * n_items + item_indices)[
            item_indices >= 0
        ]
    )
    offsets = np.searchsorted(pairs // n_items, np.arange(len(words.offsets)))
    return slice_by_bytes(offsets, ids.take(pairs % n_items))


def _build_span_lists(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    text_ids, starts, ends = merge_spans_by_text(starts, ends, words.offsets)
    word_base = words.offsets[text_ids]
    byte_base = words.texts.offsets[text_ids]
    word_bounds = [starts - word_base, ends - word_base]
    byte_bounds = [words.starts[starts] - byte_base, words.ends[ends - 1] - byte_base]
    spans = pa.StructArray.from_arrays(word_bounds + byte_bounds, SPAN_FIELDS)
    return slice_by_bytes(
        np.searchsorted(text_ids, np.arange(len(words.offsets))), spans
    )


def _combine(block_hits: list[DataFrame]) -> DataFrame:
    """Merge each document's hits across all benchmark blocks."""
    hits_by_doc = (
        reduce(DataFrame.union, block_hits)
        .filter(F.size("spans") > 0)
        .groupBy(*ROW_KEY)
        .agg(
            F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"),
            F.sort_array(F.flatten(F.collect_set("spans"))).alias("spans"),
        )
    )
    no_spans = F.array().cast(SPANS_TYPE)
    return (
        block_hits[0]
        .select(*ROW_KEY, "n_words")
        .join(hits_by_doc, ROW_KEY, "left")
        .withColumn("item_ids", F.coalesce("item_ids", F.array()))
        .withColumn(
            "spans", F.coalesce(F.aggregate("spans", no_spans, _merge_span), no_spans)
        )
    )


def _merge_span(merged: Column, span: Column) -> Column:
    last_span = F.try_element_at(merged, F.lit(-1))
    extended = last_span
    for end_field in ("end_word", "end_byte"):
        extended = extended.withField(
            end_field, F.greatest(last_span[end_field], span[end_field])
        )
    return F.when(
        span["first_word"] <= last_span["end_word"],
        F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended),
    ).otherwise(F.array_append(merged, span))
