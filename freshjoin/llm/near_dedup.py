"""Near-duplicate detection with bottom-k MinHash sketches.

1. Deduplicate identical shingle sets, keeping one sketch per distinct set.
2. Build an inverted index on sketch values to find overlapping sets. Similar pairs share many
   values, so each set is indexed only by its rarest ones (prefix filtering), excluding boilerplate.
3. Compare each posting list's members with its leader. This is linear and connects most groups.
4. Resolve lists that still span multiple components in ``open_lists``. Lists are never truncated,
   and no pairs are generated within a component.

Each comparison first estimates similarity from the sketch of the pair's union, and each edge is
verified using the exact Jaccard similarity of the full sets.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.arrays import (
    ByteTexts,
    byte_bounded_batches,
    slice_by_bytes,
    lengths_to_offsets,
)
from freshjoin.llm.components import connected_components
from freshjoin.llm.documents import (
    ROW_KEY,
    document_text,
    select_keyed_texts,
    restore_null_id,
    exclude_documents,
)
from freshjoin.llm.open_lists import find_remaining_candidates
from freshjoin.llm.sketches import BATCH_BYTES, SimilarityConfig
from freshjoin.sources.scratch import snapshot

SKETCH_SCHEMA = (
    "doc_id long, variant long, n_shingles long, set_digest binary, required int, "
    "sketch array<long>"
)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = 512,
) -> DataFrame:
    """Group documents into connected components of pairs that meet the Jaccard threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept``, which is true for the document with that id. The threshold is inclusive.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated.
    Rows with the same id are treated as one document with multiple texts, so duplicate rows share
    a component. Null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    texts = select_keyed_texts(documents)
    sketches = texts.mapInArrow(partial(_compute_sketches, similarity), SKETCH_SCHEMA)
    sketch_rows = snapshot(sketches.withColumn("row", F.monotonically_increasing_id()))
    duplicates = _find_duplicate_sets(sketch_rows)
    candidate_sets = _apply_prefix_filter(
        sketch_rows.join(duplicates, "row", "left_anti")
    )
    members = snapshot(texts.join(candidate_sets, ROW_KEY).dropDuplicates(ROW_KEY))

    postings = _build_postings(members)
    edges = _verify_pairs(
        _find_leader_candidates(postings, members, similarity), members, similarity
    )
    labels = connected_components(
        edges.union(duplicates.select("doc_id", "original_id"))
    )

    remaining_pairs = find_remaining_candidates(
        _with_component_labels(postings, labels), members, similarity, tile_size
    )
    edges = snapshot(_verify_pairs(remaining_pairs, members, similarity))
    if not edges.isEmpty():
        labels = connected_components(labels.union(edges))

    return _with_component_labels(sketch_rows, labels).select(
        restore_null_id(),
        "n_shingles",
        restore_null_id("component").alias("component_id"),
        (F.col("doc_id") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns.

    If multiple rows share the retained id, keep the one whose text sorts last.
    """
    report = snapshot(find_near_duplicates(documents, similarity))
    duplicate_ids = snapshot(
        report.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_documents(documents, duplicate_ids)
    repeated_kept_ids = duplicate_ids.filter("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    tied_rows = documents.join(
        repeated_kept_ids,
        documents["doc_id"].eqNullSafe(repeated_kept_ids["doc_id"]),
        "left_semi",
    )
    deduplicated = tied_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), document_text()).alias("chosen")
    )
    return unique_docs.union(deduplicated.select("chosen.*"))


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in byte_bounded_batches(batches, BATCH_BYTES):
        shingle_sets = list(similarity.hashed_sets(ByteTexts.of(batch["text"])))
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        sketch_values = np.concatenate(
            [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "variant": batch["variant"],
                "n_shingles": sizes,
                "set_digest": pa.array(
                    [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
                ),
                "required": similarity.required_overlap(sizes).astype(np.int32),
                "sketch": slice_by_bytes(
                    lengths_to_offsets(np.minimum(sizes, similarity.sketch_size)),
                    sketch_values,
                ),
            }
        )


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Map rows with a duplicate shingle set (by 128-bit digest) to the canonical document id."""
    digests = sketches.filter("n_shingles > 0").select("set_digest", "doc_id", "row")
    first_row = F.min(F.struct("doc_id", "row")).alias("first")
    groups = digests.groupBy("set_digest").agg(first_row, F.count("*").alias("n_rows"))
    canonical_rows = snapshot(groups.filter("n_rows > 1"))
    duplicates = digests.join(canonical_rows, "set_digest").filter(
        F.col("row") != F.col("first.row")
    )
    return snapshot(
        duplicates.select("row", "doc_id", F.col("first.doc_id").alias("original_id"))
    )


def _apply_prefix_filter(sketches: DataFrame) -> DataFrame:
    """Return the sets that may have a match, with their index keys in ``lists``, rarest first.

    Two sketches that share ``required`` values must share one that is not among the
    ``required - 1`` most common of either, so those are dropped, as are values that occur once.
    """
    sketch_values = sketches.select(
        "row", "required", F.explode("sketch").alias("value")
    )
    shared_values = snapshot(sketch_values.groupBy("value").count().filter("count > 1"))
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))[
        "value"
    ]
    prefix_length = F.size("lists") - F.col("required") + 1
    prefixes = snapshot(
        sketch_values.join(shared_values, "value")
        .groupBy("row", "required")
        .agg(values_by_frequency.alias("lists"), F.sum("count").alias("overlaps"))
        .filter(prefix_length > 0)
        .select("row", "overlaps", F.slice("lists", 1, prefix_length).alias("lists"))
    )
    return snapshot(sketches.drop("set_digest").join(prefixes, "row"))


def _build_postings(members: DataFrame) -> DataFrame:
    """Return the non-leader entries of each posting list, joined with the list's leader.

    The leader is the most central member: the one whose sketch overlaps most with all others.
    """
    ranked = members.withColumn("rank", F.struct("overlaps", "row"))
    postings = ranked.select("row", "doc_id", "rank", F.explode("lists").alias("value"))
    leaders = snapshot(
        postings.groupBy("value").agg(F.max("rank")["row"].alias("leader"))
    )
    return snapshot(
        postings.drop("rank").join(leaders, "value").filter("row != leader")
    )


def _find_leader_candidates(
    postings: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = postings.select(
        F.col("leader").alias("left"), F.col("row").alias("right")
    ).distinct()
    pairs = _look_up(pairs, members, "sketch", "required")
    left = F.col("of_left.sketch")
    right = F.col("of_right.sketch")
    union_sketch = F.slice(
        F.sort_array(F.array_union(left, right)), 1, similarity.sketch_size
    )
    overlap = F.size(F.array_intersect(F.array_intersect(left, right), union_sketch))
    return pairs.filter(overlap >= F.greatest("of_left.required", "of_right.required"))


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document id pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            match_mask = []
            for texts in zip(batch["left_text"], batch["right_text"], strict=True):
                left, right = (
                    get_shingles(text.as_buffer().to_pybytes()) for text in texts
                )
                n_common = len(left & right)
                match_mask.append(
                    similarity.is_reached(
                        n_common, len(left) + len(right) - 2 * n_common
                    )
                )
            yield batch.select(["left_id", "right_id"]).filter(match_mask)

    return (
        _look_up(snapshot(pairs.select("left", "right")), members, "doc_id", "text")
        .select("of_left.*", "of_right.*")
        .toDF("left_id", "left_text", "right_id", "right_text")
        .mapInArrow(verify_batches, "left_id long, right_id long")
    )


def _look_up(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join ``columns`` onto both sides of each pair as the structs ``of_left`` and ``of_right``."""
    for side in ("left", "right"):
        lookup = table.select(
            F.col("row").alias(side), F.struct(*columns).alias(f"of_{side}")
        )
        pairs = pairs.join(lookup, side)
    return pairs


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.join(labels, F.col("doc_id") == F.col("node"), "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
