"""Candidate generation for posting lists that still span multiple components.

These lists mostly contain texts that share a passage and nothing else. A set can only match on
shingles that also occur in another component, so counting those safely prunes most members in
linear time. The rest are compared in tiles of bounded size, and only across components. Within a
tile, parity bitmaps filter out near misses, so almost every emitted pair is a true match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.arrays import (
    ByteTexts,
    byte_bounded_batches,
    expand_counts,
    slice_by_bytes,
    lengths_to_offsets,
)
from freshjoin.llm.sketches import (
    BATCH_BYTES,
    NO_VALUE,
    SimilarityConfig,
    parity_bitmap,
    union_overlaps,
)
from freshjoin.sources.scratch import snapshot

PAIRS_PER_BATCH = 2048
ENTRY_COLUMNS = ["value", "row", "component"]


def find_remaining_candidates(
    postings: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Return the candidate row pairs (``left``, ``right``) that could still merge two components.

    ``postings`` contains each list's ``value`` with the ``row`` and ``component`` of its members.
    ``members`` contains their texts, sketches and lists.
    """
    postings = snapshot(postings.select(*ENTRY_COLUMNS))
    postings = snapshot(
        postings.join(_find_multi_component_lists(postings), "value", "left_semi")
    )
    texts = (
        postings.select("row", "component")
        .distinct()
        .join(members.select("row", "text"), "row")
    )
    schema = "row long, component long, hashes array<long>, parities array<long>"
    shingle_sets = snapshot(
        texts.mapInArrow(partial(_compute_shingle_sets, similarity), schema)
    )
    postings = _prune_by_upper_bound(
        postings, _count_shared_shingles(shingle_sets), similarity
    )
    sketches = members.select("row", "required", "sketch", "lists")
    return (
        _assign_tiles(postings, tile_size)
        .join(sketches.join(shingle_sets.select("row", "parities"), "row"), "row")
        .select("*", F.inline("tiles"))
        .drop("tiles")
        .groupBy("value", "probe_tile", "target_tile")
        .applyInArrow(
            lambda tile: _compare_tile(tile, similarity), "left long, right long"
        )
    )


def _find_multi_component_lists(postings: DataFrame) -> DataFrame:
    spans_components = (F.min("component") != F.max("component")).alias("is_mixed")
    return snapshot(
        postings.groupBy("value")
        .agg(spans_components)
        .filter("is_mixed")
        .select("value")
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count each row's shingles found in other components (``n_shared``) and not (``n_private``)."""
    sized_sets = shingle_sets.withColumn("size", F.size("hashes"))
    shingles = sized_sets.select(
        "row", "component", "size", F.explode("hashes").alias("value")
    )
    n_shared = F.count("*")
    return (
        shingles.join(_find_multi_component_lists(shingles), "value", "left_semi")
        .groupBy("row")
        .agg(n_shared.alias("n_shared"), (F.max("size") - n_shared).alias("n_private"))
    )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in byte_bounded_batches(batches, BATCH_BYTES):
        shingle_sets = list(similarity.hashed_sets(ByteTexts.of(batch["text"])))
        output_batch = batch.drop_columns("text")
        for name, arrays in (
            ("hashes", shingle_sets),
            ("parities", list(map(parity_bitmap, shingle_sets))),
        ):
            offsets = lengths_to_offsets([len(array) for array in arrays])
            output_batch = output_batch.append_column(
                name, slice_by_bytes(offsets, np.concatenate(arrays))
            )
        yield output_batch


def _prune_by_upper_bound(
    postings: DataFrame, shingle_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the postings whose similarity upper bound within their list meets the threshold."""
    with_counts = snapshot(postings.join(shingle_counts, "row"))
    min_private_counts = snapshot(
        with_counts.groupBy("value").agg(F.min("n_private").alias("least_private"))
    )
    min_difference = F.col("n_private") + F.col("least_private")
    can_match = similarity.is_reached(F.col("n_shared"), min_difference)
    candidates = with_counts.join(min_private_counts, "value").filter(can_match)
    return snapshot(candidates.drop("least_private"))


def _assign_tiles(postings: DataFrame, tile_size: int) -> DataFrame:
    """Assign each posting to the ``tiles`` in which it is a probe or a target.

    Every cross-component pair has a member ``outside`` the list's largest component. Only those
    members act as probes, so the cost is nearly linear for a list dominated by one component.
    """
    list_stats = snapshot(
        postings.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.ceil(F.sum("count") / tile_size).alias("n_target_tiles"),
            F.ceil((F.sum("count") - F.max("count")) / tile_size).alias(
                "n_probe_tiles"
            ),
        )
        .filter("n_probe_tiles > 0")
    )

    outside_largest = F.col("component") != F.col("largest")
    n_probe_tiles = F.col("n_probe_tiles")
    n_target_tiles = F.col("n_target_tiles")
    probe_bucket, target_bucket = (
        F.pmod(F.xxhash64("row"), n) for n in (n_probe_tiles, n_target_tiles)
    )

    def make_tile(probe: Column, target: Column) -> Column:
        return F.struct(
            probe.alias("probe_tile"),
            target.alias("target_tile"),
            (outside_largest & (probe == probe_bucket)).alias("is_probe"),
            (target == target_bucket).alias("is_target"),
        )

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_probe_tiles - 1), lambda n: make_tile(n, target_bucket)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_target_tiles - 1), lambda n: make_tile(probe_bucket, n)
    )
    tiles = F.when(outside_largest, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return postings.join(list_stats, "value").select(
        *postings.columns, outside_largest.alias("outside"), tiles.alias("tiles")
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    pairs = _generate_candidate_pairs(tile, similarity)
    for filter_fn in (_passes_parity_filter, _passes_sketch_filter):
        if len(pairs):
            pairs = pairs[filter_fn(tile, pairs, similarity)]
    left, right = tile["row"].to_numpy()[pairs.T]
    return pa.table({"left": left, "right": right})


def _generate_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the index pairs assigned to this tile whose shingle counts allow a match."""
    row_ids, components, n_shared, n_private, outside_largest = (
        tile[name].to_numpy()
        for name in ("row", "component", "n_shared", "n_private", "outside")
    )
    probes, targets = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_probe", "is_target")
    )
    probes_2d = probes[:, None]
    is_candidate = components[probes_2d] != components[targets]
    is_candidate &= ~outside_largest[targets] | (row_ids[probes_2d] < row_ids[targets])
    is_candidate &= similarity.is_reached(
        np.minimum(n_shared[probes_2d], n_shared[targets]),
        n_private[probes_2d]
        + n_private[targets]
        + abs(n_shared[probes_2d] - n_shared[targets]),
    )
    if is_candidate.any():
        list_keys = _pad_lists(tile["lists"], NO_VALUE)
        current_key = tile["value"][0].as_py()
        is_candidate &= ~_share_rarer_list(list_keys, current_key, probes, targets)
    probe_indices, target_indices = np.nonzero(is_candidate)
    return np.column_stack([probes[probe_indices], targets[target_indices]])


def _passes_parity_filter(
    tile: pa.Table, pairs: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    bitmaps = _pad_lists(tile["parities"], 0).view(np.uint64)
    widths = pc.list_value_length(tile["parities"]).to_numpy()[pairs].min(axis=1)
    distances = np.empty(len(pairs), np.int64)
    for width in np.unique(widths):
        folded = np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)
        distances[widths == width] = _score_pairs(
            _hamming_distance, folded, pairs[widths == width]
        )
    sizes = tile["n_shared"].to_numpy() + tile["n_private"].to_numpy()
    # Both arguments are doubled, since |A| + |B| - |A ^ B| = 2 * |A & B|.
    return similarity.is_reached(sizes[pairs].sum(axis=1) - distances, 2 * distances)


def _passes_sketch_filter(
    tile: pa.Table, pairs: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    sketches = _pad_lists(tile["sketch"], NO_VALUE, similarity.sketch_size)
    required_overlap = tile["required"].to_numpy()[pairs].max(axis=1)
    return _score_pairs(union_overlaps, sketches, pairs) >= required_overlap


def _score_pairs(
    metric_fn: Callable, matrix: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    batches = np.split(pairs, range(PAIRS_PER_BATCH, len(pairs), PAIRS_PER_BATCH))
    return np.concatenate(
        [metric_fn(matrix[batch[:, 0]], matrix[batch[:, 1]]) for batch in batches]
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def _share_rarer_list(
    list_keys: np.ndarray, current_key: int, probes: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Flag the probe-target pairs that share a rarer posting list and are compared there instead."""
    row_indices, positions = expand_counts((list_keys == current_key).argmax(axis=1))
    rarer_keys, key_indices = np.unique(
        list_keys[row_indices, positions], return_inverse=True
    )
    membership = np.zeros((len(list_keys), len(rarer_keys)), np.bool_)
    membership[row_indices, key_indices] = True
    membership = membership[
        :, membership[probes].any(axis=0) & membership[targets].any(axis=0)
    ]
    return (
        membership[probes].astype(np.float32) @ membership[targets].T.astype(np.float32)
        > 0
    )


def _pad_lists(
    lists: pa.ChunkedArray, fill_value: int, min_width: int = 0
) -> np.ndarray:
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full((len(lists), max(min_width, lengths.max())), fill_value)
    matrix[expand_counts(lengths)] = lists.flatten().to_numpy()
    return matrix
