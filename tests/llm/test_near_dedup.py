"""Test that sketches find the same connected components as exact pairwise Jaccard comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.components import connected_components
from freshjoin.llm.near_dedup import find_near_duplicates
from freshjoin.llm.sketches import (
    NO_VALUE,
    SimilarityConfig,
    parity_bitmap,
    union_overlaps,
)
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import documents, generate_words, make_edge_case_rows, prose, rank

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))}
        if words
        else set()
    )


def brute_force(rows):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    for doc_id, doc_shingles in shingle_sets:
        component = min(groups[doc_id], key=rank)
        yield doc_id, len(doc_shingles), component, doc_id == component


def apply_random_edits(seed, words, n_edits):
    rng, words = random.Random(seed), list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_threshold_is_inclusive_and_matches_are_transitive(spark):
    words = generate_words("chain", 28)
    rows = [(size, " ".join(words[: size + 3])) for size in (12, 16, 20, 25)]
    rows += [
        (1, "Two  WORDS"),
        (2, "two\nwords"),
        (3, "two words more"),
        (4, "É"),
        (5, "é"),
    ]
    actual_df = find_near_duplicates(documents(spark, rows), FOUR_WORD_SIMILARITY).drop(
        "kept"
    )
    expected_chain = [(12, 12, 12), (16, 16, 16), (20, 20, 16), (25, 25, 16)]
    assert_rows_equal(
        actual_df,
        [*expected_chain, (1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 4), (5, 1, 5)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_near_threshold_groups_and_boilerplate_across_many_tiles(spark):
    base, boilerplate, stream = (
        generate_words(name, 160) for name in ("base", "plate", "stream")
    )
    texts = [apply_random_edits(n, base, 1 + n % 7) for n in range(120)]
    texts += [
        " ".join(boilerplate[:60]) + f" {prose(n // 2, 14)} {n}" for n in range(80)
    ]
    texts += [" ".join(stream[start : start + 60]) for start in range(0, 100, 5)]
    texts += [prose("copied", 50)] * 100 + [prose(n, 200) for n in range(20)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual_df = find_near_duplicates(
        documents(spark, rows), FOUR_WORD_SIMILARITY, tile_size=32
    )
    assert_rows_equal(actual_df, brute_force(rows))


def test_edge_case_rows(spark):
    actual_df = find_near_duplicates(
        documents(spark, make_edge_case_rows()), FOUR_WORD_SIMILARITY
    )
    assert_rows_equal(actual_df, brute_force(make_edge_case_rows()))


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicates(documents(spark)), [])


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 200)),
        (7, 7),
        (None, 600),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_overlap_counts_only_bottom_k_values_of_union():
    left = np.array([[1, 2, 3, 9], [1, 5, NO_VALUE, NO_VALUE], [1, 2, 3, 4]])
    right = np.array([[2, 3, 4, 9], [5, 7, NO_VALUE, NO_VALUE], [1, 2, 3, 4]])
    assert union_overlaps(left, right).tolist() == [2, 1, 4]


@pytest.mark.parametrize("union", [5, 10, 60, 65, 70, 100, 200, 1000])
def test_sketch_estimate_accepts_pairs_exactly_at_threshold(union):
    for trial in range(30):
        words = [f"w{trial}x{n}" for n in range(union + 3)]
        texts = pa.array([" ".join(words), " ".join(words[union // 5 :])])
        hash_sets = list(FOUR_WORD_SIMILARITY.hashed_sets(ByteTexts.of(texts)))
        left, right = (
            np.append(hashes, [NO_VALUE] * 64)[None, :64] for hashes in hash_sets
        )
        required = FOUR_WORD_SIMILARITY.required_overlap(
            np.array([len(hashes) for hashes in hash_sets])
        )
        assert union_overlaps(left, right)[0] >= required.max()


@pytest.mark.parametrize("size", [3, 60, 64, 70, 5000])
def test_parity_bitmaps_never_overestimate_symmetric_difference(size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, size + 12)
    narrow = parity_bitmap(hashes[:size])
    wide = parity_bitmap(hashes[2:])
    folded = np.bitwise_xor.reduce(wide.reshape(-1, len(narrow)))
    assert 8 <= np.bitwise_count((narrow ^ folded).view(np.uint64)).sum() <= 14


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="sketch_size"):
        SimilarityConfig(threshold=0.3, sketch_size=8)
