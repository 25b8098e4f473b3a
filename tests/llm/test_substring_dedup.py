"""Tests for suffix ordering in the column-wise BWT and substring deduplication across shards."""

import random
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.collection_bwt import Collection, build_transforms
from freshjoin.llm.substring_dedup import remove_repeated_passages
from freshjoin.llm.task_files import SpillFolder
from tests.llm.corpus import documents, make_edge_case_rows, prose, rank

STRINGS = st.lists(st.text("ab\x00é", min_size=1, max_size=9), min_size=1, max_size=8)


def brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(texts, key=lambda row: rank(row[0])):
        for offset in range(len(data) - window + 1):
            first_doc_ids.setdefault(data[offset : offset + window], doc_id)
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if first_doc_ids[data[offset : offset + window]] != doc_id:
                mask[offset : offset + window] = b"\1" * window
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        deduped = bytes(byte for byte, masked in zip(data, mask) if not masked)
        yield doc_id, len(data), sum(mask), [
            (run[0], run[-1] + 1) for run in runs
        ], deduped


def collect_dedup_results(spark, rows, window, **options):
    results = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    return [
        (*row[:3], [tuple(span) for span in row.spans], bytes(row.kept))
        for row in results
    ]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = collect_dedup_results(spark, rows, window, **options)
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 4))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, groups, rounds):
    spill_dir = tmp_path_factory.mktemp("spill")
    collections = [Collection(ByteTexts.of(pa.array(strings))) for strings in groups]
    with SpillFolder(f"file:{spill_dir}") as spill:
        transforms = list(build_transforms(collections, spill, rounds))
    assert not list(spill_dir.iterdir())
    for strings, collection, (bwt, lcp) in zip(
        groups, collections, transforms, strict=True
    ):
        data = [string.encode() for string in strings]
        positions = [
            (n, offset)
            for n, text in enumerate(data)
            for offset in range(len(text) + 1)
        ]
        suffixes = sorted((data[n][offset:], n, offset) for n, offset in positions)
        assert bwt.tolist() == [
            data[n][offset - 1] + 1 if offset else 0 for _, n, offset in suffixes
        ]
        adjacent_pairs = zip(suffixes, suffixes[1:])
        assert lcp.tolist() == [
            0,
            *(len(commonprefix([a[0], b[0]])) for a, b in adjacent_pairs),
        ]
        assert list(zip(*collection.suffix_array(bwt))) == [
            suffix[1:] for suffix in suffixes
        ]


def test_matches_use_original_text_and_respect_document_boundaries(spark):
    rows = [(1, "abcd"), (2, "efabcdgh"), (3, "cdef-cdgh-fabc"), (4, "wxyzwxyz")]
    assert sorted(collect_dedup_results(spark, rows, 4)) == [
        (1, 4, 0, [], b"abcd"),
        (2, 8, 4, [(2, 6)], b"efgh"),
        (3, 14, 8, [(5, 9), (10, 14)], b"cdef--"),
        (4, 8, 0, [], b"wxyzwxyz"),
    ]


@pytest.mark.parametrize("window", [1, 9, 50, 300])
def test_deduplicates_repetitive_texts_across_shards(spark, window):
    rng = random.Random(window)
    parts = ["a" * 70, "ab" * 40, "é" * 30, *(prose(n, n) for n in range(1, 50, 4))]
    rows = [(n, "".join(rng.choices(parts, k=rng.randint(0, 5)))) for n in range(60)]
    assert_matches_brute_force(
        spark, rows, window, block_bytes=3000, frequent_documents=12
    )


def test_deduplicates_high_frequency_passage(spark):
    passages = [prose("frequent", 20), "", "x"]
    rows = [
        (n, f"{prose(n, 8)} {passages[n % 3]} {prose(n // 6, 8)}") for n in range(3000)
    ]
    assert_matches_brute_force(
        spark, rows, 50, block_bytes=300_000, frequent_documents=500
    )


def test_handles_edge_case_rows(spark):
    assert_matches_brute_force(spark, make_edge_case_rows(), 50, block_bytes=100_000)


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(spark, [], 50) == []
