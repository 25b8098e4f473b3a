"""Test that block-based exact deduplication finds the same groups as full-text comparison."""

import hashlib
import re
from collections import defaultdict

import pytest

from freshjoin.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose, rank


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append(
            (-len(text or ""), rank(doc_id), doc_id)
        )
    for text, members in groups.items():
        keep_id = min(members)[2]
        digest = hashlib.sha256(text.encode()).hexdigest()
        for _, _, doc_id in members:
            yield doc_id, keep_id, len(members), doc_id == keep_id, digest


def test_keeps_longest_original_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab c"), (2, "a b\tc"), (3, "a\nb c"), (4, "AB c"), (5, "ab\u00a0c")]
    actual_df = find_exact_duplicates(documents(spark, rows)).drop("text_sha256")
    expected = [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)]
    expected += [(4, 4, 1, True), (5, 5, 1, True)]
    assert_rows_equal(actual_df, expected)


@pytest.mark.usefixtures("many_partitions")
def test_reordered_or_repeated_blocks_are_not_duplicates(spark):
    texts = [
        "ab",
        "abab",
        "ababab",
        "abababab",
        "abcd",
        "cdab",
        "abc",
        "a",
        "abcdab",
        "😀😀😀",
        "😀😀",
    ]
    rows = list(enumerate(texts + texts[::2]))
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), block_chars=2), brute_force(rows)
    )


def test_handles_skewed_groups_and_blocks(spark):
    templates = ["one common text", "samehead{0}", "{0}"]
    rows = [(n, templates[n % 3].format(n)) for n in range(3000)]
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), block_chars=8), brute_force(rows)
    )


def test_edge_case_rows(spark):
    actual_df = find_exact_duplicates(
        documents(spark, make_edge_case_rows()), block_chars=16_384
    )
    assert_rows_equal(actual_df, brute_force(make_edge_case_rows()))


def test_whitespace_sensitive_matching(spark):
    rows = [(1, prose(1, 5)), (2, prose(1, 5)), (3, prose(1, 5) + " ")]
    actual_df = find_exact_duplicates(documents(spark, rows), ignore_white_space=False)
    assert_rows_equal(actual_df.select("doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3)])


def test_empty_input(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark)), [])
