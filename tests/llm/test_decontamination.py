"""Test that the FM-index finds every occurrence of each benchmark n-gram, with no false positives."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin.llm.arrays import lengths_to_offsets
from freshjoin.llm.decontamination import find_contamination, remove_hit_spans
from freshjoin.llm.fm_index import FmIndex
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

PHRASES = st.lists(
    st.lists(st.integers(1, 9), min_size=1, max_size=3), min_size=1, max_size=9
)


def benchmark(spark, items=()):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(
                        str(match_id) for match_id in item_ids if match_id is not None
                    )
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), 0 < len(
            words
        ) <= 20 * len(hit_positions)


def assert_matches_brute_force(spark, rows, items, **options):
    report_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), **options
    )
    actual = report_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        brute_force(rows, items), key=repr
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 5), max_size=150), PHRASES, st.integers(1, 20))
def test_fm_index_matches_linear_scan(sequence, phrases, sample_step):
    lengths = np.array([len(phrase) for phrase in phrases])
    index = FmIndex(np.array(sequence, np.int64), sample_step)
    matches = index.find(
        np.concatenate(phrases), lengths_to_offsets(lengths)[:-1], lengths
    )
    assert sorted(zip(*matches)) == [
        (phrase_idx, start)
        for phrase_idx, phrase in enumerate(phrases)
        for start in range(len(sequence))
        if sequence[start : start + len(phrase)] == phrase
    ]


def test_merges_and_removes_hit_spans_per_document(spark):
    rows = [
        (1, "Ünd RED-fox, blue sky! Then red"),
        (2, "fox red fox"),
        (3, "red fox"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(9, "red fox"), (10, "Blue  sky")])
    report_df = find_contamination(docs_df, benchmark_df)
    first_doc = report_df.filter("doc_id = 1").first()
    assert (first_doc.n_words, first_doc.n_hit, first_doc.item_ids) == (
        7,
        4,
        ["10", "9"],
    )
    assert first_doc.spans == [(1, 5, 5, 22)]
    cleaned_df = remove_hit_spans(docs_df, report_df)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "Ünd ! Then red"), (2, "fox "), (3, ""), (4, None)]
    assert_rows_equal(cleaned_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "options", [{}, {"shard_bytes": 900, "benchmark_block_bytes": 200}]
)
def test_ngrams_short_items_and_five_percent_threshold(spark, options):
    item = prose("item", 30).split()
    items = [
        (1, " ".join(item)),
        (2, " ".join(item[10:25])),
        (3, "short one"),
        (3, "short one"),
    ]
    items += [(None, "no id"), (4, None), (5, "?!"), (6, prose("twice", 13))]
    rows = [
        (n, f"{prose(n, 5)} {' '.join(item[n : 2 * n])}. Short ONE")
        for n in range(10, 16)
    ]
    rows += [(n, " ".join(item[:13]) + " " + prose(n, n)) for n in (247, 248)]
    rows += [
        (20, "short"),
        (21, "one, no id"),
        (22, " ".join(item * 2)),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, items, **options)


def test_empty_inputs(spark):
    assert_matches_brute_force(spark, [(1, "some text")], [])
    assert_matches_brute_force(spark, [], [(1, "some text")])
