"""Tests for glob automaton parity with regular expressions and longest-match site rules."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.glob_automaton import NO_MATCH, GlobAutomaton
from freshjoin.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from tests.helpers import assert_rows_equal, create_df, get_executed_plan
from tests.llm.corpus import with_conflicting_columns

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
GLOB_PATTERNS = st.lists(
    st.sampled_from(["a", "é", "/", "*", "**", "?", r"\*"]), max_size=7
).map("".join)
SITE_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "test"),
]


def pages(spark, urls=()):
    rows = [(None, url) for url in urls]
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", rows)
    )


def find_first_regex_match(patterns, text):
    for index, pattern in enumerate(patterns):
        tokens = re.findall(r"\*\*|\\.|.", pattern)
        if re.fullmatch(
            "".join(GLOB_TO_REGEX.get(t, re.escape(t[-1])) for t in tokens), text, re.S
        ):
            return index
    return NO_MATCH


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 130),
    st.lists(GLOB_PATTERNS, max_size=30),
    st.lists(st.text("aé/*\n", max_size=6)),
)
def test_automaton_matches_regex_reference(padding, patterns, texts):
    patterns = [
        "x" * padding,
        *patterns,
    ]  # Shift the other patterns across machine word boundaries.
    actual = GlobAutomaton(patterns).first_match(
        ByteTexts.of(pa.array(texts, pa.string()))
    )
    assert actual.tolist() == [find_first_regex_match(patterns, text) for text in texts]


def test_matches_pattern_spanning_multiple_machine_words():
    automaton = GlobAutomaton(["ab" * 100 + "*c"])
    texts = ByteTexts.of(pa.array(["ab" * 100 + "xxc", "ab" * 99 + "xxc"]))
    assert automaton.n_words == 4
    assert automaton.first_match(texts).tolist() == [0, NO_MATCH]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "x/" * 10_000
    expected = [
        (
            "http://Example.COM/en/a?q=/x#f",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, ALLOW),
        ("http://É.org/.example.com/en/", "É.org", "/.example.com/en/", None, ALLOW),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, ALLOW),
        ("a?b://c.test#d://e", "c.test", "", "test", BLOCK),
        ("http://example.org/a/b.exe", "example.org", "/a/b.exe", None, BLOCK),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        *((url, "", "", None, ALLOW) for url in ("example.com/en/", "", None, None)),
    ]
    rules = [*build_site_rules(SITE_RULES), UrlRule(BLOCK, "**/*.exe")]
    result_df = apply_url_rules(pages(spark, [row[0] for row in expected]), rules)
    assert_rows_equal(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_empty_rules_and_input_and_rejects_unknown_verdict(spark):
    assert_rows_equal(
        apply_url_rules(pages(spark, ["http://a/"]), [], BLOCK).select("verdict"),
        [(BLOCK,)],
    )
    assert_rows_equal(apply_url_rules(pages(spark), build_site_rules(SITE_RULES)), [])
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "**")
