"""Tests for WARC archive round trips and global ordering of the capture index."""

import gzip
import hashlib
from datetime import timedelta
from io import BytesIO
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshjoin.errors import AlreadyExistsError
from freshjoin.llm.capture_index import with_capture_history, index_captures, url_key
from freshjoin.llm.loser_tree import merge_runs
from freshjoin.llm.warc import read_archives, resolve_revisits, write_archives
from freshjoin.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    Record,
    read_records,
)
from tests.helpers import START_TIME, assert_rows_equal, create_df
from tests.llm.corpus import prose, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic payload that looks like the start of another record.
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def pages(spark, rows=(), extra_ddl=""):
    schema = f"page_id bigint, url string, html string{extra_ddl}"
    return with_conflicting_columns(create_df(spark, schema, rows).repartition(3))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.sampled_from([1.0, 2.0])).map(sorted),
        max_size=11,
    )
)
def test_loser_tree_merge_matches_stable_sort(runs):
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_round_trip_with_revisits_and_edge_case_rows(spark, root):
    url = "http://example.org/"
    long_html = prose("page", 200_000)
    expected = [
        (1, url, LARGE, "revisit", 7),
        (None, url, LARGE, "revisit", 7),
        (7, url, LARGE, "response", None),
        (7, url, LARGE, "response", None),
        (2, url, SMALL, "response", None),
        (3, url, SMALL, "response", None),
        (4, None, None, "response", None),
        (5, "http://example.org/é", "", "response", None),
        (6, url, FAKE_RECORD_HEADER, "response", None),
        (0, url, long_html, "response", None),
    ]
    write_archives(pages(spark, [row[:3] for row in expected]), root)

    payloads = [(row[2] or "").encode() for row in expected]
    records_df = resolve_revisits(read_archives(root)).select(
        "page_id", "url", "payload"
    )
    assert_rows_equal(
        records_df, [(*row[:2], payload) for row, payload in zip(expected, payloads)]
    )
    columns = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    assert_rows_equal(
        index_captures(root).select(columns),
        [
            (r[0], *r[3:], len(p), hashlib.sha1(p).hexdigest())
            for r, p in zip(expected, payloads)
        ],
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("buffer_rows", [16, 100_000])
def test_capture_history_is_ordered_with_skewed_urls(spark, root, buffer_rows):
    hosts = ["hot" if n % 3 == 0 else f"site{n % 41}" for n in range(600)]
    times = [START_TIME + timedelta(seconds=n * 7 % 250) for n in range(600)]
    rows = [(n, f"https://{hosts[n]}.test/", f"page {n}", times[n]) for n in range(600)]
    write_archives(
        pages(spark, rows, ", at timestamp"), root, F.col("at"), archive_bytes=15_000
    )
    assert len(list(Path(root.path).glob("*.warc.gz"))) > 9

    index = (
        with_capture_history(index_captures(root, buffer_rows))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in index] == list(range(600))
    assert [row.page_id for row in index] == sorted(
        range(600), key=lambda n: (hosts[n], times[n])
    )
    assert [(row.capture_number, row.n_captures) for row in index[:200]] == [
        (number, 200) for number in range(1, 201)
    ]
    entry = index[123]
    gzip_member = (Path(root.path) / entry.archive).read_bytes()[entry.offset :][
        : entry.length
    ]
    assert gzip.decompress(gzip_member).endswith(
        f"page {entry.page_id}\r\n\r\n".encode()
    )


def test_url_key_canonicalizes_urls(spark):
    expected = [
        ("HTTPS://user@WWW.Example.org:443/A?b=1#top", "org,example)/A?b=1"),
        ("http://news.example.org:8080", "org,example,news:8080)/"),
        ("no scheme", "no scheme"),
        (None, ""),
    ]
    urls_df = create_df(spark, "url string", [row[:1] for row in expected])
    assert_rows_equal(urls_df.select("url", url_key(F.col("url"))), expected)


def test_prevents_header_injection_and_detects_corruption():
    # Synthetic inputs: a URL that attempts header injection, and corrupt records.
    capture = Capture(1, "http://a.test/\r\nWARC-Type: revisit", "2025-03-01T00:00:00Z")
    gzip_member = Record.of(capture, b"payload").compressed()
    ((_, _, record),) = read_records(BytesIO(gzip_member))
    assert (record.fields["WARC-Type"], record.payload) == ("response", b"payload")
    tampered = gzip.compress(
        gzip.decompress(gzip_member).replace(b"\npayload", b"\nPayload")
    )
    for corrupt_member in (gzip_member[:-5], tampered):
        with pytest.raises(CorruptArchiveError):
            list(read_records(BytesIO(corrupt_member)))


def test_ignores_orphan_file_from_failed_task_attempt(spark, root):
    write_archives(pages(spark, [(1, "http://a.test/", "x")]), root)
    (archive_path,) = Path(root.path).glob("*.warc.gz")
    archive_path.with_name("lost.warc.gz").write_bytes(archive_path.read_bytes())
    assert read_archives(root).count() == 1


def test_write_accepts_empty_input_and_rejects_existing_output(spark, root):
    write_archives(pages(spark), root / "an [odd] 1% name")
    assert_rows_equal(index_captures(root / "an [odd] 1% name"), [])
    with pytest.raises(AlreadyExistsError):
        write_archives(pages(spark), root)
