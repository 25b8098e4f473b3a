"""Tests for the ORC token store: tokenizer parity, document ordering and data skipping."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from freshjoin.llm.arrays import ByteTexts
from freshjoin.llm.token_store import (
    OrcLayout,
    index_tokens,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from freshjoin.llm.tokenizing import BatchEncoder
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose, rank

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\u00a0",
    "\u2003",
    "a",
    "é",
    "語",
    "😀",
    "1",
    "'s",
    "!",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
        "".join
    )
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_text(encoding="utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def get_expected_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_batch_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode(ByteTexts.of(pa.array(texts, pa.string())), end_id=0)
    assert actual.to_pylist() == [
        get_expected_token_ids(tokenizer, text) for text in texts
    ]


@pytest.mark.usefixtures("many_partitions")
def test_round_trip_with_edge_case_rows(spark, root, path):
    rows = [
        (n * 37 % 200, prose(n, n % 40)) for n in range(200)
    ] + make_edge_case_rows()
    write_tokens(documents(spark, rows), root, path)

    files = sorted(Path(root.path).glob("*.orc"))
    stored = [
        tuple(row.values())
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    tokenizer = Tokenizer.from_file(str(path))
    assert len(files) > 1
    assert [doc_id for doc_id, _ in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=rank
    )
    assert sorted(map(repr, stored)) == sorted(
        repr((n, get_expected_token_ids(tokenizer, t))) for n, t in rows
    )

    offset, expected = 0, []
    for doc_id, token_ids in stored:
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert_rows_equal(index_tokens(root), expected)


def get_scanned_row_count(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_row_indexes_and_bloom_filters_skip_other_documents(spark, root, path):
    even_ids_df = spark.range(0, 100_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    layout = OrcLayout(stripe_bytes=20_000, false_positive_rate=1e-6)
    write_tokens(even_ids_df, root, path, layout=layout)
    assert max(orc.ORCFile(file).nstripes for file in Path(root.path).glob("*.orc")) > 1
    assert [row.doc_id for row in read_tokens(root, [5000]).collect()] == [5000]
    assert 0 < get_scanned_row_count(read_tokens(root, [5000])) <= 1000
    assert get_scanned_row_count(read_tokens(root, [5001])) == 0


def test_write_accepts_empty_input_and_rejects_existing_output(spark, root, path):
    write_tokens(documents(spark), root, path)
    assert_rows_equal(index_tokens(root), [])
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark), root, path)
