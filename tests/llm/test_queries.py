"""Test the built-in jobs on the sample tables against SQL or brute-force reference implementations."""

import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freshjoin.llm.queries import duplicates, filters, outputs
from freshjoin.llm.token_store import resolve_tokenizer_path
from tests.helpers import assert_matches_sql, assert_rows_equal, run_duckdb_sql
from tests.llm import test_near_dedup, test_substring_dedup


@pytest.fixture(scope="module")
def texts(sample_dir):
    rows = run_duckdb_sql(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ).to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (duplicates.exact_duplicates, duplicates.EXACT_DUPLICATES_SQL),
        (duplicates.repeated_lines, duplicates.REPEATED_LINES_SQL),
        (filters.benchmark_overlap, filters.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["exact duplicates", "repeated lines", "benchmark overlap"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_matches_sql(job(spark, sample_dir), sample_dir, statement)


def test_url_verdicts(spark, sample_dir):
    verdicts_df = filters.url_verdicts(spark, sample_dir).drop("pattern")
    site_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_matches_sql(site_verdicts_df, sample_dir, filters.SITE_RULE_MATCHES_SQL)


def test_archived_pages(spark, sample_dir):
    records_df = outputs.archived_pages(spark, sample_dir).drop("url_key", "position")
    assert_matches_sql(records_df, sample_dir, outputs.PAGE_RECORDS_SQL)


def test_near_duplicates(spark, sample_dir, texts):
    assert_rows_equal(
        duplicates.near_duplicates(spark, sample_dir),
        test_near_dedup.brute_force(texts),
    )


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (*counts, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, spans, deduped_bytes in test_substring_dedup.brute_force(texts, 50)
    ]
    assert_rows_equal(duplicates.repeated_passages(spark, sample_dir), expected)


def test_token_index(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(outputs.TOKENIZER)))
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for _, text in texts
    ]
    expected = [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for (doc_id, _), doc_tokens, start in zip(
            texts, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert_rows_equal(outputs.token_index(spark, sample_dir), expected)


def test_source_mix(spark, sample_dir):
    sources = run_duckdb_sql(
        sample_dir,
        """SELECT any_value(target) AS target, any_value(source_size) AS size,
                  sum(taken)::BIGINT AS taken, max(size) AS longest, max(copies) AS copies
           FROM mix JOIN documents USING (doc_id) GROUP BY source ORDER BY source""",
        mix=outputs.source_mix(spark, sample_dir),
    ).to_pandas()
    weights = np.resize([3, 1, 2], len(sources))
    caps = 2 * sources["size"].to_numpy()
    targets = np.zeros(len(sources))
    while (remaining_budget := 0.75 * caps.sum() - targets.sum()) > 1e-6:
        active_weights = weights * (targets < caps)
        targets = np.minimum(
            caps, targets + remaining_budget * active_weights / active_weights.sum()
        )
    assert sources.target.tolist() == pytest.approx(targets)
    assert (abs(sources.taken - sources.target) <= sources.longest / 2).all()
    assert sources.copies.max() == 2


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    recalls = run_duckdb_sql(
        data_dir,
        """SELECT avg((predicted = quality)::INT) AS recall FROM scores JOIN labels USING (doc_id)
           WHERE held_out GROUP BY quality""",
        scores=filters.quality_scores(spark, data_dir),
    )["recall"].to_pylist()
    assert len(recalls) == 2
    assert min(recalls) >= 0.9
