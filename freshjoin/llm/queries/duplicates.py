"""Deduplication jobs for documents, lines and passages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshjoin.llm.exact_dedup import find_exact_duplicates
from freshjoin.llm.line_dedup import remove_repeated_lines
from freshjoin.llm.near_dedup import find_near_duplicates
from freshjoin.llm.queries.tables import read_table
from freshjoin.llm.sketches import SimilarityConfig
from freshjoin.llm.substring_dedup import remove_repeated_passages

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normalised ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normalised) AS text_sha256
FROM texts
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace and mark the longest as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 over four-word shingles."""
    similarity = SimilarityConfig(shingle_words=4, threshold=0.8)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), similarity)


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines of 10+ characters seen in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_chars=10
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
