"""Jobs that judge documents and pages: quality, benchmark overlap and URL rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshjoin.llm.convnet import ByteConvNet
from freshjoin.llm.decontamination import find_contamination
from freshjoin.llm.quality import score_quality, train_quality_model
from freshjoin.llm.queries.tables import read_table
from freshjoin.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from freshjoin.sources.folder import Folder

MIN_QUALITY_SCORE = 0.7

SITE_RULES = [
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
]
# Applied when no site rule matches: URLs without a host, ad servers, login/cart pages, downloads.
BLOCKED_URL_PATTERNS = [
    ".",
    "./**",
    ".ads.**",
    "**/wp-admin/**",
    "**/login",
    "**/login.*",
    "**/cart/**",
    "**/*.exe",
    "**/*.zip",
    "**/*.mp?",
]


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout set used to measure accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_quality_model(folder: Folder) -> ByteConvNet:
    """Train the quality model on a data folder's documents, excluding the held-out labels."""
    documents = read_table(folder.spark, folder.path, "documents")
    labels = read_table(folder.spark, folder.path, "labels")
    return train_quality_model(documents, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out labels."""
    model = fit_quality_model(Folder(spark, data_dir))
    scored = score_quality(
        read_table(spark, data_dir, "documents"), model, MIN_QUALITY_SCORE
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT kind, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 13)
), hits AS (
    SELECT document.id, CAST(item.id AS VARCHAR) AS item_id,
           unnest(range(document.start, document.start + document.width)) AS position
    FROM runs AS document JOIN runs AS item USING (phrase)
    WHERE document.kind = 'document' AND item.kind = 'item'
), totals AS (
    SELECT id, count(DISTINCT position) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and flag overlap of 5% or more."""
    documents = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        documents, benchmark, window_words=13, min_hit_percent=5
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


SITE_RULE_MATCHES_SQL = """
WITH rules (verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching site rule, falling back to the blocklist."""
    rules = build_site_rules(SITE_RULES) + [
        UrlRule(BLOCK, pattern) for pattern in BLOCKED_URL_PATTERNS
    ]
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, default=ALLOW
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")
