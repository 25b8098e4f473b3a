"""Pipeline stages that turn a raw corpus into token files.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is the previous stage's output and
``data_dir`` holds the auxiliary tables. All but the last preserve the columns of ``docs``,
regardless of their names, and leave values unchanged. Very long texts are never truncated, and
every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshjoin.llm.decontamination import find_contamination
from freshjoin.llm.documents import document_text, exclude_documents
from freshjoin.llm.mixing import explode_epochs
from freshjoin.llm.near_dedup import drop_near_duplicates
from freshjoin.llm.quality import quality_score
from freshjoin.llm.queries.filters import MIN_QUALITY_SCORE, fit_quality_model
from freshjoin.llm.queries.outputs import build_standard_mix, store_tokens
from freshjoin.llm.queries.tables import read_table
from freshjoin.llm.sketches import SimilarityConfig
from freshjoin.sources.folder import Folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a model on the folder's labelled documents and keep documents scoring 0.7 or more.

    Scores depend only on the text, with null treated as empty, so duplicate rows are kept or
    dropped together. Training needs both positive and negative labels; without them, every
    document is kept.
    """
    model = fit_quality_model(Folder(spark, data_dir))
    if not model.is_trained:
        return docs
    return docs.filter(quality_score(document_text(), model) >= MIN_QUALITY_SCORE)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity of 0.8 or more over five-word shingles. Texts with
    no words are not clustered. One copy of each duplicate row is kept, and null ids sort last.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words covered by 13-grams from ``benchmark``.

    Null and empty texts are never contaminated. Rows that share an id, including null, are kept or
    dropped together.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    report = find_contamination(docs, benchmark, window_words=13, min_hit_percent=5)
    return exclude_documents(docs, report.filter("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, returning zero, one or two copies of each document.

    Copies keep their id. Null is treated as a separate source, a null text has no words, and
    duplicate rows are sampled the same number of times.
    """
    packed = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return explode_epochs(build_standard_mix(packed)).select("document.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: Folder | None = None
) -> DataFrame:
    """Write every row's token ids to ORC files and return the index read back from them.

    Each copy of a document has its own offset, null ids sort last, and null text counts as empty.
    """
    return store_tokens(docs, folder)
