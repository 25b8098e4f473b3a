"""Shared id, text and row key helpers for document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.sources.scratch import snapshot

NO_ID = 2**63 - 1

# ``variant`` is a hash of the text, used only to distinguish different texts that share an id.
ROW_KEY = ["doc_id", "variant"]


def coalesced_doc_id() -> Column:
    """Return ``doc_id`` as a long, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def document_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def restore_null_id(column: str = "doc_id") -> Column:
    """Convert the sentinel from ``coalesced_doc_id`` back to null in an output column."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and text columns, all guaranteed non-null."""
    texts = documents.select(
        coalesced_doc_id().alias("doc_id"), document_text().alias("text")
    )
    return texts.select("doc_id", F.xxhash64("text").alias("variant"), "text")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` appears in ``rejected``, using a null-safe anti join.

    The ids are materialized first so that Spark knows their size and avoids shuffling the texts
    whenever the ids fit within the broadcast threshold.
    """
    ids = snapshot(rejected.select("doc_id"))
    return documents.join(
        ids, documents["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti"
    )
