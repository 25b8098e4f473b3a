"""Quality classification with a byte-level convolutional network trained on a labelled sample.

Training uses at most ``max_texts`` documents and ``max_chunks`` evenly spaced chunks per document,
which is 74 MB with the defaults. Scoring covers every byte of every document and requires no
shuffle, since the model is only a few kilobytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.llm import convnet
from freshjoin.llm.arrays import ByteTexts, expand_counts, lengths_to_offsets
from freshjoin.llm.convnet import CHUNK_BYTES, ByteConvNet, TrainingConfig
from freshjoin.llm.documents import ROW_KEY, document_text, select_keyed_texts
from freshjoin.sources.scratch import snapshot


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_texts: int = 8000,
    max_chunks: int = 12,
    training: TrainingConfig = TrainingConfig(),
) -> ByteConvNet:
    """Train a model on a uniform sample of the documents labelled 0 or 1 in ``labels``.

    Labels are joined to documents on ``doc_id``. Null ids and other label values are ignored, and
    the highest label is used if an id has several. If either class is missing, as with empty input,
    the model predicts the smoothed positive rate for every text, or 0.5 if there are no labels.
    """
    label = F.col(label_column).cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sampling_key = F.xxhash64(F.lit(training.seed), "doc_id")
    shuffled_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).orderBy(sampling_key, "doc_id")
    labelled = select_keyed_texts(documents).join(
        F.broadcast(shuffled_labels.limit(max_texts)), "doc_id"
    )
    schema = "doc_id long, variant long, label int, chunks binary"
    examples = snapshot(
        labelled.mapInArrow(partial(_sample_chunks, max_chunks), schema)
    )
    if examples.count() > max_texts:  # Only possible with duplicate ids.
        examples = examples.orderBy(sampling_key, *ROW_KEY).limit(max_texts)
    sample = examples.toArrow().sort_by([(name, "ascending") for name in ROW_KEY])
    packed = ByteTexts.of(sample["chunks"])
    chunks = packed.data.view(np.int16).reshape(-1, CHUNK_BYTES)
    offsets = packed.offsets // (CHUNK_BYTES * chunks.itemsize)
    return convnet.train(chunks, offsets, sample["label"].to_numpy(), training)


def score_quality(
    documents: DataFrame, model: ByteConvNet, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with those names are overwritten. Scores depend only on the text, so duplicate
    rows get the same score and nulls in other columns pass through. Null texts are scored as empty
    strings, long texts are not truncated, and empty input returns no rows.
    """
    scored = documents.withColumn("score", quality_score(document_text(), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_score(text: Column, model: ByteConvNet) -> Column:
    """Return the model's predicted probability of label 1 for each text."""

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(ByteTexts.of(texts)))

    return F.arrow_udf(predict_proba, "double")(text)


def _sample_chunks(
    max_chunks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ByteTexts.of(batch["text"])
        n_chunks = convnet.chunk_counts(texts.lengths)
        n_sampled = np.minimum(n_chunks, max_chunks)
        text_indices, sample_indices = expand_counts(n_sampled)
        chunks = convnet.extract_chunks(
            texts,
            text_indices,
            sample_indices * n_chunks[text_indices] // n_sampled[text_indices],
        )
        offsets = lengths_to_offsets(n_sampled * CHUNK_BYTES * chunks.itemsize)
        packed = ByteTexts(chunks.view(np.uint8).ravel(), offsets)
        column = packed.to_arrow().cast(pa.binary())
        yield batch.drop_columns("text").append_column("chunks", column)
