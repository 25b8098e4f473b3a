"""Source mixing to target weights using Efraimidis-Spirakis sampling.

Each source is allocated a share of the budget, which is first filled with as many full epochs as
fit. For the remainder, each document gets an exponential random key divided by its quality weight,
and documents are selected in key order until their cumulative size reaches the target. This is
weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Only sizes and keys are sorted. The result is one cutoff key per source, so the texts are not
shuffled as long as the per-source table fits within Spark's broadcast threshold.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshjoin.functions.sql_text import quote
from freshjoin.llm.arrays import ByteTexts, Words, split_batches_by_bytes
from freshjoin.llm.documents import coalesced_doc_id, document_text
from freshjoin.llm.prefix_sums import with_prefix_sums
from freshjoin.llm.text import WHITE_SPACE
from freshjoin.sources.scratch import snapshot

BATCH_BYTES = 4 << 20
MIN_QUALITY = 1e-6
# Bytes that are rare in prose: uppercase letters, digits and punctuation other than "," and ".".
NON_PROSE_BYTES = bytes(range(0x21, 0x61)).translate(None, b",.") + b"{|}~"


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget is ``budget_share`` times the total size, allocated in proportion to the ``weight``
    of each ``source`` in ``weights``. Targets are capped at ``max_epochs`` times the source size,
    and the excess is redistributed. ``size`` defaults to ``word_count`` and ``quality`` to
    ``prose_ratio``.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies),
    overwriting existing columns with those names. Documents are never truncated, so each source
    ends up within half a document of its target. The mix is deterministic for a given input and
    seed.

    A null source is treated as a regular source; sources without a positive weight get no copies.
    Null and empty texts have size 0, and a null or non-positive quality is treated as
    ``MIN_QUALITY``. Sampling keys depend on id (including null) and text, so duplicate rows tie and
    are selected together. Empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    size = word_count(F.col("text")) if size is None else size
    quality = prose_ratio(F.col("text")) if quality is None else quality
    size = F.greatest(size.cast("long"), F.lit(0))
    sampling_key = _exponential_draw(seed) / F.greatest(quality, F.lit(MIN_QUALITY))

    draws = snapshot(
        documents.select("source", size.alias("size"), sampling_key.alias("key"))
    )
    targets = snapshot(
        _compute_source_targets(draws, weights, budget_share, max_epochs)
    )
    quotas = snapshot(_add_sampling_cutoffs(draws, targets))

    keyed_docs = documents.withColumn(
        "_draw", F.struct(size.alias("size"), sampling_key.alias("key"))
    )
    draw = keyed_docs["_draw"]
    copies = quotas["epochs"] + F.when(draw["key"] <= quotas["last_key"], 1).otherwise(
        0
    )
    new_columns = {
        "size": draw["size"],
        "source_size": quotas["source_size"],
        "target": quotas["target"],
        "copies": copies,
        "taken": draw["size"] * copies,
    }
    passthrough_columns = (
        keyed_docs[quote(name)]
        for name in documents.drop(*new_columns, "_draw").columns
    )
    return keyed_docs.join(
        quotas, keyed_docs["source"].eqNullSafe(quotas["source"])
    ).select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items())
    )


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode ``mix_sources`` output into one row per copy, with a 1-based ``epoch``."""
    epochs = F.slice(
        F.sequence(F.lit(0), F.col("copies")), 2, F.col("copies").cast("int")
    )
    return mixed.withColumn("epoch", F.explode(epochs))


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    sources = snapshot(documents.select("source").distinct())
    ranked = with_prefix_sums(sources, {"rank": F.lit(1)}, [F.asc_nulls_last("source")])
    weight_index = (F.col("rank") % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return ranked.select("source", weight.alias("weight"))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return _apply_text_metric(
        text, "long", lambda texts: Words.of(texts, WHITE_SPACE.encode()).counts
    )


def prose_ratio(text: Column) -> Column:
    """Return the fraction of bytes that are typical of prose, as a cheap quality weight in [0, 1]."""

    def compute_ratio(texts: ByteTexts) -> np.ndarray:
        n_non_prose = np.diff(
            np.searchsorted(np.flatnonzero(texts.mask(NON_PROSE_BYTES)), texts.offsets)
        )
        return 1 - n_non_prose / np.maximum(texts.lengths, 1)

    return _apply_text_metric(text, "double", compute_ratio)


def _apply_text_metric(
    text: Column, data_type: str, metric_fn: Callable[[ByteTexts], np.ndarray]
) -> Column:
    @F.arrow_udf(data_type)
    def compute_metric(texts: pa.Array) -> pa.Array:
        slices = split_batches_by_bytes(texts, BATCH_BYTES)
        return pa.array(
            np.concatenate([metric_fn(ByteTexts.of(texts[rows])) for rows in slices])
        )

    return compute_metric(text)


def _exponential_draw(seed: int) -> Column:
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), coalesced_doc_id(), document_text()), 12
    )
    return -F.log((bits + 0.5) / 2**52)


def _compute_source_targets(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's size, target size and number of full epochs within the target."""
    sources = snapshot(
        draws.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.greatest(F.max("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
        .withColumn("cap", F.col("source_size") * float(max_epochs))
    )
    size_per_weight = _solve_size_per_weight(sources, budget_share)
    target = F.least("cap", F.col("weight") * size_per_weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _solve_size_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for the size per unit of weight at which the capped targets sum to the budget.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming that exactly
    the first k are capped gives a lower bound that is exact for some k, so the solution is the
    maximum over all k.
    """
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_size or not total_weight:
        return 0.0
    prefix_sums = with_prefix_sums(
        sources.filter("weight > 0"),
        {"capped_size": F.col("cap"), "capped_weight": F.col("weight")},
        [F.col("cap") / F.col("weight"), "source"],
    )
    size_per_weight = F.try_divide(
        budget_share * total_size - F.col("capped_size"),
        total_weight - F.col("capped_weight"),
    )
    return prefix_sums.agg(F.max(size_per_weight)).first()[0]


def _add_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``last_key``, the largest key sampled in each source's partial epoch, or null if none."""
    prefix_sums = with_prefix_sums(
        draws, {"before": F.col("size")}, ["key"], group_by=["source"]
    )
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    is_selected = F.col("before") + F.col("size") / 2 < remainder
    return (
        prefix_sums.join(targets, prefix_sums["source"].eqNullSafe(targets["source"]))
        .groupBy(*(targets[name] for name in targets.columns))
        .agg(F.max(F.when(is_selected, F.col("key"))).alias("last_key"))
    )
