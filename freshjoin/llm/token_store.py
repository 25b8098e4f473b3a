"""Token ids stored as ORC files in ascending order of ``doc_id``.

A row is ``(doc_id, token_ids)``. ORC writes ids and list lengths as run-length encoded integer
streams, in stripes that tasks can read in parallel. Each stripe has a row index and Bloom filters
on ``doc_id``, so point lookups skip non-matching files, stripes and row groups.
"""

import os
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.llm.arrays import ByteTexts, byte_bounded_batches
from freshjoin.llm.documents import ROW_KEY, select_keyed_texts, restore_null_id
from freshjoin.llm.prefix_sums import with_prefix_sums
from freshjoin.llm.tokenizing import BatchEncoder
from freshjoin.sources.folder import Folder
from freshjoin.sources.scratch import snapshot

TOKENS_SCHEMA = "doc_id long, token_ids array<int>"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row group size and Bloom filter false positive rate."""

    stripe_bytes: int = 32 << 20
    rows_per_group: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",  # The first format version with RLE v2.
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": min(self.rows_per_group, 10_000),
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"name the tokenizers' folder or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(folder) / name


def write_tokens(
    documents: DataFrame,
    folder: Folder,
    tokenizer_path: str | Path,
    end_id: int = 0,
    special_tokens_as_text: bool = False,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a folder that must not exist yet.

    The tokenizer's JSON file is read on the driver and broadcast. Texts are sorted before they are
    encoded, so each is encoded once and the ids are never shuffled.

    A null or empty text encodes to just ``end_id``, and long texts are never truncated. Duplicate
    rows are all stored, rows with equal ids have a deterministic order, and null ids sort last.
    Other columns are ignored, and an empty table produces an empty store.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_json}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast across tasks, which preserves the encoder's cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = BatchEncoder(state["tokenizer"], special_tokens_as_text)
        for batch in byte_bounded_batches(batches, BATCH_BYTES):
            token_ids = state["encoder"].encode(ByteTexts.of(batch["text"]), end_id)
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    ordered = (
        select_keyed_texts(documents)
        .repartitionByRange(*ROW_KEY)
        .sortWithinPartitions(*ROW_KEY)
    )
    tokens = ordered.select(restore_null_id(), "text").mapInArrow(encode, TOKENS_SCHEMA)
    tokens.write.options(**layout.options()).orc(folder.path)


def read_tokens(folder: Folder, doc_ids: Collection[int] | None = None) -> DataFrame:
    """Read all stored rows, or only ``doc_ids``. Filters on ``doc_id`` use the ORC indexes."""
    tokens = folder.spark.read.schema(TOKENS_SCHEMA).orc(folder.pattern)
    return (
        tokens
        if doc_ids is None
        else tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def index_tokens(folder: Folder) -> DataFrame:
    """Read a token store and compute each document's offset in the token stream.

    Returns ``doc_id``, ``start`` (the number of preceding tokens), ``n_tokens`` and ``ids_crc32``,
    the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    entries = read_tokens(folder).select(
        "doc_id",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        "token_ids",
    )
    schema = "doc_id long, split long, row long, n_tokens long, ids_crc32 long"
    summaries = snapshot(entries.mapInArrow(_summarize_tokens, schema))
    storage_order = [F.asc_nulls_last("doc_id"), "split", "row"]
    with_offsets = with_prefix_sums(
        summaries, {"start": F.col("n_tokens")}, storage_order
    )
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def _summarize_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = batch["token_ids"]
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(token_lists.offsets.to_numpy())
        checksums = [zlib.crc32(ids[start:end]) for start, end in bounds]
        yield (
            batch.drop_columns("token_ids")
            .append_column("n_tokens", token_lists.value_lengths().cast(pa.int64()))
            .append_column("ids_crc32", pa.array(checksums, pa.int64()))
        )
