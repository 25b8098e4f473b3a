"""Bundle small shuffle entries into one row of arrays per (sender, receiver) pair.

Each Spark row adds tens of bytes and about a microsecond on each side of a shuffle, which is too
much overhead for a two-integer entry. Spark still partitions and shuffles the bundles. The values
of a binary field are concatenated and compressed together, which halves the size of short texts.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from freshjoin.llm.arrays import (
    ByteTexts,
    slice_by_bytes,
    lengths_to_offsets,
    is_run_start,
)

PACKED_BYTES_TYPE = "struct<lengths: array<int>, data: binary>"


def bundle_schema(**entry_types: str) -> str:
    """Return the bundle DDL schema for the given entry fields. The first must not be binary."""
    types = (
        PACKED_BYTES_TYPE if ddl == "binary" else f"array<{ddl}>"
        for ddl in entry_types.values()
    )
    return ", ".join(
        ["sender int", "receiver int", *map("{} {}".format, entry_types, types)]
    )


def pack_bundles(sender: int, receivers: np.ndarray, entries: pa.Table) -> pa.Table:
    """Group entries into one bundle per receiver, preserving their order within each bundle."""
    receiver_ids = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(receiver_ids, kind="stable")
    group_starts = np.flatnonzero(is_run_start(receiver_ids[order]))
    offsets = np.append(group_starts, len(order))
    columns = {
        "sender": np.full(len(group_starts), sender, np.int32),
        "receiver": receiver_ids[order[group_starts]].astype(np.int32),
    }
    for name in entries.column_names:
        values = entries[name].combine_chunks().take(order)
        is_binary = values.type in (pa.binary(), pa.large_binary())
        columns[name] = (
            _pack_binary(offsets, values)
            if is_binary
            else slice_by_bytes(offsets, values)
        )
    return pa.table(columns)


def unpack_bundles(bundles: pa.Table) -> pa.Table:
    """Flatten bundles into entries with a ``sender`` column. Null binary values become empty."""
    fields = bundles.drop_columns(["sender", "receiver"])
    sizes = pc.list_value_length(fields.column(0)).to_numpy()
    entries = {
        name: (
            _unpack_binary(column)
            if pa.types.is_struct(column.type)
            else pc.list_flatten(column)
        )
        for name, column in zip(fields.column_names, fields.columns, strict=True)
    }
    return pa.table(
        entries | {"sender": np.repeat(bundles["sender"].to_numpy(), sizes)}
    )


def _pack_binary(offsets: np.ndarray, values: pa.Array) -> pa.StructArray:
    texts = ByteTexts.of(values)
    compress = zstandard.ZstdCompressor().compress
    data = [
        compress(texts.data[start:end])
        for start, end in pairwise(texts.offsets[offsets])
    ]
    lengths = slice_by_bytes(offsets, texts.lengths.astype(np.int32))
    return pa.StructArray.from_arrays(
        [lengths, pa.array(data, pa.binary())], ["lengths", "data"]
    )


def _unpack_binary(packed: pa.ChunkedArray) -> pa.Array:
    lengths, data = packed.flatten()
    decompressed = b"".join(
        map(zstandard.ZstdDecompressor().decompress, data.to_pylist())
    )
    offsets = lengths_to_offsets(pc.list_flatten(lengths).to_numpy())
    return ByteTexts(np.frombuffer(decompressed, np.uint8), offsets).to_arrow()
