"""Read and write pages as WARC files with payload deduplication.

An archive folder contains ``*.warc.gz`` files and ``manifest``, a Parquet list of their names. Each
task attempt writes its own files, and Spark commits the manifest rows of only one attempt per
task. Readers use the manifest, so they ignore orphan files from lost executors.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freshjoin.errors import AlreadyExistsError
from freshjoin.llm.arrays import byte_bounded_batches
from freshjoin.llm.task_files import resolve_filesystem
from freshjoin.llm.warc_records import RESPONSE, Capture, Record, read_records
from freshjoin.sources.folder import Folder
from freshjoin.sources.scratch import snapshot

MANIFEST = "manifest"
BATCH_BYTES = 8 << 20
BATCH_ROWS = 4096
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "response_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
) -> None:
    """Write a record for each row's ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response and the others as revisits. Files roll over at ``archive_bytes``.

    Null HTML becomes an empty payload, and long payloads are never truncated. A null or empty URL
    reads back as null, and a missing timestamp as the Unix epoch. Null IDs sort lowest. Ties are
    broken by the greatest URL and timestamp, and exact duplicates of that row are all responses.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    if folder.names():
        raise AlreadyExistsError(f"{folder} already holds files")
    fetched_at = F.coalesce(
        F.lit(None) if fetched_at is None else fetched_at, F.lit(UNKNOWN_TIME)
    )
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.unix_micros(fetched_at).alias("micros"),
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(capture.alias("capture"), payload.alias("text"))
    # Records store a SHA-1 digest, but its known collisions make it unsafe as a deduplication key.
    captures = captures.withColumn("content", F.unhex(F.sha2("text", 256)))
    originals = snapshot(
        captures.where(F.length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = captures.join(originals, "content", "left").select(
        "capture",
        F.nullif(F.col("original"), F.col("capture")).alias("original"),
        "text",
    )
    write_partition = partial(_write_files, folder.create().qualified, archive_bytes)
    records.mapInArrow(write_partition, "archive string").write.parquet(
        (folder / MANIFEST).path
    )


def read_archives(folder: Folder, with_payloads: bool = True) -> DataFrame:
    """Parse and verify every record, one task per file.

    Returns the ``RECORD_SCHEMA`` columns and, optionally, ``payload``. ``response_id`` identifies
    the record that stores the payload. A revisit's payload and size are null until
    ``resolve_revisits`` is applied.
    """
    manifest = (folder / MANIFEST).read()
    schema = RECORD_SCHEMA
    if with_payloads:
        schema = schema.append(pa.field("payload", pa.binary()))
    files = manifest.repartitionByRange(max(1, manifest.count()), "archive")
    read_partition = partial(_read_files, folder.qualified, schema)
    return files.mapInArrow(read_partition, from_arrow_schema(schema))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that page ID as ``refers_to``.

    ``records`` is scanned more than once, so materialize it first. The columns stay null for
    revisits whose response is missing.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_response = F.col("record_type") == RESPONSE
    referenced_ids = records.where(~is_response).select("response_id").distinct()
    responses = snapshot(
        records.where(is_response)
        .join(referenced_ids, "response_id", "left_semi")
        .select("response_id", F.struct("page_id", *payload_cols).alias("response"))
        .dropDuplicates(["response_id"])
    )
    response = F.col("response")
    return (
        records.join(responses, "response_id", "left")
        .withColumns({name: F.coalesce(name, response[name]) for name in payload_cols})
        .withColumn("refers_to", F.when(~is_response, response["page_id"]))
        .select(*records.columns, "refers_to")
    )


def _write_files(
    location: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_filesystem(location)
    members = (
        Record.of(
            _parse_capture(row["capture"]), row["text"], _parse_capture(row["original"])
        ).compressed()
        for batch in byte_bounded_batches(batches, BATCH_BYTES)
        for row in batch.to_pylist()
    )
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(f"{path}/{name}", None, BATCH_BYTES) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [name]})


def _parse_capture(fields: dict | None) -> Capture | None:
    if fields is None:
        return None
    fetched_at = UNKNOWN_TIME + timedelta(microseconds=fields["micros"])
    date = fetched_at.isoformat(timespec="microseconds").replace("+00:00", "Z")
    return Capture(fields["page_id"], fields["url"], date)


def _read_files(
    location: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        for row in _iter_archive_rows(location, name):
            rows.append(row)
            buffered_bytes += row["payload_bytes"] or 0
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_archive_rows(location: str, name: str) -> Iterator[dict]:
    fs, path = resolve_filesystem(location)
    with fs.open_input_stream(f"{path}/{name}", None, BATCH_BYTES) as archive:
        for offset, length, record in read_records(archive):
            fields = record.fields
            payload = record.payload if fields["WARC-Type"] == RESPONSE else None
            yield vars(record.capture) | {
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "response_id": fields.get("WARC-Refers-To", fields["WARC-Record-ID"]),
                "payload_digest": record.payload_digest,
                "payload_bytes": None if payload is None else len(payload),
                "payload": payload,
                "archive": name,
                "offset": offset,
                "length": length,
            }
