"""Cross-document line deduplication using only DataFrame operations.

Only line hashes are compared. They are range-partitioned and sorted by hash, document and
position, so a single pass sees each line's first occurrence before its duplicates. The results are
encoded as per-document bitmaps, which are far smaller than the text and can be persisted for
reuse. The texts are shuffled once to join with the bitmaps and are never sorted.

A keep bitmap has one bit per line, packed into 64-bit words and set if the line is kept. It is
run-length encoded as a list of ``(full_words, bits)``: that many words with all bits set, followed
by one literal word. Lines beyond the last entry are kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshjoin.llm.documents import ROW_KEY, select_keyed_texts, restore_null_id
from freshjoin.llm.frequent import find_frequent_values
from freshjoin.llm.text import ascii_lower, strip_white_space
from freshjoin.sources.scratch import snapshot, staged

HASH_BYTES = 16
WORD_SHIFT = 6
BIT_MASK = (1 << WORD_SHIFT) - 1
FULL_WORD = -1


def remove_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop every line whose key also occurs in a document with a smaller id.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; lines with keys shorter than ``min_chars`` code points are always kept. Returns
    ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and the remaining ``text``.

    A null or empty text counts as one empty line, and cost is linear in the line count even for
    very long texts. Lines are not deduplicated within a document or across rows with the same id,
    so duplicate rows get identical results. Null ids sort last, other columns are ignored, and
    empty input returns no rows.
    """
    return apply_keep_bitmaps(documents, build_keep_bitmaps(documents, min_chars))


def build_keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return the row key and ``keep_bitmap`` of each document that has lines to drop."""
    position = F.col("position")
    line_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(BIT_MASK)
    )
    with staged(_hash_lines(documents, min_chars)) as line_hashes:
        return snapshot(
            _find_duplicate_lines(line_hashes)
            .groupBy(*ROW_KEY, F.shiftright(position, WORD_SHIFT).alias("word"))
            .agg(F.bitwise_not(F.bit_or(line_bit)).alias("bits"))
            .groupBy(*ROW_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select(*ROW_KEY, _compress_bitmap(F.col("words")).alias("keep_bitmap"))
        )


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter lines using ``build_keep_bitmaps`` output. Documents without a bitmap keep all lines.

    Uses a shuffle hash join: each task holds one partition's bitmaps in memory and streams the
    texts. Without the hint, Spark would broadcast a small bitmap table through the driver and use
    a sort-merge join for a larger one, which spills a second copy of the texts.
    """
    decompressed = bitmaps.select(
        *ROW_KEY, _decompress_bitmap(F.col("keep_bitmap")).alias("words")
    )

    def should_keep(_: Column, position: Column) -> Column:
        word = F.coalesce(
            F.get("words", F.shiftright(position, WORD_SHIFT)), F.lit(FULL_WORD)
        )
        return F.bit_get(word, position.bitwiseAND(BIT_MASK)) == 1

    return (
        select_keyed_texts(documents)
        .join(decompressed.hint("shuffle_hash"), ROW_KEY, "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("kept", F.filter("lines", should_keep))
        .select(
            restore_null_id(),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.concat_ws("\n", "kept").alias("text"),
        )
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the 128-bit key hash, row key and position of each line that meets ``min_chars``."""
    stripped = strip_white_space(F.col("line"))
    digest = F.unhex(F.sha2(ascii_lower(F.col("stripped")), 256))
    return (
        select_keyed_texts(documents)
        .select(*ROW_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("stripped", stripped)
        .filter(F.length("stripped") >= min_chars)
        .select(F.substring(digest, 1, HASH_BYTES).alias("hash"), *ROW_KEY, "position")
    )


def _find_duplicate_lines(line_hashes: DataFrame) -> DataFrame:
    """Return the lines whose hash first occurs in an earlier document.

    To avoid skew, the first document for each frequent hash is found with a map-side aggregate.
    Those lines are then also range-partitioned by document, so a hot key can span many partitions.
    """
    frequent_hashes = find_frequent_values(line_hashes, "hash", line_hashes.count())
    first_doc_ids = (
        line_hashes.join(F.broadcast(frequent_hashes), "hash", "left_semi")
        .groupBy("hash")
        .agg(F.min("doc_id").alias("known_first"))
    )
    running_window = (
        Window.partitionBy("hash", "spread")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        line_hashes.join(F.broadcast(first_doc_ids), "hash", "left")
        .withColumn("spread", F.when(F.col("known_first").isNotNull(), F.col("doc_id")))
        .repartitionByRange("hash", "spread")
        .sortWithinPartitions("hash", "spread", "doc_id", "position")
        .withColumn(
            "first", F.coalesce("known_first", F.first("doc_id").over(running_window))
        )
        .filter(F.col("doc_id") > F.col("first"))
    )


def _compress_bitmap(words: Column) -> Column:
    def encode_entry(literal: Column, index: Column) -> Column:
        prev_word_index = F.coalesce(F.get(words, index - 1)["word"], F.lit(-1))
        run_length = literal["word"] - prev_word_index - 1
        return F.struct(run_length.alias("full_words"), literal["bits"].alias("bits"))

    return F.transform(words, encode_entry)


def _decompress_bitmap(bitmap: Column) -> Column:
    def decode_entry(entry: Column) -> Column:
        full_words = F.array_repeat(F.lit(FULL_WORD).cast("long"), entry["full_words"])
        return F.concat(full_words, F.array(entry["bits"]))

    return F.flatten(F.transform(bitmap, decode_entry))
