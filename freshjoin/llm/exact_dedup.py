"""Exact deduplication by deterministic block naming, in DataFrame operations alone.

Texts are cut into blocks of a fixed size, and sorting gives equal blocks the same integer name.
Adjacent names are then paired and named in the same way, which halves every document, until one
name is left (Karp, Miller and Rosenberg, 1972). Names come from comparing values, never from a
digest, so two documents share an identity exactly if their texts are equal. Text is shuffled once,
in rows of bounded size; later levels shuffle only integers.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshjoin.llm.documents import ROW_KEY, select_keyed_texts, restore_null_id
from freshjoin.llm.frequent import find_frequent_values
from freshjoin.llm.text import delete_white_space
from freshjoin.sources.scratch import snapshot


def find_exact_duplicates(
    documents: DataFrame, ignore_white_space: bool = True, block_chars: int = 1024
) -> DataFrame:
    """Group documents with equal texts and choose the one that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of
    the text as compared. Of a group, the row with the most code points in its original text
    stays; ties go to the smallest id.

    Null and empty texts are equal, as are blank ones if white space is ignored. A very long text
    only adds a level each time its length doubles. Repeated rows count in ``group_size`` and are
    kept or dropped together. A null id loses every tie, other columns are ignored, and an empty
    table gives no rows.
    """
    if block_chars < 1:
        raise ValueError("block_chars must be positive")
    text = F.col("text")
    texts = select_keyed_texts(documents).select(
        *ROW_KEY,
        F.length(text).alias("n_chars"),
        (delete_white_space(text) if ignore_white_space else text).alias("text"),
    )
    rows = snapshot(
        texts.select(
            *ROW_KEY,
            "n_chars",
            F.sha2(text, 256).alias("text_sha256"),
            F.greatest(F.ceil(F.length(text) / block_chars), F.lit(1)).alias(
                "n_blocks"
            ),
        )
    )
    n_blocks = rows.agg(F.sum("n_blocks")).first()[0] or 0
    identified = snapshot(
        rows.join(
            _compute_content_ids(_split_into_blocks(texts, block_chars), n_blocks),
            ROW_KEY,
        )
    )

    best = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id"))
    groups = identified.groupBy("identity").agg(
        best.alias("keep_id"), F.count("*").alias("size")
    )
    # Stored, the groups are broadcast if they are few, and otherwise joined with skew splitting.
    judged = identified.join(snapshot(groups.filter("size > 1")), "identity", "left")
    return judged.withColumn("keep_id", F.coalesce("keep_id", "doc_id")).select(
        restore_null_id(),
        restore_null_id("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Each text as ``width`` symbols, one row per position. An empty text is one empty block."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), 0)
    return (
        texts.select(*ROW_KEY, cut.alias("blocks"))
        .withColumn("width", F.greatest(F.size("blocks"), F.lit(1)))
        .select(
            *ROW_KEY, "width", F.posexplode_outer("blocks").alias("position", "symbol")
        )
        .fillna({"position": 0, "symbol": ""})
    )


def _compute_content_ids(symbols: DataFrame, n_symbols: int) -> DataFrame:
    """Per row key, the level at which a single name was left, and that name."""
    finished = []
    while True:
        named = snapshot(_rank_symbols(symbols, n_symbols))
        identity = F.struct(F.lit(len(finished)).alias("level"), "name")
        finished.append(
            named.filter("width = 1").select(*ROW_KEY, identity.alias("identity"))
        )
        unfinished = named.filter("width > 1")
        symbols = _pair_adjacent_ranks(unfinished)
        n_symbols = unfinished.count() // 2
        if not n_symbols:
            return reduce(DataFrame.union, finished).distinct()


def _rank_symbols(symbols: DataFrame, n_symbols: int) -> DataFrame:
    """Replace each symbol by the place at which it first stands in sorted order.

    Frequent symbols are sorted on their own into negative names, so their rows need not meet.
    """
    reserved = find_frequent_values(symbols, "symbol", n_symbols).withColumn(
        "reserved", -1 - F.monotonically_increasing_id()
    )
    is_rare = F.col("reserved").isNull()
    salt = F.when(is_rare, 0).otherwise(F.xxhash64(*ROW_KEY, "position"))
    first_place = F.min("place").over(Window.partitionBy("symbol", "salt"))
    return (
        symbols.join(F.broadcast(reserved), "symbol", "left")
        .withColumns({"symbol": F.when(is_rare, F.col("symbol")), "salt": salt})
        .repartition("symbol", "salt")
        .sortWithinPartitions("symbol", "salt")
        .withColumn("place", F.monotonically_increasing_id())
        .select(
            *ROW_KEY,
            "width",
            "position",
            F.coalesce("reserved", first_place).alias("name"),
        )
    )


def _pair_adjacent_ranks(named: DataFrame) -> DataFrame:
    """Make each two adjacent names one symbol. A last name without a partner pairs with null."""
    is_left = F.col("position").bitwiseAND(1) == 0
    pair = F.struct(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    return named.groupBy(
        *ROW_KEY,
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("position", 1).alias("position"),
    ).agg(pair.alias("symbol"))
