"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "zö", "qui", "Ba", "ñu", "語"]
NULL_SORT_KEY = float("inf")

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = """
    variant row score predicted size source_size target taken copies epoch key weight count kept
    keep_id component component_id value hash position name symbol block spans n_words lines words
    sketch hit host path rule verdict pattern content capture document chosen _draw _slice _group
""".split()


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and very long texts, duplicate rows and ids, and extreme ids."""
    long_text = "\n".join(prose(("long", line), 12) for line in range(3000))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, long_text),
        (904, long_text + " end"),
        (905, prose("twice", 30)),
        (905, prose("twice", 30)),
        (906, prose("first text", 30)),
        (906, prose("second text", 30)),
        (907, prose("second text", 30)),
        (None, prose("twice", 30)),
        (None, None),
        (-(2**63), "İSTANBUL \u00a0 😀 \x00 ÄÖÜ"),
    ]


def rank(doc_id: int | None) -> float:
    return NULL_SORT_KEY if doc_id is None else doc_id


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def documents(spark: SparkSession, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name conflicts."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


@contextmanager
def uncoalesced(spark: SparkSession):
    """Disable AQE partition coalescing so that even small tables span partition boundaries."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(config_key)
