"""SparkSession helpers with defaults tuned for freshjoin jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Lets a task that rewrites one range partition skip the sort. More writers are memory-heavy.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # One refresh compiles more classes than the default cache holds, and the next reuses them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column costs more than planning a small merge.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The defaults affect performance, not results."""
    builder = SparkSession.builder.config(map={**DEFAULT_SETTINGS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value. Intended for performance settings only."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
