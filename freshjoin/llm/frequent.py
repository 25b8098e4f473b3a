"""Detection of hot keys: values frequent enough to cause partition skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FREQUENT_VALUES = 32_768
MAX_SAMPLE_SHARE = 0.02
SAMPLE_ROWS = 20 * MAX_FREQUENT_VALUES
MIN_SAMPLE_OCCURRENCES = 3


def find_frequent_values(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Estimate by sampling which values occur in at least 1 / ``MAX_FREQUENT_VALUES`` of the rows.

    Returns at most ``MAX_FREQUENT_VALUES`` values, so they are safe to broadcast. Use them only to
    partition work: results must not depend on which values happen to be sampled.
    """
    fraction = min(MAX_SAMPLE_SHARE, SAMPLE_ROWS / max(n_rows, 1))
    min_count = max(MIN_SAMPLE_OCCURRENCES, fraction * n_rows / MAX_FREQUENT_VALUES)
    counts = df.select(column).sample(fraction, seed=0).groupBy(column).count()
    frequent = counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), column
    )
    return frequent.limit(MAX_FREQUENT_VALUES).select(column)
