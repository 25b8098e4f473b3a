"""Small report DataFrames built from a job's driver-side results."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from records and a DDL schema.

    The records are embedded in the query plan as a literal, so no Python worker is started.
    """
    parsed = F.from_json(
        F.lit(json.dumps(list(records))), f"array<struct<{schema_ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
