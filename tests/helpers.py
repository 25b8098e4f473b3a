"""Helpers for building small test inputs and inspecting results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freshjoin import Folder

FEED_DDL = "_change_type string, _commit_version bigint, _commit_timestamp timestamp"
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_, **__):
    raise SimulatedFailure


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def write_parquet_file(folder: Folder, ddl: str, rows: Iterable[Sequence]) -> Path:
    """Write the rows to a new Parquet file in the folder and return its path."""
    path = Path(folder.create().path) / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(ddl, rows), path)
    return path


def change(row: Sequence, change_type: str, version: int) -> tuple:
    """Build a change feed row with a commit timestamp `version` minutes after START_TIME."""
    return (*row, change_type, version, START_TIME + timedelta(minutes=version))


def collect_rows(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    assert collect_rows(actual_df) == Counter(map(tuple, expected))


def list_parquet_files(folder: Folder) -> set[str]:
    return {
        str(path.relative_to(folder.path))
        for path in Path(folder.path).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written in its final plan."""

    def sum_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (node.children().apply(n) for n in range(node.children().size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each stage it executed."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Skipped stages have no metrics, and in a long session they are evicted before executed stages.
    return [
        store.lastStageAttempt(s.stageId) for s in stages if s and s.numCompletedTasks
    ]


def run_duckdb_sql(data_dir: str, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir` and any named DataFrames."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        for name, df in dataframes.items():
            conn.register(name, df.toArrow())
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, order, types and rows (including duplicates) match the query."""
    actual = actual_df.toArrow()
    expected = run_duckdb_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert Counter(map(repr, actual.to_pylist())) == Counter(
        map(repr, expected.to_pylist())
    )
