"""Crash recovery scenarios: jobs that are interrupted at a critical point and then restarted."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.operators.changes import TIMESTAMP
from freshjoin.operators.deliveries import list_delivery_numbers
from freshjoin.plans import jobs
from freshjoin.plans.chain import Chain
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import KEY, Dataset
from freshjoin.sources.scratch import snapshot

INTERRUPTED_DELIVERY = 3

APPLY_INCREMENT_RETRY_SQL = f"SELECT * FROM {sql.captured_changes(2)}"


def apply_increment_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return side 2's feed after retrying an interrupted first upsert and replaying the last."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table2_load", "table2_batches")
    source = dataset.store_source("table2", load_df)
    deliveries = list_delivery_numbers(raw_df)
    # Simulate a crash after the changes are published to the feed but before the table merge.
    source.publish_deliveries(raw_df, deliveries[:1])
    for delivery in deliveries + deliveries[-1:]:
        jobs.increment(spark, dataset.root, "table2", raw_df, delivery, KEY)
    return source.feed.read().drop(TIMESTAMP)


MAINTAIN_VIEW_RESUME_SQL = f"""
SELECT 'stopped' AS stage, *
FROM {sql.upserted_rows(1, f"delivery <= {INTERRUPTED_DELIVERY}")}
JOIN {sql.upserted_rows(2, f"delivery < {INTERRUPTED_DELIVERY}")} USING (id)
UNION ALL
SELECT 'finished', * FROM {sql.upserted_rows(1)} JOIN {sql.upserted_rows(2)} USING (id)
"""


def maintain_view_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view when interrupted between an upsert and its refresh, and after resuming."""
    dataset = Dataset(spark, data_dir)
    chain = dataset.start_chain()
    stopped_df = snapshot(
        chain.run(until_refresh=(INTERRUPTED_DELIVERY, "table2")).view.read()
    )
    finished_df = Chain.open(dataset.root).run().view.read()
    return stopped_df.selectExpr("'stopped' AS stage", "*").union(
        finished_df.selectExpr("'finished' AS stage", "*")
    )
