"""Synthetic and tagged rows for load tests, scaled to the size of the input dataset."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.plans.load_test import DEFAULT_STEPS, run_load_test
from freshjoin.queries.dataset import Dataset
from freshjoin.sources import synthetic
from freshjoin.sources.synthetic import KeySpace

LOAD_TEST_FACTOR = 10


def synth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic table1 with ten times as many rows as its initial load."""
    return _build_key_space(Dataset(spark, data_dir)).table(spark, side=1)


def synth_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two table1 change batches that span the upper bound of the synthetic key range."""
    key_space = _build_key_space(Dataset(spark, data_dir))
    first_batch_df = key_space.change_batch(spark, side=1, batch=2, offset=-1)
    return first_batch_df.union(
        key_space.change_batch(spark, side=1, batch=3, offset=0)
    )


def maintain_view_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after a full load, four upserts and four refreshes at 10x scale."""
    dataset = Dataset(spark, data_dir)
    key_space = _build_key_space(dataset)
    result = run_load_test(
        dataset.root, dataset.namespace, key_space.size, key_space.ratio, DEFAULT_STEPS
    )
    return result.view.read()


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the rows of the ``orders`` table as the initial load of table1."""
    orders_df = Dataset(spark, data_dir).read("orders")
    extract_df = orders_df.selectExpr("o_orderkey AS id", "o_custkey", "o_orderstatus")
    return synthetic.tag_rows(extract_df, side=1, batch=synthetic.LOAD_BATCH)


def uuid_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``random4`` UUID column to table4's initial load, which has no opaque payload."""
    return synthetic.with_uuid(Dataset(spark, data_dir).read("table4_load"), "random4")


def _build_key_space(dataset: Dataset) -> KeySpace:
    return KeySpace(size=LOAD_TEST_FACTOR * dataset.read("table1_load").count())
