"""Queries that write, register, inspect and cluster tables."""

from contextlib import suppress
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from freshjoin.errors import AlreadyExistsError
from freshjoin.operators.deliveries import list_delivery_numbers, get_latest_valid_rows
from freshjoin.operators.joins import join_sides
from freshjoin.operators.ordering import filter_by_min_key, sort_with_row_numbers
from freshjoin.plans import jobs, maintenance
from freshjoin.plans.spec import JoinSpec
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import (
    KEY,
    SOURCE_PAIR,
    ROW_KEY,
    Dataset,
    join_current_rows,
    get_newest_keys_bound,
)
from freshjoin.sources import catalog

SCAN_PATH_SQL = "SELECT * FROM table1_load"


def scan_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table1's initial load as a keyed table and read it back by path."""
    dataset = Dataset(spark, data_dir)
    return dataset.store_table("table1", dataset.read("table1_load")).read()


SCAN_TABLE_SQL = "SELECT * FROM table2_load"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table2's initial load as a keyed table and read it back by its catalog name."""
    dataset = Dataset(spark, data_dir)
    return dataset.store_table(
        "table2", dataset.read("table2_load"), named=True
    ).read_by_name()


LOAD_OVERWRITE_SQL = "SELECT DISTINCT * FROM table2_reload"


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a previously queried catalog table with a newer extract and read it by name."""
    dataset = Dataset(spark, data_dir)
    load_df, reload_df = dataset.read_all("table2_load", "table2_reload")
    table_name = dataset.table_name("table2")
    location = dataset.root / "table2"
    catalog.replace_table(load_df, table_name, location).count()
    return catalog.replace_table(reload_df.distinct(), table_name, location)


WRITE_NEW_SQL = "SELECT * FROM table1_load JOIN table2_load USING (id)"


def write_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined initial loads to a new folder and read it after a rejected second write."""
    dataset = Dataset(spark, data_dir)
    left_df, right_df, reload_df = dataset.read_all(
        "table1_load", "table2_load", "table2_reload"
    )
    folder = dataset.root / "joined"
    written_df = catalog.write_to_new_folder(
        join_sides([left_df, right_df], KEY), folder
    )
    with suppress(AlreadyExistsError):
        catalog.write_to_new_folder(join_sides([left_df, reload_df], KEY), folder)
    return folder.read(written_df.schema)


REGISTER_TABLE_SQL = f"""
SELECT unnest(['name', 'path']) AS access, count(*) AS n_rows, min(id) AS min_id,
       max(id) AS max_id, CAST(coalesce(sum(batch1), 0) AS BIGINT) AS batch_sum
FROM {sql.upserted_rows(1)}
"""


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table twice, upsert into it, and summarize it as read by name and by path."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    table = dataset.store_table("table1", load_df, named=True)
    table.register()
    table.read_by_name().count()
    table.upsert(get_latest_valid_rows(raw_df, table.schema, KEY, table.labels))
    by_name_df, by_path_df = (
        df.selectExpr(
            f"'{access_method}' AS access",
            "count(*) AS n_rows",
            "min(id) AS min_id",
            "max(id) AS max_id",
            "zeroifnull(sum(batch1)) AS batch_sum",
        )
        for access_method, df in (
            ("name", table.read_by_name()),
            ("path", table.read()),
        )
    )
    return by_name_df.union(by_path_df)


SQL_QUERY_SQL = f"SELECT * FROM {sql.upserted_rows(1)} WHERE id >= {sql.NEWEST_KEYS_BOUND} ORDER BY id"


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into table1, then query its highest keys with Spark SQL using its catalog name."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    table = dataset.store_table("table1", load_df, named=True)
    table.upsert(get_latest_valid_rows(raw_df, table.schema, KEY, table.labels))
    return table.query_tail(get_newest_keys_bound(load_df))


# Range boundaries for ``read_key_ranges``, in basis points of the initial load's key space.
READ_BOUNDARIES = [*range(1000, 10_000, 1000), 9998]

KEY_RANGE_TOTALS_SQL = f"""
WITH cuts AS (
    SELECT [share * size // 10000 FOR share IN {READ_BOUNDARIES}] AS borders
    FROM (SELECT CAST(greatest(max(id), -1) AS HUGEINT) + 1 AS size FROM table1_load)),
placed AS (
    SELECT id, batch1, len([border FOR border IN borders IF border <= id]) AS range_no
    FROM {sql.current(1)} JOIN table2_load USING (id), cuts)
SELECT CAST(range_no AS INT) AS range_no, count(id) AS n_rows, min(id) AS min_id,
       max(id) AS max_id, CAST(coalesce(sum(batch1), 0) AS BIGINT) AS batch_sum, 7 AS n_columns
FROM range(11) AS numbers (range_no) LEFT JOIN placed USING (range_no)
GROUP BY range_no
"""


def read_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refreshed view by name in 11 key ranges and report row and file counts for each."""
    dataset = Dataset(spark, data_dir)
    view = dataset.store_view(JoinSpec.inner(SOURCE_PAIR, KEY), followed=["table1"])
    view.refresh("table1")
    key_space_size = (
        dataset.read("table1_load").selectExpr(f"greatest(max({KEY}), -1)").first()[0]
        + 1
    )
    boundaries = [
        None,
        *(bps * key_space_size // 10_000 for bps in READ_BOUNDARIES),
        None,
    ]
    files_total = len(view.read().inputFiles())
    range_stats = []
    for range_no, (low, high) in enumerate(pairwise(boundaries)):
        range_df = jobs.read_key_range(spark, view.table.name, KEY, low, high)
        range_stats.append(
            range_df.selectExpr(
                f"{range_no} AS range_no",
                "count(*) AS n_rows",
                "min(id) AS min_id",
                "max(id) AS max_id",
                "zeroifnull(sum(batch1)) AS batch_sum",
                f"{len(range_df.columns)} AS n_columns",
                f"{len(range_df.inputFiles())}L AS files_read",
                f"{files_total}L AS files_total",
            )
        )
    return reduce(DataFrame.union, range_stats)


JOIN_FULL_SQL = f"SELECT * FROM {sql.current(1)} JOIN {sql.current(2)} USING (id)"


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully recompute the current join of table1 and table2, which every refresh must match."""
    return join_current_rows(Dataset(spark, data_dir).tracked(*SOURCE_PAIR))


FILTER_KEY_TAIL_SQL = f"{JOIN_FULL_SQL} WHERE id >= {sql.NEWEST_KEYS_BOUND}"


def filter_key_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current join's highest keys. Spark pushes the predicate down to all four scans."""
    tables = Dataset(spark, data_dir).tracked(*SOURCE_PAIR)
    return filter_by_min_key(
        join_current_rows(tables), KEY, get_newest_keys_bound(tables[0].load)
    )


SORT_BY_KEY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY id) AS pos FROM ({JOIN_FULL_SQL}) ORDER BY id
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the current join by key and add row numbers."""
    return sort_with_row_numbers(join_full(spark, data_dir), KEY)


def cluster_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table2's initial load, cluster it by id, and return each row with its file number."""
    dataset = Dataset(spark, data_dir)
    table_name = dataset.table_name("table2")
    location = dataset.root / "table2"
    catalog.replace_table(dataset.read("table2_load"), table_name, location)
    return maintenance.with_file_numbers(
        maintenance.cluster_table(table_name, [KEY], location)
    )


def cluster_zorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order table4's initial load by id and day, adding each row's position and file number."""
    dataset = Dataset(spark, data_dir)
    clustered_df = maintenance.write_z_ordered(
        dataset.location("table4_load"), [KEY, "day4"], ROW_KEY, dataset.root / "table4"
    )
    return maintenance.with_file_numbers(clustered_df)


def recluster_changed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert table1's deliveries, then recluster and report key ranges with degraded clustering."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    source = dataset.store_source("table1", load_df)
    for delivery in list_delivery_numbers(raw_df):
        source.apply_deliveries(raw_df, [delivery])
    return maintenance.recluster_source(source)
