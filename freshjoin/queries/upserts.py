"""Queries that upsert raw deliveries into a source table and capture the changes (CDC)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from freshjoin.operators import upsert as merge
from freshjoin.operators.changes import TIMESTAMP, latest_per_key
from freshjoin.operators.deliveries import (
    DELIVERY,
    SEQUENCE,
    list_delivery_numbers,
    get_latest_valid_rows,
    get_rejected_rows,
    get_valid_rows,
)
from freshjoin.plans import jobs
from freshjoin.plans.strict import merge_valid_deliveries
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import KEY, LABEL_COLUMNS, Dataset
from freshjoin.sources.quarantine import Quarantine

FIRST_CAPTURED_DELIVERY = 3
CHECKED_COLUMNS = (
    StructType().add(KEY, "long").add("table", "integer").add("batch", "integer")
)

UPSERT_SQL = f"SELECT * FROM {sql.upserted_rows(2)}"


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all of table2's deliveries into its initial load as a single batch."""
    load_df, raw_df = Dataset(spark, data_dir).read_all("table2_load", "table2_batches")
    return merge.upsert(
        load_df, get_latest_valid_rows(raw_df, load_df.schema, KEY, LABEL_COLUMNS), KEY
    )


UPSERT_CAST_SQL = f"""
SELECT *, CASE WHEN id NOT IN (SELECT id FROM {sql.valid(1)}) THEN 'kept'
               WHEN id IN (SELECT id FROM table1_load) THEN 'updated'
               ELSE 'inserted' END AS action
FROM {sql.upserted_rows(1)}
"""


def upsert_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert table1's raw rows, casting their string labels, and report each row's merge action."""
    load_df, raw_df = Dataset(spark, data_dir).read_all("table1_load", "table1_batches")
    return merge.upsert_with_actions(
        load_df, get_latest_valid_rows(raw_df, load_df.schema, KEY, LABEL_COLUMNS), KEY
    )


UPSERT_NEWER_ONLY_SQL = f"""
SELECT id, table1, batch1, random1
FROM (SELECT * FROM table1_load
      UNION ALL BY NAME SELECT * FROM {sql.valid(1)} WHERE batch1 IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch1 DESC, seq DESC NULLS LAST) = 1
"""


def upsert_newer_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert table1's raw rows, skipping any with a lower batch number than the stored row."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    table = dataset.store_table("table1", load_df)
    valid_df = get_valid_rows(raw_df, table.schema, KEY, LABEL_COLUMNS).filter(
        "batch1 IS NOT NULL"
    )

    def merge_if_newer(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(updates_df, KEY, ["batch1", SEQUENCE])
        return merge.upsert_if_newer(target_df, latest_df, KEY, ["batch1"])

    table.combine(valid_df, merge_if_newer)
    return table.read()


MERGE_ON_OBJECT_STORE_SQL = f"SELECT * FROM {sql.upserted_rows(1)}"


def merge_on_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge table1's deliveries via a copy, as needed on object stores without directory renames."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    table = dataset.store_table("table1", load_df, merge_via_copy=True)
    table.upsert(get_latest_valid_rows(raw_df, table.schema, KEY, LABEL_COLUMNS))
    return table.read()


APPLY_INCREMENT_SQL = UPSERT_SQL


def apply_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load per table2 delivery and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table2_load", "table2_batches")
    source = dataset.store_source("table2", load_df)
    for delivery in list_delivery_numbers(raw_df):
        jobs.increment(spark, dataset.root, "table2", raw_df, delivery, KEY)
    return source.table.read()


APPLY_INCREMENT_STRICT_SQL = f"""
WITH per_id AS (
    SELECT delivery, id, count(*) AS n, count(*) FILTER (NOT {sql.is_valid(1)}) AS invalid
    FROM (SELECT DISTINCT * FROM table1_batches) GROUP BY ALL),
verdicts AS (
    SELECT delivery, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(invalid) AS BIGINT) AS n_invalid,
           count(id) FILTER (n > 1) AS n_repeated_ids, n_invalid + n_repeated_ids = 0 AS accepted
    FROM per_id GROUP BY delivery),
inserted AS (
    SELECT min(delivery) AS since FROM per_id JOIN verdicts USING (delivery)
    WHERE accepted AND id NOT IN (SELECT id FROM table1_load) GROUP BY id)
SELECT *, (SELECT count(*) FROM table1_load)
          + (SELECT count(*) FROM inserted WHERE since <= delivery) AS rows_after
FROM verdicts
"""


def apply_increment_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge or reject each table1 delivery as a whole and return the validation results."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    return merge_valid_deliveries(dataset.store_source("table1", load_df), raw_df)


QUARANTINE_BATCH_ROWS_SQL = f"""
WITH raw (side, seq, delivery, id, table_label, batch_label, payload) AS (
    SELECT 1, seq, delivery, id, table1, batch1, random1 FROM table1_batches
    UNION SELECT 2, seq, delivery, id, table2, batch2, random2 FROM table2_batches),
judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN NOT {sql.is_valid_label("table_label")} THEN 'bad_table'
                   WHEN NOT {sql.is_valid_label("batch_label")} THEN 'bad_batch' END AS fault
    FROM raw)
SELECT * EXCLUDE (fault), coalesce(fault, 'superseded') AS reason FROM judged
QUALIFY fault IS NOT NULL OR seq < max(seq) OVER (PARTITION BY side, delivery, id, fault)
"""


def quarantine_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected raw rows of table1 and table2 and return them with their reasons."""
    dataset = Dataset(spark, data_dir)
    rejected_by_side = []
    for side, raw_df in enumerate(
        dataset.read_all("table1_batches", "table2_batches"), start=1
    ):
        renamed_df = raw_df.withColumnsRenamed(
            {f"table{side}": "table", f"batch{side}": "batch"}
        )
        rejected_by_side.append(
            get_rejected_rows(
                renamed_df, CHECKED_COLUMNS, KEY, ["table", "batch"]
            ).selectExpr(
                f"{side} AS side",
                SEQUENCE,
                DELIVERY,
                KEY,
                "`table` AS table_label",
                "batch AS batch_label",
                f"random{side} AS payload",
                "reason",
            )
        )
    rejected_df = reduce(DataFrame.union, rejected_by_side)
    quarantine = Quarantine(dataset.root / "quarantine", DELIVERY)
    quarantine.write(rejected_df)
    return quarantine.read(rejected_df.schema)


CAPTURE_CHANGES_SQL = f"SELECT * FROM {sql.captured_changes(1)}"


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert table1's deliveries and return the resulting change feed without commit timestamps."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    source = dataset.store_source("table1", load_df)
    source.apply_deliveries(raw_df)
    return source.feed.read().drop(TIMESTAMP)


ENABLE_CAPTURE_SQL = (
    f"{CAPTURE_CHANGES_SQL} WHERE _commit_version >= {FIRST_CAPTURED_DELIVERY}"
)


def enable_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable CDC on table1 after its first deliveries and return the change feed."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table1_load", "table1_batches")
    source = dataset.store_source("table1", load_df, capture=False)
    deliveries = list_delivery_numbers(raw_df)
    source.apply_deliveries(
        raw_df, [d for d in deliveries if d < FIRST_CAPTURED_DELIVERY]
    )
    source.enable_capture()
    source.apply_deliveries(
        raw_df, [d for d in deliveries if d >= FIRST_CAPTURED_DELIVERY]
    )
    return source.feed.read().drop(TIMESTAMP)


TABLE_HISTORY_SQL = f"""
WITH operations AS (
    SELECT 1 AS phase, 'load' AS operation, CAST(NULL AS INT) AS delivery, count(*) AS inserted,
           0 AS updated
    FROM table2_load
    UNION ALL VALUES (2, 'cluster', NULL, 0, 0), (3, 'enable_capture', NULL, 0, 0)
    UNION ALL
    SELECT 4, 'merge', delivery, count(*) FILTER (_change_type = 'insert'),
           count(*) FILTER (_change_type = 'update_postimage')
    FROM (SELECT DISTINCT delivery FROM table2_batches)
    LEFT JOIN {sql.captured_changes(2)} ON _commit_version = delivery GROUP BY delivery)
SELECT CAST(row_number() OVER w AS INT) AS step, operation, delivery, inserted, updated,
       CAST(sum(inserted) OVER w AS BIGINT) AS rows_after
FROM operations WINDOW w AS (ORDER BY phase, delivery)
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table2's operation history: initial load, clustering, enabling CDC and each merge."""
    dataset = Dataset(spark, data_dir)
    load_df, raw_df = dataset.read_all("table2_load", "table2_batches")
    source = dataset.store_source("table2", load_df, capture=False)
    source.cluster()
    source.enable_capture()
    source.apply_deliveries(raw_df)
    history_df = source.history.read()
    return history_df.select(
        "step", "operation", "delivery", "inserted", "updated", "rows_after"
    )


RELOAD_AS_CHANGES_SQL = """
SELECT *, if(id IN (SELECT id FROM table2_reload), 'update_preimage', 'delete') AS _change_type
FROM (FROM table2_load EXCEPT FROM table2_reload)
UNION ALL
SELECT *, if(id IN (SELECT id FROM table2_load), 'update_postimage', 'insert')
FROM (FROM table2_reload EXCEPT FROM table2_load)
"""


def reload_as_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload table2 from a newer extract, then publish and return the diff as a single version."""
    dataset = Dataset(spark, data_dir)
    load_df, reload_df = dataset.read_all("table2_load", "table2_reload")
    source = dataset.store_source("table2", load_df)
    source.reload(reload_df.distinct())
    return source.feed.read().select(*load_df.columns, "_change_type")
