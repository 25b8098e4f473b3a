"""Time travel and history queries for the source tables and their join."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.operators import history
from freshjoin.operators.changes import TIMESTAMP, VERSION, get_current_rows
from freshjoin.operators.history import TrackedTable
from freshjoin.plans.join_feed import publish_daily_changes
from freshjoin.plans.restore import restore_source
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import CUTOFF, KEY, SOURCE_PAIR, Dataset
from freshjoin.sources.history import FIRST_CHANGE_VERSION
from freshjoin.sources.scratch import snapshot

TABLE_AS_OF_VERSION_SQL = f"""
SELECT * FROM {sql.current(1, f"_commit_version <= {sql.cutoff_version(1)}")}
"""


def table_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table1 as of the version that was current at the cutoff."""
    (table,) = Dataset(spark, data_dir).tracked("table1")
    return history.table_as_of(table, KEY, history.version_at(table.feed, CUTOFF))


VIEW_AS_OF_TIME_SQL = f"""
SELECT * FROM {sql.current(1, f"_commit_timestamp <= {sql.CUTOFF}", sql.NEWEST_TIME_FIRST)}
JOIN {sql.current(2, f"_commit_timestamp <= {sql.CUTOFF}", sql.NEWEST_TIME_FIRST)} USING (id)
"""


def view_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join of table1 and table2 as of the cutoff timestamp."""
    return history.join_as_of(
        Dataset(spark, data_dir).tracked(*SOURCE_PAIR), KEY, CUTOFF
    )


NET_CHANGES_SQL = f"""
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       a.batch1 AS old_batch1, a.random1 AS old_random1,
       b.batch1 AS new_batch1, b.random1 AS new_random1
FROM ({TABLE_AS_OF_VERSION_SQL}) a FULL JOIN {sql.current(1)} b ON b.id = a.id
WHERE a IS DISTINCT FROM b
"""


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table1's net changes since the cutoff version, omitting intermediate changes."""
    (table,) = Dataset(spark, data_dir).tracked("table1")
    return history.get_net_changes(
        table, KEY, history.version_at(table.feed, CUTOFF)
    ).selectExpr(
        KEY,
        "change",
        "before.batch1 AS old_batch1",
        "before.random1 AS old_random1",
        "after.batch1 AS new_batch1",
        "after.random1 AS new_random1",
    )


RESTORE_TO_VERSION_SQL = f"""
WITH earliest AS (
    SELECT * FROM table2_feed WHERE _commit_version > {sql.cutoff_version(2)}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _commit_version,
        list_position(['update_preimage', 'delete', 'insert'], _change_type) NULLS LAST) = 1)
SELECT id, CASE WHEN _change_type IN ('update_preimage', 'delete') THEN 'restore'
                WHEN _change_type = 'insert' THEN 'remove' ELSE 'unknown' END AS action,
       if(action = 'restore', table2, NULL) AS table2,
       if(action = 'restore', batch2, NULL) AS batch2,
       if(action = 'restore', random2, NULL) AS random2,
       id IN (SELECT id FROM {sql.current(2)}) AS was_present
FROM earliest
"""


def restore_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stored table2 to its cutoff version and return the action taken per key."""
    dataset = Dataset(spark, data_dir)
    ((load_df, feed_df),) = dataset.tracked("table2")
    source = dataset.store_source(
        "table2", snapshot(get_current_rows(load_df, feed_df, KEY))
    )
    return restore_source(
        source, history.version_at(feed_df, CUTOFF), feed_df
    ).selectExpr(
        KEY,
        "action",
        "restored.table2",
        "restored.batch2",
        "restored.random2",
        "was_present",
    )


ROW_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, CAST(0 AS BIGINT) AS _commit_version FROM table1_load
    UNION ALL BY NAME
    SELECT * FROM table1_feed WHERE _commit_version >= 2 AND {sql.NOT_PREIMAGE}
    QUALIFY row_number() OVER (PARTITION BY id, _commit_version ORDER BY _change_type DESC) = 1)
SELECT id, table1, batch1, random1, _commit_version AS valid_from,
       lead(_commit_version) OVER (PARTITION BY id ORDER BY _commit_version) AS valid_to
FROM changes QUALIFY _change_type IS DISTINCT FROM 'delete'
"""


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table1's SCD Type 2 history, with validity ranges given as commit versions."""
    ((load_df, feed_df),) = Dataset(spark, data_dir).tracked("table1")
    changes_df = feed_df.filter(f"{VERSION} >= {FIRST_CHANGE_VERSION}")
    return history.build_row_history(TrackedTable(load_df, changes_df), KEY)


VIEW_HISTORY_SQL = f"""
SELECT a.id, row_number() OVER (PARTITION BY a.id ORDER BY greatest(a.since, b.since)) AS period_no,
       make_timestamptz(nullif(greatest(a.since, b.since), -9e18::BIGINT)) AS valid_from,
       make_timestamptz(nullif(least(a.until, b.until), 9e18::BIGINT)) AS valid_to,
       batch1, random1, batch2, random2
FROM {sql.validity_periods(1)} a
JOIN {sql.validity_periods(2)} b ON b.id = a.id AND a.since < b.until AND b.since < a.until
"""


def view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the join of table1 and table2, with validity timestamps."""
    tables = Dataset(spark, data_dir).tracked(*SOURCE_PAIR)
    return history.build_join_history(
        [_drop_columns(table, *SOURCE_PAIR) for table in tables], KEY
    )


JOIN_CHANGES_AS_OF_SQL = f"""
SELECT DISTINCT a.id, batch1, random1, batch2, random2,
       a._change_type, a._commit_version, a._commit_timestamp
FROM (SELECT *, epoch_us(_commit_timestamp) AS moment FROM table1_feed WHERE {sql.NOT_PREIMAGE}) a
JOIN {sql.validity_periods(2)} b ON b.id = a.id AND b.since <= a.moment AND a.moment < b.until
"""


def join_changes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each table1 change to table2 as of its commit time, so replays are deterministic."""
    feed_df, *table2_dfs = Dataset(spark, data_dir).read_all(
        "table1_feed", "table2_load", "table2_feed"
    )
    return history.join_changes_as_of(
        feed_df.drop("table1"), _drop_columns(TrackedTable(*table2_dfs), "table2"), KEY
    )


VIEW_CHANGE_FEED_SQL = f"""
WITH days AS (
    SELECT id, {sql.UTC_DAY} AS change_day FROM table1_feed
    UNION SELECT id, {sql.UTC_DAY} FROM table2_feed),
moments AS (
    SELECT *, unnest([false, true]) AS is_new,
           unnest([epoch_us(change_day), epoch_us(change_day + 1)]) - 1 AS moment
    FROM days),
states AS (
    SELECT m.id, table1, batch1, random1, table2, batch2, random2, is_new, change_day
    FROM moments m
    JOIN {sql.validity_periods(1)} a ON a.id = m.id AND a.since <= moment AND moment < a.until
    JOIN {sql.validity_periods(2)} b ON b.id = m.id AND b.since <= moment AND moment < b.until
    QUALIFY count(*) OVER (
        PARTITION BY m.id, table1, batch1, random1, table2, batch2, random2, change_day) = 1)
SELECT * EXCLUDE (is_new, change_day),
       if(count(*) OVER (PARTITION BY id, change_day) = 2,
          if(is_new, 'update_postimage', 'update_preimage'),
          if(is_new, 'insert', 'delete')) AS _change_type,
       change_day
FROM states
"""


def view_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily changes of the join of sides 1 and 2 as a feed of its own."""
    dataset = Dataset(spark, data_dir)
    feed = publish_daily_changes(
        dataset.tracked(*SOURCE_PAIR), KEY, dataset.root / "joined_feed"
    )
    return feed.read().selectExpr(
        f"* EXCEPT ({VERSION}, {TIMESTAMP}, change_day)", "change_day"
    )


def _drop_columns(table: TrackedTable, *columns: str) -> TrackedTable:
    """Drop unused columns early, as Spark cannot prune them out of an aggregated struct."""
    return TrackedTable(table.load.drop(*columns), table.feed.drop(*columns))
