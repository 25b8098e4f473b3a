"""Monitoring queries for source change volume, key distribution and view refresh lag."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshjoin.concurrency import run_concurrently
from freshjoin.operators import estimates, monitoring
from freshjoin.operators.changes import TIMESTAMP
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import CUTOFF, KEY, SOURCE_PAIR, ROW_KEY, Dataset
from freshjoin.streaming.monitors import ChangeRate, PartnerWait

RANGE_WIDTH = 10_000
TOP_KEYS = 20
NUM_KEY_BUCKETS = 16

BOTH_FEEDS_SQL = f"""(
    SELECT 1 AS side, id, {sql.FEED_COLUMNS} FROM table1_feed
    UNION SELECT 2, id, {sql.FEED_COLUMNS} FROM table2_feed)"""

REFRESH_BACKLOG_SQL = " UNION ALL ".join(f"""
    SELECT {side} AS side, count(*) AS pending_changes,
           count(DISTINCT _commit_version) AS pending_versions,
           count(DISTINCT {sql.row_key(side)}) AS pending_keys,
           min(_commit_version) AS first_version,
           min(_commit_timestamp) AS oldest_commit, max(_commit_timestamp) AS newest_commit
    FROM (SELECT DISTINCT {sql.row_key(side)}, {sql.FEED_COLUMNS} FROM table{side}_feed)
    WHERE {sql.NOT_PREIMAGE} AND _commit_timestamp >= {sql.CUTOFF}
    """ for side in (1, 2, 3, 4))


def refresh_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog per source for a view that has consumed all changes before the cutoff."""
    key_by_side = {1: KEY, 2: KEY, 3: KEY, 4: ROW_KEY}
    feeds = Dataset(spark, data_dir).read_all(
        *(f"table{side}_feed" for side in key_by_side)
    )
    is_pending = F.col(TIMESTAMP) >= CUTOFF
    backlogs = (
        monitoring.measure_backlog(feed_df.filter(is_pending), key).selectExpr(
            f"{side} AS side", "*"
        )
        for (side, key), feed_df in zip(key_by_side.items(), feeds)
    )
    return reduce(DataFrame.union, backlogs)


STREAM_CHANGE_RATE_SQL = f"""
SELECT side,
       make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(_commit_timestamp)))))
           AS hour_start,
       count(*) FILTER (_change_type = 'insert') AS inserted,
       count(*) FILTER (_change_type = 'update_postimage') AS updated,
       count(*) FILTER (_change_type = 'delete') AS deleted
FROM {BOTH_FEEDS_SQL} GROUP BY ALL
"""


def stream_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return insert, update and delete counts per UTC hour for table1 and table2."""
    dataset = Dataset(spark, data_dir)
    monitor = ChangeRate(dataset.root, KEY)
    monitor.update([dataset.feed(side).stream() for side in SOURCE_PAIR])
    return monitor.read()


STREAM_PARTNER_WAIT_SQL = f"""
SELECT id, min(_commit_timestamp) FILTER (side = 1) AS inserted1,
       min(_commit_timestamp) FILTER (side = 2) AS inserted2,
       abs(epoch_us(inserted1) - epoch_us(inserted2)) // 1000000 AS wait_seconds
FROM {BOTH_FEEDS_SQL}
WHERE _change_type = 'insert'
  AND id NOT IN (SELECT id FROM table1_load UNION SELECT id FROM table2_load)
GROUP BY id
"""


def stream_partner_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each new id's first inserts into table1 and table2."""
    dataset = Dataset(spark, data_dir)
    monitor = PartnerWait(dataset.root, KEY)
    monitor.update(*(dataset.feed(side).stream() for side in SOURCE_PAIR))
    return monitor.read(list(dataset.loads(SOURCE_PAIR).values()))


TOUCHED_KEY_RANGES_SQL = f"""
SELECT *, (SELECT count(*) FROM table1_load
           WHERE id - ((id % 10000) + 10000) % 10000 = range_start) AS loaded_rows
FROM (SELECT {sql.UTC_DAY} AS change_day, id - ((id % 10000) + 10000) % 10000 AS range_start,
             count(DISTINCT id) AS changed_ids
      FROM table1_feed WHERE {sql.NOT_PREIMAGE} GROUP BY ALL)
"""


def touched_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table1's changed 10,000-id ranges per day, with their initial load row counts."""
    (table,) = Dataset(spark, data_dir).tracked("table1")
    return monitoring.summarize_changed_ranges(table, KEY, RANGE_WIDTH)


HOT_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INT) AS pos, id,
       count(*) FILTER (side = 1) AS changes1, count(*) FILTER (side = 2) AS changes2,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM {BOTH_FEEDS_SQL} WHERE {sql.NOT_PREIMAGE} GROUP BY id QUALIFY pos <= {TOP_KEYS}
"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently changed ids across table1 and table2."""
    feeds = Dataset(spark, data_dir).read_all("table1_feed", "table2_feed")
    return monitoring.get_most_changed_keys(feeds, KEY, TOP_KEYS)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct ids changed in table1 and table2, per day and since the load."""
    feeds = Dataset(spark, data_dir).read_all("table1_feed", "table2_feed")
    return estimates.estimate_changed_keys_per_day(feeds, KEY)


def approx_key_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key boundaries that split table1's change feed into 16 balanced buckets."""
    return estimates.estimate_key_boundaries(
        Dataset(spark, data_dir).read("table1_feed"), KEY, NUM_KEY_BUCKETS
    )


def approx_refresh_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids changed in each of table1 and table2, and how many have a join match."""
    left, right = Dataset(spark, data_dir).tracked(*SOURCE_PAIR)
    pairs = ((left.feed, right.load), (right.feed, left.load))
    left_df, right_df = run_concurrently(
        spark, [partial(estimates.refresh_size, *pair, KEY) for pair in pairs]
    )
    return left_df.selectExpr("1 AS side", "*").union(
        right_df.selectExpr("2 AS side", "*")
    )
