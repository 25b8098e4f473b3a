"""Batch and streaming jobs that read exported change feeds."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.operators import changes
from freshjoin.operators.changed_keys import ChangedKeys
from freshjoin.operators.history import version_at
from freshjoin.operators.ordering import filter_by_min_key
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import (
    CUTOFF,
    KEY,
    ROW_KEY,
    Dataset,
    get_newest_keys_bound,
)
from freshjoin.sources import catalog
from freshjoin.sources.feed import ChangeFeed
from freshjoin.sources.history import FIRST_CHANGE_VERSION
from freshjoin.sources.scratch import snapshot
from freshjoin.streaming.drain import drain_to_files, preview
from freshjoin.streaming.joins import join_change_stream
from freshjoin.streaming.replica import Replica
from freshjoin.streaming.upserts import LatestRows

STRIP_CHANGE_COLUMNS_SQL = f"SELECT * FROM {sql.row_images('table2_feed')}"


def strip_change_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row image in side 2's feed without the CDC metadata columns."""
    return changes.strip_change_columns(Dataset(spark, data_dir).read("table2_feed"))


DROP_PREIMAGES_SQL = (
    f"SELECT id, table1, batch1, random1 FROM table1_feed WHERE {sql.NOT_PREIMAGE}"
)


def drop_preimages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return side 1's feed without update preimages or CDC metadata columns."""
    feed_df = Dataset(spark, data_dir).read("table1_feed")
    return changes.strip_change_columns(changes.drop_preimages(feed_df))


LATEST_CHANGE_PER_KEY_SQL = f"SELECT * FROM {sql.latest(1)}"


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate side 1's feed to the latest change per id."""
    return changes.get_latest_changes(Dataset(spark, data_dir).read("table1_feed"), KEY)


COMPACT_FEED_SQL = f"""
SELECT * FROM {sql.latest(1, f"_commit_version <= {sql.cutoff_version(1)}")}
UNION SELECT * FROM table1_feed WHERE _commit_version > {sql.cutoff_version(1)}
"""


def compact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of side 1's feed, compacted to one change per id up to the cutoff."""
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.read("table1_feed")
    compacted_df = changes.compact_feed(feed_df, KEY, version_at(feed_df, CUTOFF))
    return catalog.write_to_new_folder(compacted_df, dataset.root / "compacted_feed")


DRAIN_AVAILABLE_SQL = "SELECT * FROM table2_feed"


def drain_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available changes from side 2's feed to files, then stop."""
    dataset = Dataset(spark, data_dir)
    return drain_to_files(dataset.feed("table2").stream(), dataset.root)


CHANGE_STREAM_SQL = (
    f"SELECT * FROM table1_feed WHERE _commit_version >= {sql.cutoff_version(1)}"
)


def change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream side 1's changes, starting from the version as of the cutoff."""
    dataset = Dataset(spark, data_dir)
    feed = dataset.feed("table1")
    return drain_to_files(feed.stream(version_at(feed.read(), CUTOFF)), dataset.root)


PREVIEW_STREAM_SQL = f"""
SELECT * FROM table1_feed WHERE _commit_version >= 2 AND id >= {sql.NEWEST_KEYS_BOUND}
"""


def preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview side 1's changes to the newest keys as ``table1_preview`` without consuming them."""
    dataset = Dataset(spark, data_dir)
    min_key = get_newest_keys_bound(dataset.read("table1_load"))
    stream_df = dataset.feed("table1").stream(FIRST_CHANGE_VERSION)
    return preview(filter_by_min_key(stream_df, KEY, min_key), "table1_preview")


JOIN_CHANGES_LEFT_SQL = f"""
SELECT id, table1, batch1, random1, table2, batch2, random2
FROM table1_feed JOIN table2_load USING (id) WHERE _commit_version >= 2 AND {sql.NOT_PREIMAGE}
"""


def join_changes_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join side 1's change stream to side 2's full load."""
    dataset = Dataset(spark, data_dir)
    return _join_stream(
        dataset, dataset.feed("table1"), dataset.read("table2_load"), feed_first=True
    )


JOIN_CHANGES_RIGHT_SQL = f"""
SELECT id, table1, batch1, random1, table2, batch2, random2
FROM {sql.current(1)} JOIN table2_feed USING (id) WHERE _commit_version >= 2 AND {sql.NOT_PREIMAGE}
"""


def join_changes_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join side 2's change stream to side 1's current rows."""
    dataset = Dataset(spark, data_dir)
    (left,) = dataset.tracked("table1")
    keys = ChangedKeys([left.feed], KEY)
    # Materialize only the changed rows so they are computed once; read the rest from the full load.
    changed_df = snapshot(
        changes.get_current_rows(keys.touched(left.load), left.feed, KEY)
    )
    current_df = keys.untouched(left.load).union(changed_df)
    return _join_stream(dataset, dataset.feed("table2"), current_df, feed_first=False)


REPLICATE_TABLE_SQL = f"SELECT * FROM {sql.current(4)}"


def replicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate side 4 by applying its change feed, including deletes."""
    dataset = Dataset(spark, data_dir)
    replica_table = dataset.store_table("table4", dataset.read("table4_load"), ROW_KEY)
    Replica(replica_table).follow(dataset.feed("table4"))
    return replica_table.read()


UPSERT_COMPOSITE_KEY_SQL = """
SELECT user_id, event_type, event_id, value FROM events
WHERE user_id IS NOT NULL AND event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST) = 1
"""


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ``events`` table and upsert the latest event per user and event type."""
    dataset = Dataset(spark, data_dir)
    key_cols = ["user_id", "event_type"]
    order_cols = ["ts", "event_id", "value"]
    events_path = dataset.location("events")
    latest_events = LatestRows(dataset.root, key_cols, order_cols)
    latest_events.update(events_path.stream(events_path.read().schema))
    return latest_events.read().select(*key_cols, "event_id", "value")


def _join_stream(
    dataset: Dataset, feed: ChangeFeed, static_df: DataFrame, feed_first: bool
) -> DataFrame:
    stream_df = feed.stream(FIRST_CHANGE_VERSION)
    return join_change_stream(
        stream_df, static_df, KEY, dataset.root, feed_first=feed_first
    )
