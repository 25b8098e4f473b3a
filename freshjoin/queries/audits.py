"""Data quality checks for the extracts, change feeds and view."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.operators import audits
from freshjoin.operators.changes import (
    SIDE,
    get_latest_states,
    union_feeds,
    strip_change_columns,
)
from freshjoin.operators.joins import join_sides
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import KEY, SOURCE_PAIR, Dataset, join_current_rows

EXTRACTS = ("table1_load", "table2_load", "table2_reload", "table3_load", "table4_load")

JOIN_KEY_CHECK_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS source, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
           coalesce(max(n) FILTER (id IS NULL), 0) AS n_null_ids, count(id) AS n_ids,
           count(id) FILTER (n > 1) AS n_repeated_ids,
           count(id) FILTER (id IN (SELECT id FROM table1_load)) AS n_matched_ids,
           coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_id,
           n_null_ids + n_repeated_ids = 0 AS usable
    FROM (SELECT id, count(*) AS n FROM {name} GROUP BY id)
    """ for name in EXTRACTS)


def join_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``id`` is a valid one-to-one merge key in each extract."""
    extracts = dict(zip(EXTRACTS, Dataset(spark, data_dir).read_all(*EXTRACTS)))
    return audits.check_join_keys(extracts, KEY, anchor="table1_load")


CHANGE_HISTORY_SQL = """
WITH feed AS (SELECT DISTINCT * FROM table1_feed)
SELECT a._commit_version AS version, max(a._commit_timestamp) AS committed_at,
       count(*) FILTER (a._change_type = 'insert') AS inserted,
       count(*) FILTER (a._change_type = 'update_postimage') AS updated,
       count(*) FILTER (a._change_type = 'delete') AS deleted,
       count(b.id) AS unchanged
FROM feed a
LEFT JOIN feed b ON a._change_type = 'update_postimage' AND b._change_type = 'update_preimage'
    AND b.id = a.id AND b._commit_version = a._commit_version
    AND (b.table1, b.batch1, b.random1) IS NOT DISTINCT FROM (a.table1, a.batch1, a.random1)
GROUP BY a._commit_version
"""


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per commit version in side 1's feed."""
    return audits.summarize_versions(Dataset(spark, data_dir).read("table1_feed"), KEY)


FEED_PAIR_CHECK_SQL = """
WITH changes AS (
    SELECT side, id, _commit_version, list(_change_type) AS types
    FROM (SELECT 1 AS side, id, _commit_version, _change_type FROM table1_feed
          UNION ALL SELECT 2, id, _commit_version, _change_type FROM table2_feed) GROUP BY ALL)
SELECT * FROM (
    SELECT side, id, _commit_version, unnest([
        if('update_preimage' IN types AND 'update_postimage' NOT IN types,
           'missing_postimage', NULL),
        if('update_postimage' IN types AND 'update_preimage' NOT IN types,
           'missing_preimage', NULL),
        if(list_unique(types) < len(types), 'repeated', NULL),
        if(list_has_all(['insert', 'delete', 'update_preimage', 'update_postimage'], types),
           NULL, 'unknown_type')]) AS problem
    FROM changes)
WHERE problem IS NOT NULL
"""


def feed_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unpaired update images, duplicates and unknown change types in feeds 1 and 2."""
    feeds = Dataset(spark, data_dir).read_all("table1_feed", "table2_feed")
    return audits.check_change_pairs(union_feeds(feeds, KEY), [SIDE, KEY])


FEED_CHAIN_CHECK_SQL = f"""
WITH feed AS (
    SELECT DISTINCT *, bool_or(_change_type = 'delete') OVER (PARTITION BY id, _commit_version)
        AS with_delete
    FROM table1_feed),
states AS (
    SELECT *,
           lag(_commit_version) OVER (PARTITION BY id ORDER BY {sql.NEWEST_VERSION_FIRST}) AS until
    FROM (SELECT *, -9e18::BIGINT AS _commit_version FROM table1_load
          UNION ALL BY NAME SELECT * FROM feed WHERE {sql.NOT_PREIMAGE})
    QUALIFY _change_type IS DISTINCT FROM 'delete')
SELECT f.id, f._commit_version, f._change_type,
       CASE WHEN f._change_type = 'insert'
                THEN if(p.id IS NOT NULL AND NOT f.with_delete, 'row_exists', NULL)
            WHEN f._change_type NOT IN ('update_preimage', 'delete') THEN NULL
            WHEN p.id IS NULL THEN 'no_row'
            WHEN (p.table1, p.batch1, p.random1) IS DISTINCT FROM (f.table1, f.batch1, f.random1)
                THEN 'other_values' END AS problem
FROM feed f
LEFT JOIN states p ON p.id = f.id AND p._commit_version < f._commit_version
    AND f._commit_version <= coalesce(p.until, 9223372036854775807)
WHERE problem IS NOT NULL
"""


def feed_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in side 1's feed that conflict with the full load and earlier versions."""
    (table,) = Dataset(spark, data_dir).tracked("table1")
    return audits.check_feed_continuity(table, KEY)


VIEW_DRIFT_AUDIT_SQL = f"""
SELECT coalesce(a.id, e.id) AS id,
       CASE WHEN a.id IS NULL THEN 'missing' WHEN e.id IS NULL THEN 'extra'
            ELSE 'stale' END AS problem,
       a.batch2 AS audited_batch2, e.batch2 AS expected_batch2
FROM (SELECT * FROM {sql.merged("table1_load", sql.row_images(sql.latest(1)))}
      JOIN table2_load USING (id)) a
FULL JOIN (SELECT * FROM {sql.current(1)} JOIN {sql.current(2)} USING (id)) e ON e.id = a.id
WHERE a IS DISTINCT FROM e
"""


def view_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that drift when a view is refreshed only from side 1 and never deletes rows."""
    left, right = Dataset(spark, data_dir).tracked(*SOURCE_PAIR)
    upsert_only_df = strip_change_columns(get_latest_states(left.load, left.feed, KEY))
    audited_df = join_sides([upsert_only_df, right.load], KEY)
    return audits.find_drift(
        audited_df, join_current_rows([left, right]), KEY
    ).selectExpr(
        KEY,
        "problem",
        "before.batch2 AS audited_batch2",
        "after.batch2 AS expected_batch2",
    )


UNMATCHED_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT held.id, {side} AS side, if(gone.id IS NULL, 'not_arrived', 'deleted') AS reason,
           gone._commit_timestamp AS deleted_at
    FROM {sql.current(side)} held LEFT JOIN {sql.latest(other)} gone ON gone.id = held.id
    WHERE held.id NOT IN (SELECT id FROM {sql.current(other)})
    """ for side, other in ((1, 2), (2, 1)))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that are missing from the view because they exist in only one of sides 1 and 2."""
    return audits.find_unmatched_keys(
        *Dataset(spark, data_dir).tracked(*SOURCE_PAIR), KEY
    )
