"""Queries that build and incrementally maintain materialized join views."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.plans import costs, daily, jobs
from freshjoin.plans.backlog import catch_up
from freshjoin.plans.source import Source
from freshjoin.plans.spec import JoinSpec
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import (
    KEY,
    LABEL_COLUMNS,
    SOURCE_PAIR,
    Dataset,
    get_newest_keys_bound,
)
from freshjoin.sources.history import FIRST_CHANGE_VERSION
from freshjoin.sources.layout import check_extract
from freshjoin.sources.scratch import snapshot

PAIR_JOIN = JoinSpec.inner(SOURCE_PAIR, KEY)

BOOTSTRAP_VIEW_SQL = "SELECT * FROM table1_load JOIN table2_load USING (id)"


def bootstrap_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized join of table1 and table2 after the initial full load."""
    dataset = Dataset(spark, data_dir)
    return jobs.bootstrap(
        spark, dataset.root, dataset.namespace, dataset.loads(SOURCE_PAIR), KEY
    ).read()


def upsert_only_refresh_sql(side: int, other_table: str) -> str:
    """Build SQL that upserts one side's latest row images into the initial join.

    The row images are joined to ``other_table`` before the upsert.
    """
    latest_images = sql.row_images(sql.latest(side, "_commit_version >= 2"))
    upserts = f"(SELECT * FROM {latest_images} JOIN {other_table} USING (id))"
    return f"SELECT * FROM {sql.merged(f'({BOOTSTRAP_VIEW_SQL})', upserts)}"


REFRESH_VIEW_SQL = upsert_only_refresh_sql(1, "table2_load")


def refresh_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after streaming table1's changes into it as upserts, without deletes."""
    view = Dataset(spark, data_dir).store_view(PAIR_JOIN, followed=["table1"])
    view = jobs.refresh(
        spark, view.root, "table1", FIRST_CHANGE_VERSION, KEY, keep_deleted=True
    )
    return view.read()


REFRESH_VIEW_RIGHT_SQL = upsert_only_refresh_sql(2, sql.current(1))


def refresh_view_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after an upsert-only refresh from table2.

    The table1 source is brought up to date first, without refreshing the view from it.
    """
    view = Dataset(spark, data_dir).store_view(PAIR_JOIN)
    view.source("table1").catch_up()
    view = jobs.refresh(
        spark, view.root, "table2", FIRST_CHANGE_VERSION, KEY, keep_deleted=True
    )
    return view.read()


PREVIEW_REFRESH_SQL = f"""
SELECT pending.*, if(stored.id IS NULL, 'insert', 'update') AS action,
       stored.batch1 AS old_batch1, stored.random1 AS old_random1
FROM (SELECT * FROM {sql.row_images(sql.latest(1, "_commit_version >= 2"))}
      JOIN {sql.current(2)} USING (id) WHERE id >= {sql.NEWEST_KEYS_BOUND}) AS pending
LEFT JOIN ({BOOTSTRAP_VIEW_SQL}) AS stored ON stored.id = pending.id
"""


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh from table1 and return the new and old values for the newest keys."""
    view = Dataset(spark, data_dir).store_view(PAIR_JOIN)
    view.source("table2").catch_up()
    min_key = get_newest_keys_bound(view.source("table1").table.read())
    return view.preview(
        "table1", min_key, FIRST_CHANGE_VERSION, keep_deleted=True
    ).selectExpr(
        "* EXCEPT (replaces)",
        "replaces.batch1 AS old_batch1",
        "replaces.random1 AS old_random1",
    )


MAINTAIN_VIEW_SQL = (
    f"SELECT * FROM {sql.upserted_rows(1)} JOIN {sql.upserted_rows(2)} USING (id)"
)


def maintain_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after the full load and one upsert and refresh per delivery and source."""
    return Dataset(spark, data_dir).start_chain().run().view.read()


MAINTAIN_VIEW_RUN_LOG_SQL = f"""
WITH steps AS (
    SELECT *, 2 * CAST(delivery AS BIGINT) + side AS step
    FROM (SELECT delivery, 1 AS side FROM table1_batches
          UNION SELECT delivery, 2 FROM table2_batches)),
written AS (
    SELECT id, side, step FROM steps
    JOIN (SELECT id, delivery, 1 AS side FROM {sql.valid(1)}
          UNION SELECT id, delivery, 2 FROM {sql.valid(2)}) USING (delivery, side)),
held AS (
    SELECT id, side, min(step) AS since
    FROM (SELECT * FROM written
          UNION ALL SELECT id, 1, -9e18::BIGINT FROM table1_load
          UNION ALL SELECT id, 2, -9e18::BIGINT FROM table2_load) GROUP BY ALL),
joined AS (SELECT id, max(since) AS since FROM held GROUP BY id HAVING count(*) = 2)
SELECT s.delivery, s.side,
       count(*) FILTER (h.since < s.step) AS source_updated,
       count(*) FILTER (h.since = s.step) AS source_inserted,
       (SELECT count(*) FROM held WHERE side = s.side AND since <= s.step) AS source_rows,
       count(*) FILTER (j.since < s.step) AS view_updated,
       count(*) FILTER (j.since = s.step) AS view_inserted,
       (SELECT count(*) FROM joined WHERE since <= s.step) AS view_rows
FROM steps s
LEFT JOIN written w ON w.step = s.step
LEFT JOIN held h ON h.id = w.id AND h.side = s.side
LEFT JOIN joined j ON j.id = w.id
GROUP BY s.delivery, s.side, s.step
"""


def maintain_view_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and view row metrics for each upsert and refresh in the pipeline."""
    return Dataset(spark, data_dir).start_chain().run().log()


REBUILD_VIEW_SQL = f"""
SELECT * FROM {sql.upserted_rows(1)} JOIN (SELECT DISTINCT * FROM table2_reload) USING (id)
"""


def rebuild_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and refresh a view, then repeat under the same names with table2's newer extract."""
    dataset = Dataset(spark, data_dir)
    left_df, right_df, reload_df, raw_df = dataset.read_all(
        "table1_load", "table2_load", "table2_reload", "table1_batches"
    )
    for extract_df in (right_df, snapshot(reload_df.distinct())):
        loads = {"table1": left_df, "table2": extract_df}
        view = jobs.bootstrap(
            spark, dataset.root, dataset.namespace, loads, KEY, labels=LABEL_COLUMNS
        )
        view.source("table1").apply_deliveries(raw_df)
        view.refresh("table1")
    return view.read()


REFRESH_AFTER_RELOAD_SQL = """
SELECT * FROM table1_load JOIN (SELECT DISTINCT * FROM table2_reload) USING (id)
"""


def refresh_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after applying table2's newer extract incrementally, without a rebuild."""
    dataset = Dataset(spark, data_dir)
    view = dataset.store_view(PAIR_JOIN, followed=[])
    view.source("table2").reload(dataset.read("table2_reload").distinct())
    view.refresh("table2")
    return view.read()


REPAIR_VIEW_SQL = """
SELECT a.*, b.* EXCLUDE (id),
       CASE WHEN was.id IS NULL THEN 'inserted' WHEN was IS DISTINCT FROM b THEN 'updated'
            ELSE 'kept' END AS action
FROM table1_load a
JOIN (SELECT DISTINCT * FROM table2_reload) b ON b.id = a.id
LEFT JOIN table2_load was ON was.id = a.id
"""


def repair_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the view after table2 is overwritten without CDC, and report the action per row."""
    dataset = Dataset(spark, data_dir)
    view = dataset.store_view(PAIR_JOIN, followed=[])
    source_table = view.source("table2").table
    extract = check_extract(snapshot(dataset.read("table2_reload").distinct()), KEY)
    Source.load(source_table.home, extract, source_table.name)
    mismatches_df = view.repair()
    action_expr = (
        "decode(problem, 'missing', 'inserted', 'stale', 'updated', 'kept') AS action"
    )
    return (
        view.read()
        .join(mismatches_df, KEY, "left")
        .selectExpr("* EXCEPT (problem)", action_expr)
    )


CATCH_UP_IN_ROUNDS_SQL = f"""
WITH RECURSIVE feed AS (
    SELECT DISTINCT id, _commit_version AS version, _change_type FROM table1_feed),
versions AS (
    SELECT version, sum(count(*)) OVER (ORDER BY version) AS through, through - count(*) AS done,
           ((SELECT count(*) FROM feed) + 3) // 4 AS budget
    FROM feed GROUP BY version),
runs AS (
    SELECT a.version AS first_version, a.done, greatest(a.version, b.version) AS last_version,
           greatest(a.through, b.through) AS through
    FROM versions a ASOF LEFT JOIN versions b ON a.done + a.budget >= b.through),
taken AS (
    SELECT 1 AS round_no, * FROM runs WHERE done = 0
    UNION ALL SELECT round_no + 1, runs.* FROM taken JOIN runs ON runs.done = taken.through),
states AS (
    SELECT id, version, _change_type <> 'delete' AS live,
           lead(version) OVER (PARTITION BY id ORDER BY version, _change_type) AS until
    FROM (SELECT * FROM feed WHERE {sql.NOT_PREIMAGE}
          UNION ALL SELECT id, -9e18::BIGINT, 'insert' FROM table1_load)
    WHERE id IN (SELECT id FROM table2_load))
SELECT round_no, first_version, last_version, CAST(through - done AS BIGINT) AS n_changes,
       (SELECT count(DISTINCT id) FROM feed
        WHERE version BETWEEN first_version AND last_version) AS n_ids,
       (SELECT count(*) FROM states WHERE live AND version <= last_version
        AND (until IS NULL OR until > last_version)) AS view_rows
FROM taken
"""


def catch_up_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process table1's change feed backlog in rounds of up to 25% and return per-round metrics."""
    view = Dataset(spark, data_dir).store_view(PAIR_JOIN, followed=["table1"])
    return catch_up(view, "table1", share=0.25)


DAILY_VIEW_CHANGES_SQL = f"""
WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day NULLS FIRST) AS n
    FROM (SELECT {sql.UTC_DAY} AS day FROM table1_feed
          UNION SELECT {sql.UTC_DAY} FROM table2_feed UNION SELECT NULL)),
states AS (
    SELECT n, id, (table1, batch1, random1, table2, batch2, random2) AS row
    FROM {sql.daily_snapshots(1)} JOIN {sql.daily_snapshots(2)} USING (n, id)),
steps AS (
    SELECT n, old.row AS before, new.row AS after
    FROM (SELECT n + 1 AS n, id, row FROM states) AS old FULL JOIN states AS new USING (n, id))
SELECT day AS change_day, count(after) FILTER (before IS NULL) AS inserted,
       count(after) FILTER (before IS NOT NULL AND before IS DISTINCT FROM after) AS updated,
       count(before) FILTER (after IS NULL) AS deleted, count(after) AS view_rows
FROM days LEFT JOIN steps USING (n) WHERE n > 1 GROUP BY day
"""


def refresh_one_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the view from both feeds one day at a time and return daily change counts."""
    return daily.refresh_by_day(Dataset(spark, data_dir).store_view(PAIR_JOIN))


def refresh_or_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both feeds by refresh or rebuild, whichever is cheaper, and report time and bytes."""
    return costs.refresh_or_rebuild(Dataset(spark, data_dir).store_view(PAIR_JOIN))
