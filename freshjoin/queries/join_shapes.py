"""Materialized views for each supported join type, loaded and then refreshed from change feeds."""

from pyspark.sql import DataFrame, SparkSession

from freshjoin.plans.spec import JoinSpec, Side
from freshjoin.plans.view import JoinView
from freshjoin.queries import plain_sql as sql
from freshjoin.queries.dataset import KEY, SOURCE_PAIR, ROW_KEY, Dataset
from freshjoin.sources.subtotals import Summary

REFRESH_VIEW_WITH_DELETES_SQL = (
    f"SELECT * FROM {sql.current(1)} JOIN {sql.current(2)} USING (id)"
)


def refresh_view_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join of table1 and table2 after applying inserts, updates and deletes from both."""
    return _build_refreshed_view(
        spark, data_dir, JoinSpec.inner(SOURCE_PAIR, KEY)
    ).read()


REFRESH_TYPED_PAYLOAD_SQL = (
    f"SELECT * FROM table1_load JOIN {sql.current(3)} USING (id)"
)


def refresh_typed_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join table1 to table3, preserving table3's decimal, timestamp, array and struct columns."""
    spec = JoinSpec.inner(["table1", "table3"], KEY)
    view = Dataset(spark, data_dir).store_view(spec, followed=["table3"])
    view.refresh("table3")
    return view.read()


MAINTAIN_THREE_WAY_VIEW_SQL = (
    f"{REFRESH_VIEW_WITH_DELETES_SQL} JOIN {sql.current(3)} USING (id)"
)


def maintain_three_way_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed inner join of table1, table2 and table3."""
    return _build_refreshed_view(
        spark, data_dir, JoinSpec.inner([*SOURCE_PAIR, "table3"], KEY)
    ).read()


MAINTAIN_ONE_TO_MANY_VIEW_SQL = f"""
SELECT row_id, * EXCLUDE (row_id) FROM {sql.current(1)} JOIN {sql.current(4)} USING (id)
"""


def maintain_one_to_many_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join table1 to table4 one-to-many, where updates can change a table4 row's join key."""
    spec = JoinSpec([Side("table1"), Side("table4", row_key=ROW_KEY)], KEY)
    return _build_refreshed_view(spark, data_dir, spec).read()


MAINTAIN_ROLLUP_VIEW_SQL = f"""
SELECT id, batch2, random2, count(*) AS n_entries,
       CAST(sum(amount4) AS DECIMAL(28, 2)) AS total_amount, max(day4) AS last_day
FROM {sql.current(2)} JOIN {sql.current(4)} USING (id) GROUP BY ALL
"""


def maintain_rollup_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join table2 to table4's row count, total amount and latest date per id."""
    agg_exprs = [
        "count(*) AS n_entries",
        "sum(amount4) AS total_amount",
        "max(day4) AS last_day",
    ]
    sides = [Side("table2"), Side("table4", row_key=ROW_KEY, totals=agg_exprs)]
    return _build_refreshed_view(
        spark, data_dir, JoinSpec(sides, KEY, ["* EXCEPT (table2)"])
    ).read()


MAINTAIN_OUTER_VIEW_SQL = f"""
SELECT a.*, b.id IS NOT NULL AS matched, status3, amount3
FROM {sql.current(1)} a LEFT JOIN {sql.current(3)} b ON b.id = a.id
"""


def maintain_outer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join table1 to table3, flagging the rows that currently have a match."""
    sides = [Side("table1"), Side("table3", optional=True, matched="matched")]
    columns = [KEY, "table1", "batch1", "random1", "matched", "status3", "amount3"]
    return _build_refreshed_view(spark, data_dir, JoinSpec(sides, KEY, columns)).read()


MAINTAIN_FILTERED_VIEW_SQL = f"""
SELECT id, batch2, random2, batch3, amount3, due3
FROM {sql.current(2)} JOIN {sql.current(3)} USING (id) WHERE status3 = 'open'
"""


def maintain_filtered_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join table2 to table3's open rows, so a status update can add or remove a view row."""
    sides = [Side("table2"), Side("table3", where="status3 = 'open'")]
    columns = [KEY, "batch2", "random2", "batch3", "amount3", "due3"]
    return _build_refreshed_view(spark, data_dir, JoinSpec(sides, KEY, columns)).read()


MAINTAIN_VIEW_SUMMARY_SQL = f"""
SELECT status3, count(*) AS n_entries, count(DISTINCT id) AS n_ids,
       CAST(coalesce(sum(amount4), 0) AS DECIMAL(28, 2)) AS total_amount
FROM {sql.current(3)} JOIN {sql.current(4)} USING (id) GROUP BY status3
"""


def maintain_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table4's row count, distinct id count and total amount, grouped by table3 status."""
    per_id_aggs = ["count(*) AS entries", "sum(amount4) AS amount"]
    summary_aggs = {
        "n_entries": "sum(entries)",
        "n_ids": "count(*)",
        "amount": "sum(amount)",
    }
    spec = JoinSpec(
        [Side("table3"), Side("table4", row_key=ROW_KEY, totals=per_id_aggs)],
        KEY,
        columns=[KEY, "status3", "entries", "amount"],
        summary=Summary(["status3"], summary_aggs),
    )
    total_expr = "CAST(zeroifnull(amount) AS DECIMAL(28, 2)) AS total_amount"
    return (
        _build_refreshed_view(spark, data_dir, spec)
        .summary()
        .selectExpr("* EXCEPT (amount)", total_expr)
    )


def _build_refreshed_view(
    spark: SparkSession, data_dir: str, spec: JoinSpec
) -> JoinView:
    view = Dataset(spark, data_dir).store_view(spec)
    view.refresh_all()
    return view
