"""Three schedulable jobs that share only a storage root, plus key range reads by table name."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from freshjoin.errors import InvalidJoinError
from freshjoin.plans.source import Source
from freshjoin.plans.spec import JoinSpec
from freshjoin.plans.view import JoinView
from freshjoin.sources.folder import Folder
from freshjoin.sources.table import KeyedTable


def bootstrap(
    spark: SparkSession,
    root: str | Folder,
    namespace: str,
    extracts: Mapping[str, DataFrame],
    join_col: str = "id",
    upstreams: Mapping[str, str | Folder] | None = None,
    labels: Collection[str] = (),
    presorted: Collection[str] = (),
) -> JoinView:
    """Run a full load: write clustered extracts, materialize their inner join and enable change capture.

    ``upstreams`` maps each externally written side to the location of its exported change feed.
    ``labels`` lists the integer columns whose raw values must consist of plain digits.
    ``presorted`` lists the extracts that are already clustered, such as another materialized view.
    """
    feed_folders = {
        side: Folder(spark, path) for side, path in (upstreams or {}).items()
    }
    spec = JoinSpec.inner(list(extracts), join_col)
    return JoinView.create(
        Folder(spark, root),
        namespace,
        spec,
        extracts,
        feed_folders,
        presorted=presorted,
        labels=labels,
    )


def increment(
    spark: SparkSession,
    root: str | Folder,
    side: str,
    raw_df: DataFrame,
    delivery: int | None = None,
    join_col: str | None = None,
) -> Source:
    """Run an incremental load: upsert one or all raw deliveries and publish the changes.

    If provided, ``join_col`` must match the join column stored for the side.
    """
    source = Source.open(Folder(spark, root) / side)
    _check_join_col(join_col, source.table.layout.column)
    source.apply_deliveries(raw_df, None if delivery is None else [delivery])
    return source


def refresh(
    spark: SparkSession,
    root: str | Folder,
    side: str,
    starting_version: int | None = None,
    join_col: str | None = None,
    keep_deleted: bool = False,
) -> JoinView:
    """Run an incremental join: apply one side's unprocessed changes to the materialized view."""
    view = JoinView.open(Folder(spark, root))
    _check_join_col(join_col, view.spec.join_col)
    view.refresh(side, starting_version, keep_deleted=keep_deleted)
    return view


def read_key_range(
    spark: SparkSession,
    table_name: str,
    key: str,
    low: object = None,
    high: object = None,
) -> DataFrame:
    """Read rows with ``low <= key < high`` from a source or view, skipping files outside that range."""
    return KeyedTable.named(spark, table_name).read_between(key, low, high)


def _check_join_col(requested_col: str | None, stored_col: str) -> None:
    if requested_col not in (None, stored_col):
        raise InvalidJoinError(
            f"the tables are joined on {stored_col!r}, not on {requested_col!r}"
        )
