"""Keyed tables with incremental merges whose cost scales with the size of the change."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from freshjoin.errors import (
    ConfigurationError,
    NotLoadedError,
    OutOfDateError,
    SchemaMismatchError,
)
from freshjoin.functions.compare import ORDERED_TYPES
from freshjoin.functions.sql_text import Key, is_in, key_columns, quote, quote_table
from freshjoin.operators.changed_keys import (
    get_broadcast_limit,
    bitmask_join,
    key_size_sql,
    can_broadcast_bitmasks,
)
from freshjoin.operators.clustering import cluster_rows
from freshjoin.operators.skew import find_hot_keys, join_many_to_one
from freshjoin.sources import catalog
from freshjoin.sources.folder import Folder, unique_name
from freshjoin.sources.journal import Entry, Journal
from freshjoin.sources.layout import WriteDistribution, Extract, Layout, fit_extract
from freshjoin.sources.ranges import RANGE_COLUMN, RangeFolder, create_empty_df

# A table is exposed as a view of its data columns. The underlying partitioned table has this suffix.
PARTITIONED_SUFFIX = "_by_range"

# Precedence of rows that share a key in a large merge. The highest rank is kept.
STORED, REMOVED, FRESH = range(3)


@dataclass(frozen=True)
class KeyScope:
    """A set of keys, the range partitions they map to, and whether they can be broadcast.

    If ``packed`` is set, the keys fit the broadcast limit only when encoded as bitmasks.
    """

    keys: DataFrame
    ranges: list[int]
    small: bool
    packed: bool = False


@dataclass(frozen=True)
class MergeResult:
    """Merge metrics: the rewritten partitions and the number of rows written and removed."""

    ranges: Sequence[int]
    rows_written: int
    rows_removed: int


EMPTY_MERGE_RESULT = MergeResult((), 0, 0)


def compute_key_scopes(
    keys_df: DataFrame, tables: Sequence[KeyedTable]
) -> list[KeyScope]:
    """Estimate the size of the keys and find their partitions in each table, in a single pass.

    ``keys_df`` must contain each table's layout column. Only the size and the range IDs, whose
    count is bounded by the layout, are collected to the driver. Integer keys that exceed the
    broadcast limit require a second pass to estimate their size as bitmasks.
    """
    size, *ranges = keys_df.selectExpr(
        f"zeroifnull(sum({key_size_sql(keys_df.schema)}))",
        *(f"collect_set({table.layout.range_of(keys_df.columns)})" for table in tables),
    ).first()
    limit = get_broadcast_limit(keys_df.sparkSession)
    use_bitmasks = size > limit and can_broadcast_bitmasks(keys_df, limit)
    can_broadcast = size <= limit or use_bitmasks
    return [
        KeyScope(keys_df, t.layout.resolve(ids), can_broadcast, use_bitmasks)
        for t, ids in zip(tables, ranges)
    ]


class KeyedTable:
    """A range-partitioned Parquet table, stored with its key, layout and properties.

    The table has one row per key. A full load writes to a new folder and then switches the table
    to it, so existing data is never destroyed and a failed load has no effect. Per-load state,
    such as the change feed and its checkpoints, lives in ``load_folder`` and is not carried over
    to the next load. Concurrent writers are not supported.

    Two properties affect merges and raw deliveries. ``merge_via_copy`` applies the object store
    merge safeguards on every file system, and ``labels`` lists the integer columns whose raw
    values must contain only digits.
    """

    def __init__(self, home: Folder):
        """Open the table stored in ``home``."""
        self.home = home
        self.spark = home.spark
        self._journal = Journal(home / "settings")
        settings = self._journal.last()
        if settings is None:
            raise NotLoadedError(f"{home} holds no table")
        self._adopt(settings)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> KeyedTable:
        """Open a table by its name in the session catalog."""
        return cls(
            catalog.get_table_location(spark, name + PARTITIONED_SUFFIX).parent.parent
        )

    @staticmethod
    def exists(home: Folder) -> bool:
        """Return whether a table exists in ``home``."""
        return Journal(home / "settings").count() > 0

    @classmethod
    def load(
        cls,
        home: Folder,
        extract: Extract,
        name: str | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> KeyedTable:
        """Create or replace the table, clustered by its layout, and register it if it is named."""
        if name:
            catalog.validate_table_name(name + PARTITIONED_SUFFIX, home)
            catalog.validate_view_name(home.spark, name, name + PARTITIONED_SUFFIX)
        settings = {
            "name": name,
            "key": list(extract.key),
            "schema": extract.rows.schema.toNullable().jsonValue(),
            "properties": dict(properties or {}),
            "load": unique_name("load"),
        }
        Journal(home / "settings").append(
            settings | _write_extract(home / settings["load"], extract)
        )
        table = cls(home)
        if name:
            table.register()
        return table

    @classmethod
    def open_or_start(
        cls,
        home: Folder,
        schema: StructType,
        key: Key,
        layout_factory: Callable[[], Layout],
    ) -> KeyedTable:
        """Open the table if it exists, otherwise create an empty one using ``layout_factory``."""
        if cls.exists(home):
            return cls(home)
        return cls.load(
            home,
            Extract(
                create_empty_df(home.spark, schema),
                key_columns(key),
                layout_factory(),
                0,
            ),
        )

    @property
    def place_columns(self) -> list[str]:
        """The locator columns, which determine a row's partition and its sort order within it."""
        return _locator_columns(self.layout, self.key)

    @property
    def rows_can_move(self) -> bool:
        """Whether updates can move rows across partitions (the layout column is not in the key)."""
        return self.layout.column not in self.key

    @property
    def labels(self) -> list[str]:
        """The integer columns whose values in raw deliveries must contain only digits."""
        return self.properties.get("labels", [])

    def set_properties(self, **properties: Any) -> None:
        """Persist table properties without rewriting any data."""
        self._save(properties=self.properties | properties)

    def add_columns(self, columns: StructType) -> None:
        """Add missing columns without rewriting any data. They are null for existing rows."""
        for field in (field for field in columns if field.name in self.schema.names):
            if (
                field.dataType.simpleString()
                != self.schema[field.name].dataType.simpleString()
            ):
                raise SchemaMismatchError(
                    f"{self.home} has {field.name!r} with another type"
                )
        if new_fields := [
            field for field in columns if field.name not in self.schema.names
        ]:
            self._save(
                schema=StructType([*self.schema, *new_fields]).toNullable().jsonValue()
            )
        if self.name:
            self.register()

    def register(self, rescan: bool = True) -> None:
        """Register the table, its namespace and its partitions in the session catalog.

        Every merge registers the partitions it writes, so an already registered table is left
        unchanged unless ``rescan`` is set.
        """
        if not self.name:
            raise ConfigurationError(f"the table in {self.home} has no name")
        name = self.name + PARTITIONED_SUFFIX
        folder = self.files.folder
        schema = self.files.schema
        if namespace := self.name.rpartition(".")[0]:
            catalog.create_namespace(namespace, self.home.parent)
        is_new = catalog.register_folder(
            name, folder, schema, partitioned_by=RANGE_COLUMN, home=self.home
        )
        if (
            is_new
            or rescan
            or not self.spark.catalog.tableExists(quote_table(self.name))
        ):
            catalog.register_partitions(
                self.spark, name, RANGE_COLUMN, self.files.stored()
            )
            catalog.register_view(self.spark, self.name, name, self.schema.names)
        self._registered = True

    def recover(self) -> None:
        """Complete an interrupted file replacement, or raise an error if that is not possible."""
        if restored_ranges := self.files.recover():
            self._announce(restored_ranges)

    def retired_folders(self) -> list[Folder]:
        """List folders left by past loads, clustering and failures, for a retention job to expire."""
        load_folders = (
            self.home / name for name in self.home.names() if name.startswith("load_")
        )
        data_folders = (
            self.load_folder / n
            for n in self.load_folder.names()
            if n.startswith("rows_")
        )
        return [
            *(
                folder
                for folder in load_folders
                if folder.path != self.load_folder.path
            ),
            *(
                folder
                for folder in data_folders
                if not folder.path.startswith(self.files.folder.path)
            ),
        ]

    def read(self, scope: KeyScope | None = None) -> DataFrame:
        """Read the table by path, optionally pruned to the partitions in ``scope``."""
        return self.files.read(scope and scope.ranges).drop(RANGE_COLUMN)

    def read_by_name(self, scope: KeyScope | None = None) -> DataFrame:
        """Read the table through the catalog, optionally pruned to the partitions in ``scope``."""
        return self._read_ranges_by_name(self.files.stored(scope and scope.ranges))

    def read_between(
        self, column: str, low: object = None, high: object = None
    ) -> DataFrame:
        """Read rows with ``low <= column < high`` through the catalog. Both bounds are optional.

        Bounds on the layout column enable partition pruning.
        """
        ranges = self.files.stored()
        filter_col = F.col(quote(column))
        is_ordered = isinstance(self.schema[column].dataType, ORDERED_TYPES)
        if column == self.layout.column and is_ordered and (low, high) != (None, None):
            ranges = self.layout.between(
                ranges, self._position_of(low), self._position_of(high)
            )
        df = self._read_ranges_by_name(ranges)
        df = df if low is None else df.filter(filter_col >= low)
        return df if high is None else df.filter(filter_col < high)

    def query(
        self, sql: str, low: object = None, high: object = None, **params: object
    ) -> DataFrame:
        """Run SQL where ``:table`` is ``read_between`` applied to the layout column, ``:key``."""
        view_name = unique_name("between")
        self.read_between(self.layout.column, low, high).createTempView(view_name)
        try:
            return self.spark.sql(
                sql, {"table": view_name, "key": quote(self.layout.column), **params}
            )
        finally:
            self.spark.catalog.dropTempView(view_name)

    def query_tail(self, bound: object, sql: str = catalog.KEY_TAIL_QUERY) -> DataFrame:
        """Run ``query`` on the rows where ``:key`` is greater than or equal to ``:bound``."""
        return self.query(sql, low=bound, bound=bound)

    def locate(self, locators_df: DataFrame) -> KeyScope:
        """Compute the scope of keys whose old and new locators are all in ``locators_df``."""
        return compute_key_scopes(
            locators_df.selectExpr(*map(quote, self.place_columns)), [self]
        )[0]

    def scope_of(self, rows: DataFrame) -> KeyScope:
        """Compute the scope of the target and current partitions of rows in the table's schema."""
        if not self.rows_can_move:
            return self.locate(rows)
        new_df, old_df = (
            df.selectExpr(*map(quote, self.place_columns)) for df in (rows, self.read())
        )
        return self.locate(
            new_df.unionByName(old_df.join(new_df.distinct(), self.key, "left_semi"))
        )

    def matching(
        self, rows: DataFrame, scope: KeyScope, how: str = "left_semi"
    ) -> DataFrame:
        """Filter rows of this table to those in ``scope``, or those outside it with ``left_anti``.

        Joins on the table key if the scope contains it, and on the layout column otherwise.
        """
        has_key = set(self.key) <= set(scope.keys.columns)
        join_keys = self.key if has_key else [self.layout.column]
        keys_df = scope.keys.selectExpr(*map(quote, join_keys))
        if scope.packed:
            joined_df = bitmask_join(rows, keys_df, join_keys[0], how)
        elif scope.small:
            joined_df = rows.join(F.broadcast(keys_df), join_keys, how)
        elif has_key:
            joined_df = rows.join(keys_df.distinct(), join_keys, how)
        else:
            joined_df = join_many_to_one(
                rows,
                keys_df.distinct(),
                join_keys[0],
                find_hot_keys(rows, join_keys[0]),
                how,
            )
        return joined_df.selectExpr(*map(quote, rows.columns))

    def thinned(self, rows: DataFrame, scope: KeyScope) -> DataFrame:
        """Prefilter rows to ``scope`` if that needs no shuffle, otherwise return them unchanged."""
        return self.matching(rows, scope) if scope.small else rows

    def upsert(self, rows: DataFrame) -> MergeResult:
        """Upsert rows, which must have the table's columns and unique, non-null keys."""
        return self.replace(self.scope_of(rows), rows)

    def combine(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> MergeResult:
        """Write ``merge_fn(existing, rows)`` for the keys in ``rows``, e.g. to keep the latest."""
        self.recover()
        scope = self.scope_of(rows)
        return self.replace(
            scope, merge_fn(self.matching(self.read(scope), scope), rows)
        )

    def insert_missing(self, rows: DataFrame) -> list[int]:
        """Deduplicate rows, insert those with new keys, and return the range IDs of the input.

        This is append-only, which suits tables with immutable rows.
        """
        self._check_current()
        self.recover()
        scope = self.scope_of(rows)
        existing_df = self.thinned(self.read(scope), scope)
        new_df = rows.dropDuplicates(self.key).join(existing_df, self.key, "left_anti")
        self.files.append(
            _rebalance_by_range(self._ranked(new_df, FRESH), self.place_columns).drop(
                "_rank"
            )
        )
        self._announce(scope.ranges)
        return scope.ranges

    def replace(self, scope: KeyScope, rows: DataFrame) -> MergeResult:
        """Delete the rows matching ``scope`` and insert ``rows``, which must fall within it.

        Only the scope's partitions are read and rewritten. The operation is idempotent, so
        replaying a micro-batch is safe.
        """
        if not scope.ranges:
            return EMPTY_MERGE_RESULT
        self.recover()
        # An out-of-scope row would overwrite a partition whose existing rows were never read.
        error_sql = "raise_error('a row to merge lies outside the ranges of its keys')"
        checked_range = F.expr(
            f"IF({is_in(RANGE_COLUMN, scope.ranges)}, {RANGE_COLUMN}, {error_sql})"
        )
        new_df = self._ranked(rows, FRESH).withColumn(RANGE_COLUMN, checked_range)
        existing_df = self.files.read(scope.ranges).selectExpr(
            "*", f"{STORED} AS _rank"
        )
        before, after = Observation(), Observation()
        if scope.small:
            # Unchanged rows are copied to the new files without a shuffle.
            unchanged_df = self.matching(
                _counted(existing_df, before), scope, "left_anti"
            )
            merged_df = unchanged_df.union(
                _rebalance_by_range(new_df, self.place_columns)
            )
        else:
            ranked_df = _counted(self._side_by_side(existing_df, scope, new_df), before)
            merged_df = ranked_df.filter(f"_rank = _best AND _rank != {REMOVED}")
        self.rewrite_ranges(
            scope.ranges, _counted(merged_df, after).drop("_rank", "_best")
        )
        return MergeResult(
            scope.ranges, after.get["fresh"], before.get["stored"] - after.get["stored"]
        )

    def rewrite_ranges(self, ranges: Sequence[int], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, which must include the range column."""
        self._check_current()
        self.files.write(rows, ranges)
        self._announce(ranges)

    def overwrite(self, extract: Extract, **properties: Any) -> None:
        """Atomically replace the table's data and layout, keeping the same ``load_folder``."""
        self._check_current()
        self._save(
            properties=self.properties | properties,
            **_write_extract(self.load_folder, extract),
        )
        if self.name:
            self.register()

    def cluster(self, ranges: int | None = None) -> None:
        """Rewrite the whole table with a layout fitted to its current key distribution."""
        self.recover()
        df = self.read()
        self.overwrite(
            fit_extract(df, self.key, cluster_on=self.layout.column, ranges=ranges)
        )

    def _read_ranges_by_name(self, ranges: Sequence[int]) -> DataFrame:
        self._check_current()
        self.files.check_whole()
        if not self._registered:
            self.register(rescan=False)
        # An application using a different catalog may have written these partitions.
        name = self.name + PARTITIONED_SUFFIX
        catalog.register_partitions(self.spark, name, RANGE_COLUMN, ranges)
        return (
            catalog.read_table(self.spark, name)
            .filter(is_in(RANGE_COLUMN, ranges))
            .drop(RANGE_COLUMN)
        )

    def _position_of(self, bound: object) -> int | None:
        field = self.schema[self.layout.column]
        if bound is None or (
            isinstance(bound, int) and isinstance(field.dataType, IntegralType)
        ):
            return bound
        bound_df = self.spark.range(1).select(
            F.lit(bound).try_cast(field.dataType).alias(field.name)
        )
        return bound_df.selectExpr(self.layout.position).first()[0]

    def _announce(self, ranges: Sequence[int]) -> None:
        if not self.name:
            return
        if not self._registered:
            self.register(rescan=False)
        name = self.name + PARTITIONED_SUFFIX
        catalog.register_partitions(
            self.spark, name, RANGE_COLUMN, self.files.stored(ranges)
        )

    def _side_by_side(
        self, existing_df: DataFrame, scope: KeyScope, new_df: DataFrame
    ) -> DataFrame:
        """Union rows and tombstones, then cluster and add each key's ``_best`` rank in one shuffle."""
        partition_cols = [RANGE_COLUMN, *map(quote, self.place_columns)]
        removed_df = scope.keys
        if not set(self.key) <= set(removed_df.columns):
            removed_df = self.matching(existing_df.selectExpr(*partition_cols), scope)
        tombstones_df = self._ranked(removed_df, REMOVED, self.place_columns).distinct()
        return (
            existing_df.union(new_df)
            .unionByName(tombstones_df, allowMissingColumns=True)
            .repartitionByRange(*partition_cols)
            .selectExpr(
                "*",
                f"max(_rank) OVER (PARTITION BY {', '.join(partition_cols)}) AS _best",
            )
        )

    def _ranked(
        self, rows: DataFrame, rank: int, columns: Sequence[str] = ()
    ) -> DataFrame:
        return rows.selectExpr(
            *map(quote, columns or self.schema.names),
            f"{self.layout.range_of(rows.columns)} AS {RANGE_COLUMN}",
            f"{rank} AS _rank",
        )

    def _check_current(self) -> None:
        """Raise ``OutOfDateError`` if another job has changed the settings since they were read."""
        if self._journal.count() != self._settings["step"]:
            raise OutOfDateError(f"the table in {self.home} has changed; open it again")

    def _save(self, **changes: Any) -> None:
        self._check_current()
        self._adopt(
            self._journal.append(self._settings | changes), registered=self._registered
        )

    def _adopt(self, settings: Entry, registered: bool = False) -> None:
        self._settings = settings
        self._registered = registered
        self.name: str | None = settings["name"]
        self.key: list[str] = settings["key"]
        self.schema = StructType.fromJson(settings["schema"])
        self.layout = Layout.from_dict(settings["layout"])
        self.properties: dict[str, Any] = settings["properties"]
        self.load_id: str = settings["load"]
        self.load_folder = self.home / self.load_id
        self.files = RangeFolder(
            self.load_folder / settings["rows"],
            self.schema,
            self.layout.fitted_ranges,
            via_copy=self.properties.get("merge_via_copy", False),
        )


def _locator_columns(layout: Layout, key: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([layout.column, *key]))


def _counted(rows: DataFrame, observation: Observation) -> DataFrame:
    """Observe row counts by rank. In a job's final stage, retried tasks are counted only once."""
    existing_sql = f"count_if(_rank = {STORED}) AS stored"
    new_sql = f"count_if(_rank = {FRESH}) AS fresh"
    return rows.observe(observation, F.expr(existing_sql), F.expr(new_sql))


def _rebalance_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rebalance and sort rows to write few files per range. Spark splits oversized partitions."""
    return rows.hint("rebalance", RANGE_COLUMN).sortWithinPartitions(
        RANGE_COLUMN, *map(quote, order)
    )


def _distribute_for_write(rows: DataFrame, extract: Extract) -> DataFrame:
    """Add the range column to an extract's rows, then distribute and sort them for writing."""
    layout = extract.layout
    sort_cols = _locator_columns(layout, extract.key)
    df = rows.selectExpr("*", f"{layout.range_of(rows.columns)} AS {RANGE_COLUMN}")
    if extract.arrangement is WriteDistribution.CLUSTER:
        return cluster_rows(df, [RANGE_COLUMN, *sort_cols])
    if extract.arrangement is WriteDistribution.GATHER:
        return _rebalance_by_range(df, sort_cols)
    return df.sortWithinPartitions(RANGE_COLUMN, *map(quote, sort_cols))


def _write_extract(parent: Folder, extract: Extract) -> Entry:
    """Write an extract to a new folder and return the settings for its location and layout."""
    folder = (parent / unique_name("rows")).create()
    if extract.size != 0:
        for df in chain([extract.rows], extract.further):
            RangeFolder(folder, df.schema).append(_distribute_for_write(df, extract))
    return {"rows": folder.name, "layout": asdict(extract.layout)}
