"""Data directory access and naming conventions shared by all built-in jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freshjoin.operators.changes import get_current_rows
from freshjoin.operators.history import TrackedTable
from freshjoin.operators.joins import join_sides
from freshjoin.plans.chain import Chain
from freshjoin.plans.source import Source
from freshjoin.plans.spec import JoinSpec
from freshjoin.plans.view import JoinView
from freshjoin.queries.schemas import SCHEMAS
from freshjoin.sources import catalog
from freshjoin.sources.feed import ChangeFeed
from freshjoin.sources.folder import Folder, unique_name
from freshjoin.sources.layout import check_extract
from freshjoin.sources.scratch import create_scratch_folder
from freshjoin.sources.synthetic import KeySpace
from freshjoin.sources.table import KeyedTable

KEY = "id"
ROW_KEY = "row_id"
SOURCE_PAIR = ("table1", "table2")
# Side identifiers and batch numbers, which arrive as strings in raw deliveries.
LABEL_COLUMNS = ("table1", "batch1", "table2", "batch2")
CUTOFF = datetime(2025, 3, 15, tzinfo=UTC)


class Dataset:
    """The input tables in a data directory, plus isolated scratch storage for one job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = Folder(spark, data_dir)

    @cached_property
    def root(self) -> Folder:
        """The job's storage root, created in the cluster's shared directory on first access."""
        return create_scratch_folder(self.spark, "job")

    @cached_property
    def namespace(self) -> str:
        """A unique namespace name for the job."""
        return unique_name("freshjoin")

    def location(self, table: str) -> Folder:
        """Return the location of an input table."""
        return self.folder / f"{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an input table."""
        return self.location(table).read(SCHEMAS.get(table))

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read the given input tables."""
        return [self.read(table) for table in tables]

    def loads(self, sides: Sequence[str]) -> dict[str, DataFrame]:
        """Read the full load of each side."""
        return {side: self.read(f"{side}_load") for side in sides}

    def deliveries(self, sides: Sequence[str]) -> dict[str, Folder]:
        """Return the location of each side's raw deliveries."""
        return {side: self.location(f"{side}_batches") for side in sides}

    def feed(self, side: str) -> ChangeFeed:
        """Return a side's exported change feed."""
        return ChangeFeed(self.location(f"{side}_feed"), SCHEMAS[f"{side}_feed"])

    def tracked(self, *sides: str) -> list[TrackedTable]:
        """Read the full load and change feed of each side."""
        return [
            TrackedTable(self.read(f"{side}_load"), self.read(f"{side}_feed"))
            for side in sides
        ]

    def table_name(self, table: str) -> str:
        """Return the qualified table name, creating the job's namespace if needed."""
        catalog.create_namespace(self.namespace, self.root)
        return f"{self.namespace}.{table}"

    def store_table(
        self,
        side: str,
        df: DataFrame,
        key: str = KEY,
        named: bool = False,
        **properties: object,
    ) -> KeyedTable:
        """Write a DataFrame as a keyed table without a change feed."""
        name = self.table_name(side) if named else None
        properties = {"labels": LABEL_COLUMNS, **properties}
        return KeyedTable.load(
            self.root / side, check_extract(df, key), name, properties
        )

    def store_source(self, side: str, df: DataFrame, capture: bool = True) -> Source:
        """Write a DataFrame as a source, with change capture enabled by default."""
        source = Source.load(
            self.root / side, check_extract(df, KEY), labels=LABEL_COLUMNS
        )
        if capture:
            source.enable_capture()
        return source

    def store_view(
        self, spec: JoinSpec, followed: Sequence[str] | None = None
    ) -> JoinView:
        """Create a view from the full loads, replicating the ``followed`` sides (default: all)."""
        sides = spec.names if followed is None else followed
        feeds = {side: self.location(f"{side}_feed") for side in sides}
        loads = self.loads(spec.names)
        return JoinView.create(
            self.root, self.namespace, spec, loads, feeds, labels=LABEL_COLUMNS
        )

    def start_chain(self) -> Chain:
        """Materialize the join of sides 1 and 2 for incremental updates from raw deliveries."""
        loads = self.loads(SOURCE_PAIR)
        deliveries = self.deliveries(SOURCE_PAIR)
        return Chain.start(
            self.root, self.namespace, loads, deliveries, KEY, LABEL_COLUMNS
        )


def join_current_rows(tables: Sequence[TrackedTable]) -> DataFrame:
    """Return the inner join of the tables' current rows."""
    return join_sides(
        [get_current_rows(table.load, table.feed, KEY) for table in tables], KEY
    )


def get_newest_keys_bound(load_df: DataFrame) -> int:
    """Return the lower bound of the newest keys: the top 0.02% of the loaded key range."""
    max_key = load_df.selectExpr(f"max({KEY})").first()[0]
    return KeySpace(size=0 if max_key is None else max_key + 1).tail_start
