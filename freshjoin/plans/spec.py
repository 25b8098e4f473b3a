"""Join specifications for materialized views in which each join key is computed independently."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshjoin.errors import InvalidJoinError
from freshjoin.functions.sql_text import quote
from freshjoin.operators.joins import resolve_output_columns
from freshjoin.operators.skew import find_hot_keys, join_many_to_one
from freshjoin.sources.ranges import RANGE_COLUMN
from freshjoin.sources.subtotals import Summary

VIEW_NAME = "joined"


@dataclass(frozen=True)
class Side:
    """Configuration for one source in a join.

    Attributes:
        name: The source's table name.
        row_key: The primary key column, if multiple rows can share a join key.
        where: A SQL predicate that filters the source's rows.
        totals: Aliased SQL aggregate expressions that reduce the source to one row per join key.
        optional: Whether to left join this side, keeping view rows that have no match.
        matched: The name of a boolean column that indicates whether this side had a match.
    """

    name: str
    row_key: str | None = None
    where: str | None = None
    totals: Sequence[str] = ()
    optional: bool = False
    matched: str | None = None

    @property
    def multiplies(self) -> bool:
        """Whether this side can fan out the join to multiple rows per join key."""
        return self.row_key is not None and not self.totals

    def prepare(self, df: DataFrame, join_col: str) -> DataFrame:
        """Apply this side's filter, aggregations and match flag before the join."""
        if self.where:
            df = df.filter(self.where)
        if self.totals:
            non_null_df = df.filter(f"{quote(join_col)} IS NOT NULL")
            df = non_null_df.groupBy(quote(join_col)).agg(*map(F.expr, self.totals))
        return (
            df.selectExpr("*", f"true AS {quote(self.matched)}") if self.matched else df
        )


@dataclass(frozen=True)
class JoinSpec:
    """Specification for joining two or more sources on a single column.

    Attributes:
        sides: The sources in column order. The first has one row per join key and is required.
        join_col: The join key column shared by all sides.
        columns: SQL select expressions, which must include the view's key. Defaults to all columns.
        summary: Aggregates to maintain alongside the view.
    """

    sides: Sequence[Side]
    join_col: str = "id"
    columns: Sequence[str] = ()
    summary: Summary | None = None

    def __post_init__(self) -> None:
        if len(set(self.names)) != len(self.sides) or len(self.sides) < 2:
            raise InvalidJoinError(
                f"a join needs at least two distinct sides, not {self.names}"
            )
        if VIEW_NAME in self.names or not all(
            name.isidentifier() for name in self.names
        ):
            raise InvalidJoinError(
                f"sides need plain names other than {VIEW_NAME!r}: {self.names}"
            )
        if self.sides[0].optional or self.sides[0].multiplies:
            raise InvalidJoinError(
                "the first side must be required and have one row per join key"
            )
        fanout_sides = [side for side in self.sides if side.multiplies]
        if len(fanout_sides) > 1 or any(side.optional for side in fanout_sides):
            raise InvalidJoinError(
                "only one side may have many rows per key, and it is required"
            )

    @classmethod
    def inner(cls, names: Sequence[str], join_col: str = "id") -> JoinSpec:
        """Create a spec for a one-to-one inner join of the named sources."""
        return cls([Side(name) for name in names], join_col)

    @classmethod
    def from_dict(cls, spec_dict: Mapping[str, Any]) -> JoinSpec:
        """Deserialize ``dataclasses.asdict`` output. Fields with defaults may be omitted."""
        summary = spec_dict.get("summary") and Summary(**spec_dict["summary"])
        sides = [Side(**side) for side in spec_dict["sides"]]
        return cls(**{**spec_dict, "sides": sides, "summary": summary})

    @property
    def names(self) -> list[str]:
        """The source names in side order."""
        return [side.name for side in self.sides]

    @property
    def grain(self) -> Side:
        """The side that sets the view's grain: the fan-out side if any, otherwise the first."""
        return next((side for side in self.sides if side.multiplies), self.sides[0])

    @property
    def view_key(self) -> str:
        """The view's primary key column."""
        return self.grain.row_key if self.grain.multiplies else self.join_col

    def side(self, name: str) -> Side:
        """Return the named side, or raise ``InvalidJoinError`` if it is unknown."""
        if name not in self.names:
            raise InvalidJoinError(
                f"unknown side {name!r}; the view joins {self.names}"
            )
        return self.sides[self.names.index(name)]

    def direct_side(self, changed_sides: Collection[str]) -> Side | None:
        """Return the side whose changes can be joined without reading its table, if any.

        It must be the only changed side and have no aggregations.
        """
        side, *other_sides = map(self.side, changed_sides)
        return None if other_sides or side.totals else side

    def check(self, inputs: Mapping[str, DataFrame]) -> None:
        """Validate the input schemas against the spec without triggering a Spark job."""
        if set(inputs) != set(self.names):
            raise InvalidJoinError(f"the view joins {self.names}, not {list(inputs)}")
        columns = self._join(inputs, hot=()).columns
        if missing := {self.join_col, self.view_key}.difference(columns):
            raise InvalidJoinError(f"the view's columns must include {sorted(missing)}")

    def build(
        self, inputs: Mapping[str, DataFrame], hot: Sequence | None = None
    ) -> DataFrame:
        """Join the inputs into view rows, detecting hot keys by sampling if ``hot`` is None."""
        if hot is None and self.grain.multiplies:
            hot = find_hot_keys(inputs[self.grain.name], self.join_col)
        return self._join(inputs, hot or ())

    def build_by_range(
        self, inputs: Mapping[str, DataFrame], range_expr: str
    ) -> DataFrame:
        """Build a view with one row per join key, keeping each key range in a single partition.

        The sides are repartitioned by ``range_expr``, a SQL expression on the join column, so the
        result can be written without another shuffle. Spark preserves this partitioning as long as
        it is not configured to require all join keys for co-partitioning.
        """
        return self._join(inputs, (), range_expr)

    def _join(
        self,
        inputs: Mapping[str, DataFrame],
        hot: Sequence,
        range_expr: str | None = None,
    ) -> DataFrame:
        key, join_cols = self.join_col, [self.join_col]
        prepared = {
            side.name: side.prepare(inputs[side.name], key) for side in self.sides
        }
        output_cols = dict.fromkeys(
            [self.view_key, *resolve_output_columns(list(prepared.values()), key)]
        )
        if range_expr:
            join_cols = [RANGE_COLUMN, key]
            for name, df in prepared.items():
                prepared[name] = df.selectExpr(
                    "*", f"{range_expr} AS {RANGE_COLUMN}"
                ).repartition(RANGE_COLUMN)

        first_side, *other_sides = (side for side in self.sides if not side.multiplies)
        joined_df = prepared[first_side.name]
        for side in other_sides:
            joined_df = joined_df.join(
                prepared[side.name], join_cols, "left" if side.optional else "inner"
            )
        if self.grain.multiplies:
            joined_df = join_many_to_one(prepared[self.grain.name], joined_df, key, hot)

        flag_cols = {side.matched for side in self.sides}
        joined_df = joined_df.selectExpr(
            *(
                f"{quote(c)} IS TRUE AS {quote(c)}" if c in flag_cols else quote(c)
                for c in output_cols
            )
        )
        return joined_df.selectExpr(*self.columns) if self.columns else joined_df
