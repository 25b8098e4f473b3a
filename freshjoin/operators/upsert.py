"""Full-row upserts by key: replace matched rows, insert new ones and keep the rest."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from freshjoin.errors import SchemaMismatchError
from freshjoin.functions.casting import Cast, cast_by_name
from freshjoin.functions.sql_text import Key, key_columns, quote, string_literal
from freshjoin.operators.changes import latest_per_key, pair_rows
from freshjoin.operators.keys import check_key

# Maximum number of decimal digits guaranteed to fit in each integer type.
SAFE_DIGITS = {ByteType: 2, ShortType: 4, IntegerType: 9, LongType: 18}


def conform_to_schema(
    rows: DataFrame, target: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Reorder and cast columns and nested fields to the target schema, matching them by name.

    Extra columns are dropped unless listed in ``keep``. Lossy casts null or round the value
    regardless of ANSI mode, so callers should validate with ``build_lossless_cast_checks`` first.
    """
    columns = (
        f"{cast.value} AS {quote(name)}"
        for name, cast in _build_casts(rows, target).items()
    )
    return rows.selectExpr(*columns, *map(quote, keep))


def build_lossless_cast_checks(
    rows: DataFrame, target: StructType, labels: Collection[str] = ()
) -> dict[str, str]:
    """Build a SQL condition per column cast by ``conform_to_schema``, true if the cast is lossless.

    For the integer columns listed in ``labels``, strings must be plain ASCII digits with optional
    surrounding spaces. Signs, tabs and non-ASCII digits are rejected.
    """
    conditions = {}
    for name, cast in _build_casts(rows, target).items():
        max_digits = SAFE_DIGITS.get(type(target[name].dataType))
        if (
            name in labels
            and max_digits
            and isinstance(rows.schema[name].dataType, StringType)
        ):
            pattern = string_literal(rf"\A *[0-9]{{1,{max_digits}}} *\z")
            conditions[name] = (
                f"({quote(name)} IS NULL OR {quote(name)} RLIKE {pattern})"
            )
        elif cast.is_exact != "true":
            conditions[name] = cast.is_exact
    return conditions


def conform_to_schema_strict(rows: DataFrame, target: StructType) -> DataFrame:
    """Like ``conform_to_schema``, but fail at execution time if a cast is lossy."""
    for name, condition in build_lossless_cast_checks(rows, target).items():
        error_message = string_literal(
            f"a value of {name} does not fit the target's type"
        )
        rows = rows.filter(f"assert_true({condition}, {error_message}) IS NULL")
    return conform_to_schema(rows, target)


def check_batch(rows: DataFrame, target: StructType, key: Key) -> None:
    """Raise if the batch has a missing column or a null or duplicate key, or needs a lossy cast."""
    is_lossless = (
        " AND ".join(build_lossless_cast_checks(rows, target).values()) or "true"
    )
    conformed_df = conform_to_schema(
        rows.selectExpr("*", f"{is_lossless} AS _fits"), target, keep=["_fits"]
    )
    check_key(conformed_df, key, is_valid="_fits")


def upsert(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Return the target after upserting a batch that has one row per key."""
    incoming_df = conform_to_schema_strict(batch, target.schema)
    return incoming_df.unionByName(
        target.join(incoming_df, key_columns(key), "left_anti")
    )


def upsert_with_actions(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Like ``upsert``, with an ``action`` column: ``kept``, ``updated`` or ``inserted``."""
    merged_df = pair_rows(
        target, conform_to_schema_strict(batch, target.schema), key
    ).selectExpr(
        "coalesce(after, before) AS _row",
        """CASE WHEN after IS NULL THEN 'kept' WHEN before IS NULL THEN 'inserted'
                ELSE 'updated' END AS action""",
    )
    return merged_df.selectExpr("_row.*", "action")


def upsert_if_newer(
    target: DataFrame, batch: DataFrame, key: Key, order: Sequence[str]
) -> DataFrame:
    """Upsert the batch, keeping the latest row per key by ``order``. Ties keep the batch row."""
    combined_df = target.selectExpr("*", "false AS _incoming").union(
        conform_to_schema_strict(batch, target.schema).selectExpr(
            "*", "true AS _incoming"
        )
    )
    return latest_per_key(combined_df, key, [*order, "_incoming"]).drop("_incoming")


def _build_casts(rows: DataFrame, target: StructType) -> dict[str, Cast]:
    source_types = {field.name: field.dataType for field in rows.schema}
    if missing := [name for name in target.names if name not in source_types]:
        raise SchemaMismatchError(f"the batch lacks the target's columns {missing}")
    return {
        f.name: cast_by_name(quote(f.name), source_types[f.name], f.dataType)
        for f in target
    }
