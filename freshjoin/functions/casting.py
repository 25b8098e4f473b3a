"""Cast values to a target type by field name and detect lossy casts.

Spark's built-in casts match struct fields by position and convert invalid elements to null, so
this module traverses nested values and casts each leaf separately.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)

from freshjoin.errors import SchemaMismatchError
from freshjoin.functions.sql_text import quote, string_literal

COMPLEX_TYPES = (StructType, ArrayType, MapType)
MAX_DECIMAL_DIGITS = 38


class Cast(NamedTuple):
    """A SQL cast expression and a predicate that is true when the cast is lossless."""

    value: str
    is_exact: str


def cast_by_name(expr: str, source: DataType, target: DataType, depth: int = 0) -> Cast:
    """Build a cast that never fails on invalid values. Reject structurally incompatible types."""
    if source.simpleString() == target.simpleString():
        return Cast(expr, "true")
    if isinstance(source, NullType):
        return Cast(_try_cast(expr, target), "true")
    if not isinstance(source, COMPLEX_TYPES) and not isinstance(target, COMPLEX_TYPES):
        cast = _cast_leaf(expr, source, target)
    elif type(source) is not type(target):
        raise SchemaMismatchError(
            f"{expr} is {source.simpleString()}, not {target.simpleString()}"
        )
    elif isinstance(target, StructType):
        cast = _cast_struct(expr, source, target, depth)
    elif isinstance(target, ArrayType):
        cast = _cast_array(expr, source.elementType, target.elementType, depth)
    else:
        cast = _cast_map(expr, source, target, depth)
    return Cast(cast.value, f"({expr} IS NULL OR {cast.is_exact})")


def _cast_struct(expr: str, source: StructType, target: StructType, depth: int) -> Cast:
    if missing := [name for name in target.names if name not in source.names]:
        raise SchemaMismatchError(f"{expr} lacks the fields {missing}")
    casts = {
        field.name: cast_by_name(
            f"{expr}.{quote(field.name)}",
            source[field.name].dataType,
            field.dataType,
            depth,
        )
        for field in target
    }
    fields = ", ".join(
        f"{string_literal(name)}, {cast.value}" for name, cast in casts.items()
    )
    null_checks = (
        f"{expr}.{quote(name)} IS NULL" for name in source.names if name not in casts
    )
    return Cast(
        f"IF({expr} IS NULL, NULL, named_struct({fields}))",
        " AND ".join([*(cast.is_exact for cast in casts.values()), *null_checks]),
    )


def _cast_array(expr: str, source: DataType, target: DataType, depth: int) -> Cast:
    item = f"_item{depth}"
    cast = cast_by_name(item, source, target, depth + 1)
    return Cast(
        f"transform({expr}, {item} -> {cast.value})",
        f"forall({expr}, {item} -> {cast.is_exact})",
    )


def _cast_map(expr: str, source: MapType, target: MapType, depth: int) -> Cast:
    keys = _cast_array(f"map_keys({expr})", source.keyType, target.keyType, depth)
    values = _cast_array(
        f"map_values({expr})", source.valueType, target.valueType, depth
    )
    has_valid_keys = (
        f"{keys.is_exact} AND size(array_distinct({keys.value})) = size({expr})"
    )
    return Cast(
        f"IF({has_valid_keys}, map_from_arrays({keys.value}, {values.value}), NULL)",
        f"{has_valid_keys} AND {values.is_exact}",
    )


def _cast_leaf(expr: str, source: DataType, target: DataType) -> Cast:
    cast = _try_cast(expr, target)
    if StringType not in (type(source), type(target)):
        return Cast(cast, f"{_try_cast(cast, source)} <=> {expr}")
    # A value can have many string forms, so compare at maximum precision instead of round-tripping.
    if isinstance(target, DecimalType):
        scale = MAX_DECIMAL_DIGITS - target.precision + target.scale
        widest_type = DecimalType(MAX_DECIMAL_DIGITS, scale)
    elif isinstance(target, DateType):
        widest_type = TimestampNTZType()
    else:
        return Cast(cast, f"{cast} IS NOT NULL")
    return Cast(
        cast,
        f"({_try_cast(cast, widest_type)} = {_try_cast(expr, widest_type)}) IS TRUE",
    )


def _try_cast(expr: str, data_type: DataType) -> str:
    return f"try_cast({expr} AS {data_type.simpleString()})"
