"""SQL expressions for comparing and ordering values of any Spark type."""

import json
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from freshjoin.functions.sql_text import quote

# Types whose sort order ``to_ordinal`` preserves.
ORDERED_TYPES = (IntegralType, DateType, TimestampType)


def null_safe_equals(left: str, right: str, data_type: DataType) -> str:
    """Build an equality predicate for two expressions of the same type, null-safe at any depth."""
    return f"({_to_comparable(left, data_type)} <=> {_to_comparable(right, data_type)})"


def _to_comparable(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Recursively convert maps to sorted entry arrays, because Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return expr
    item = f"_item{depth}"
    if isinstance(data_type, MapType):
        entry = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({_to_comparable(f'map_entries({expr})', ArrayType(entry), depth)})"
    if isinstance(data_type, ArrayType):
        element = _to_comparable(item, data_type.elementType, depth + 1)
        return f"transform({expr}, {item} -> {element})"
    fields = (
        _to_comparable(f"{expr}.{quote(f.name)}", f.dataType, depth) for f in data_type
    )
    return f"IF({expr} IS NULL, NULL, struct({', '.join(fields)}))"


def to_ordinal(field: StructField) -> str:
    """Convert a column to a bigint, preserving order for ``ORDERED_TYPES`` and hashing others."""
    name = quote(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"CAST({name} AS BIGINT)"
    if isinstance(field.dataType, DateType):
        return f"CAST(unix_date({name}) AS BIGINT)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({name})"
    return f"xxhash64({name})"


def range_partition_id(position: str, boundaries: Sequence[Sequence[int]]) -> str:
    """Count the range boundaries at or below an ``array<bigint>`` position using binary search."""
    bounds = f"from_json('{json.dumps(sorted(boundaries))}', 'array<array<bigint>>')"
    steps = ", ".join(
        str(1 << bit) for bit in range(len(boundaries).bit_length(), -1, -1)
    )
    # The outer lambda makes Spark evaluate the position once per row rather than once per step.
    return f"""transform(array({position}), _position -> aggregate(array({steps}), 0,
        (_found, _step) -> _found + IF(get({bounds}, _found + _step - 1) <= _position, _step, 0)))[0]
    """
