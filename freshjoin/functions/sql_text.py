"""Build safely escaped SQL fragments from caller-supplied column names and values."""

from collections.abc import Iterable, Sequence

Key = str | Sequence[str]


def key_columns(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def quote(name: str) -> str:
    """Quote a column, table or namespace name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified table name."""
    return ".".join(quote(part) for part in name.split("."))


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_columns(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote, columns))


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct expression from the given columns."""
    return f"struct({quote_columns(columns)})"


def any_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when any of the given columns is null."""
    return "(" + " OR ".join(f"{quote(name)} IS NULL" for name in columns) + ")"


def is_in(expr: str, values: Iterable[int]) -> str:
    """Build an ``IN`` predicate for an integer expression, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(str(int(value)) for value in values)
    return f"{expr} IN ({in_list})" if in_list else "false"


def long_array(values: Iterable[int]) -> str:
    """Build an ``array<bigint>`` literal. ``values`` may be empty."""
    return f"CAST(array({', '.join(str(int(value)) for value in values)}) AS ARRAY<BIGINT>)"
