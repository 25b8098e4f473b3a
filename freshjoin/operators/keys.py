"""Primary key validation: keys must be non-null and unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from freshjoin.errors import InvalidRowsError, SchemaMismatchError
from freshjoin.functions.sql_text import Key, any_null, key_columns, quote


def check_key(rows: DataFrame, key: Key, is_valid: str = "true") -> None:
    """Raise if any row has a null or duplicate key, or fails the SQL condition ``is_valid``."""
    key = key_columns(key)
    if missing := [name for name in key if name not in rows.columns]:
        raise SchemaMismatchError(f"the rows lack the key columns {missing}")
    *leading_keys, last_key = map(quote, key)
    distinct_count = "1"
    if isinstance(rows.schema[key[-1]].dataType, IntegralType):
        # Pack 64 consecutive keys into one bitmask to reduce the shuffle by up to 64x.
        distinct_count = (
            f"bit_count(bit_or(shiftleft(1L, CAST({last_key} & 63 AS INT))))"
        )
        last_key = f"shiftright({last_key}, 6)"
    violation_exprs = {
        "null_keys": f"count_if({any_null(key)})",
        "repeats": f"count(*) - {distinct_count}",
        "bad_values": f"count_if(NOT ({is_valid}))",
    }
    violation_counts = (
        rows.groupBy(*map(F.expr, [*leading_keys, last_key]))
        .agg(*(F.expr(f"{expr} AS _{name}") for name, expr in violation_exprs.items()))
        .selectExpr(
            *(f"zeroifnull(sum(_{name})) AS {name}" for name in violation_exprs)
        )
        .first()
    )
    if any(violation_counts):
        raise InvalidRowsError(
            f"the rows cannot be stored by {key}: {violation_counts.asDict()}"
        )
