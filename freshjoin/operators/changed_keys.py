"""Broadcast changed keys to avoid shuffling rows that no change feed affects."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType, StructType

from freshjoin.functions.sql_text import quote

BROADCAST_LIMIT_SETTING = "spark.freshjoin.maxBroadcastKeyBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
BYTES_PER_KEY = 24
BYTES_PER_COLUMN = 16
BYTES_PER_MASK = BYTES_PER_KEY + 2 * BYTES_PER_COLUMN


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a key broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def key_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates the broadcast size of one key, in bytes."""
    varlen_fields = (
        field
        for field in schema
        if isinstance(field.dataType, (StringType, BinaryType))
    )
    length_exprs = [
        f"zeroifnull(octet_length({quote(field.name)}))" for field in varlen_fields
    ]
    return " + ".join(
        [str(BYTES_PER_KEY + BYTES_PER_COLUMN * len(schema)), *length_exprs]
    )


def can_broadcast_bitmasks(keys: DataFrame, max_bytes: int) -> bool:
    """Check if ``keys`` is one integer column that ``bitmask_join`` can pack into ``max_bytes``."""
    field, *other_fields = keys.schema
    if (
        other_fields
        or not isinstance(field.dataType, IntegralType)
        or max_bytes < BYTES_PER_MASK
    ):
        return False
    block, _ = _block_and_bit(field.name)
    return (
        keys.selectExpr(f"approx_count_distinct({block})").first()[0] * BYTES_PER_MASK
        <= max_bytes
    )


def bitmask_join(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """Run an exact semi or anti join, broadcasting one bitmask per 64 consecutive integer keys."""
    block, bit = _block_and_bit(key)
    masks = keys.groupBy(F.expr(f"{block} AS _key_block")).agg(
        F.expr(f"bit_or({bit}) AS _key_mask")
    )
    join_condition = F.expr(f"{block} = _key_block AND ({bit} & _key_mask) != 0")
    return df.join(F.broadcast(masks), join_condition, how)


def _block_and_bit(key: str) -> tuple[str, str]:
    bigint_key = f"CAST({quote(key)} AS BIGINT)"
    return (
        f"shiftright({bigint_key}, 6)",
        f"shiftleft(1L, CAST({bigint_key} & 63 AS INT))",
    )


class ChangedKeys:
    """Change feed keys, broadcast to split a table into changed and unchanged rows.

    If the keys exceed the broadcast limit, the split itself would shuffle the table. In that case
    every row is treated as potentially changed and goes through the shuffle the job already needs.
    """

    def __init__(self, feeds: Sequence[DataFrame], key: str):
        keys = reduce(DataFrame.union, (feed.select(quote(key)) for feed in feeds))
        size_expr = f"approx_count_distinct({quote(key)}) * zeroifnull(max({key_size_sql(keys.schema)}))"
        can_broadcast = keys.selectExpr(size_expr).first()[0] <= get_broadcast_limit(
            keys.sparkSession
        )
        self._key = key
        self._keys = F.broadcast(keys.distinct()) if can_broadcast else None

    def touched(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in a feed, or all rows if the keys cannot be broadcast."""
        return df if self._keys is None else self._join(df, "left_semi")

    def untouched(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``touched`` excludes."""
        return df.filter("false") if self._keys is None else self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._key, how).selectExpr(*map(quote, df.columns))
