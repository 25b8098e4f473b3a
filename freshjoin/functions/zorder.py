"""Z-order curve expressions for clustering rows by multiple columns."""

from collections.abc import Sequence

MAX_BITS = 16


def bits_per_column(n_columns: int) -> int:
    """Return the bit width per column such that the Z-value fits in a positive bigint."""
    return min(MAX_BITS, 63 // n_columns)


def scale(expr: str, low: int | None, high: int | None, bits: int) -> str:
    """Scale a bigint in ``[low, high]`` exactly to ``bits`` bits. Nulls and constants map to 0."""
    if low == high:
        return "0L"
    upper = (1 << bits) - 1
    if (high - low) * upper >= 2**63:
        return f"coalesce((CAST({expr} AS DECIMAL(20)) - {low}BD) * {upper} DIV {high - low}BD, 0L)"
    return f"coalesce(({expr} - {low}L) * {upper} DIV {high - low}L, 0L)"


def interleave_bits(exprs: Sequence[str], bits: int) -> str:
    """Interleave the low ``bits`` bits of each expression, with the first most significant."""
    n_columns = len(exprs)
    return " + ".join(
        f"shiftleft({expr} & {1 << bit}, {bit * (n_columns - 1) + offset})"
        for offset, expr in enumerate(reversed(exprs))
        for bit in range(bits)
    )
