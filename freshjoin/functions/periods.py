"""Fixed-width bucketing of keys and timestamps, independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to(expr: str, step: int) -> str:
    """Round an integer expression down to a multiple of ``step`` using integer arithmetic."""
    return f"({expr} - pmod({expr}, {int(step)}))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({floor_to(f'unix_micros({timestamp})', MICROS_PER_HOUR)})"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    midnight = floor_to(f"unix_micros({timestamp})", MICROS_PER_DAY)
    return f"date_from_unix_date(CAST({midnight} DIV {MICROS_PER_DAY} AS INT))"


def end_of_utc_day(day: str) -> str:
    """Return the timestamp of the last microsecond of a UTC date."""
    return f"timestamp_micros((unix_date({day}) + 1) * {MICROS_PER_DAY} - 1)"


def whole_seconds_between(left: str, right: str) -> str:
    """Return the absolute difference between two timestamps, truncated to whole seconds."""
    return f"(abs(unix_micros({left}) - unix_micros({right})) DIV {MICROS_PER_SECOND})"
