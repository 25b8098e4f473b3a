"""SQL expressions for text normalization that affect only ASCII letters and whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # On pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def delete_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", "")
