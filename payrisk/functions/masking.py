"""Hashing and masking that keep identifiers joinable or recognizable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column


def salted_hash(value: ColumnLike, salt: str) -> Column:
    """Return the SHA-256 hex digest of ``salt:value``, or null for null input."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), as_column(value).cast("string")), 256)


def mask_all_but_last(value: ColumnLike, visible_chars: int = 4) -> Column:
    """Cast the value to a string and mask all but the last ``visible_chars`` characters with asterisks."""
    text = as_column(value).cast("string")
    return F.concat(
        F.repeat(F.lit("*"), F.length(text) - visible_chars),
        F.right(text, F.lit(visible_chars)),
    )
