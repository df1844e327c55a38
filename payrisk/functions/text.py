"""Strict parsers for string columns. Invalid input returns null rather than raising or being coerced."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column
from payrisk.functions.numeric import finite_or_null

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def read_integer(text: ColumnLike, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return _cast_if_matches(text, _INTEGER, data_type)


def read_double(text: ColumnLike) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    return finite_or_null(_cast_if_matches(text, _DECIMAL, "double"))


def read_date(value: ColumnLike) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Date columns pass through."""
    return _cast_if_matches(as_column(value).cast("string"), _ISO_DATE, "date")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a non-null array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _cast_if_matches(text: ColumnLike, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast(data_type))
