"""Column expressions for non-finite values, ratios and exact monetary arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column


def finite_or_null(value: ColumnLike) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    # Modulo infinity preserves finite values and maps infinite ones to NaN, evaluating the expression only once.
    return F.nanvl(as_column(value).cast("double") % math.inf, F.lit(None))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def money_total(amount: ColumnLike) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def money_mean(total: ColumnLike, count: ColumnLike) -> Column:
    """Return ``total / count`` rounded half up to cents, or null if the count is 0."""
    return _rounded_quotient(as_column(total), as_column(count)).cast("decimal(15,2)")


def percentage(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``100 * numerator / denominator`` rounded half up to two decimals, or null if the denominator is 0."""
    return _rounded_quotient(as_column(numerator) * 100, as_column(denominator)).cast(
        "decimal(5,2)"
    )


def _rounded_quotient(dividend: Column, divisor: Column) -> Column:
    # Decimal division already rounds, and double rounding can be off by a cent. Integer division only truncates.
    thousandths = F.call_function(
        "div", dividend.cast("decimal(32,2)") * 1000, F.nullif(divisor, F.lit(0))
    )
    return F.round(thousandths.cast("decimal(19,0)") / 1000, 2)
