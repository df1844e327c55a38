"""UTC date and time helpers. Values are derived from epoch time and are independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column

# Timestamp options for JSON and CSV writers: ISO 8601 in UTC with microsecond precision.
TEXT_TIME_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def as_utc(moment: datetime | date) -> datetime:
    """Convert to a timezone-aware UTC datetime. Naive datetimes are assumed to be UTC; dates map to midnight."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime | date) -> Column:
    """Create a timestamp literal, normalized with :func:`as_utc`."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def add_duration(moment: ColumnLike, duration: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST transitions in the session time zone."""
    return F.timestamp_micros(F.unix_micros(moment) + to_microseconds(duration))


def utc_date(moment: ColumnLike) -> Column:
    """Extract the UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(moment: ColumnLike) -> Column:
    """Extract the UTC hour, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(moment) / _SECONDS_PER_HOUR), F.lit(24)).cast(
        "int"
    )


def utc_month(moment: ColumnLike) -> Column:
    """Extract the UTC month as a ``yyyy-MM`` string."""
    return F.substring(utc_date(moment).cast("string"), 1, 7)


def utc_midnight(day: ColumnLike) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def whole_seconds(moment: ColumnLike) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(moment))


def utc_digits(moment: ColumnLike) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss`` in UTC."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.translate(utc_ntz.cast("string"), "-: ", "")


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC dates from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of(cls, day: date | None, last_day: date | None) -> "DayRange":
        """Create a range from ``day`` to ``last_day`` (default: ``day``), unbounded if both are ``None``."""
        return cls(day, last_day or day)

    @classmethod
    def month_of(cls, day: date) -> "DayRange":
        """Create a range for the calendar month containing ``day``."""
        month_start = day.replace(day=1)
        return cls(
            month_start,
            (month_start + timedelta(days=31)).replace(day=1) - timedelta(days=1),
        )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def covers(self, moment: ColumnLike) -> Column:
        """Test whether a timestamp is in the range, using plain comparisons to allow Parquet predicate pushdown."""
        moment = as_column(moment)
        in_range = moment.isNotNull()
        if self.first:
            in_range &= moment >= timestamp_literal(self.first)
        if self.last and self.last < date.max:
            in_range &= moment < timestamp_literal(self.last + timedelta(days=1))
        return in_range
