"""Rollups computed directly from the payment store, for analysis without the stored warehouse tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from payrisk.functions.times import DayRange, as_utc
from payrisk.operators import rollups
from payrisk.operators.fact import payment_fact
from payrisk.plans import DEFAULT_AS_OF
from payrisk.plans.warehouse import FACT_SOURCES
from payrisk.sources.tables import read_tables

DEFAULT_TREND_TIME = DEFAULT_AS_OF + timedelta(hours=9, minutes=30)


def daily_stats(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate payments by day, with fraud totals and exact counts of active users and merchants."""
    return rollups.daily_stats(_build_fact(spark, data_dir, DayRange.of(day, last_day)))


def merchant_daily_stats(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate payments by day and merchant, with the fraud rate."""
    return rollups.merchant_daily_stats(
        _build_fact(spark, data_dir, DayRange.of(day, last_day))
    )


def user_daily_stats(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate payments by day and user."""
    return rollups.user_daily_stats(
        _build_fact(spark, data_dir, DayRange.of(day, last_day))
    )


def category_daily_stats(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate payments by day and merchant category in one pass, to audit the incremental summary."""
    return rollups.category_daily_stats(
        _build_fact(spark, data_dir, DayRange.of(day, last_day))
    )


def hourly_fraud_patterns(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Aggregate payments by day and hour, and flag the hours with a suspicious fraud rate."""
    return rollups.hourly_patterns(
        _build_fact(spark, data_dir, DayRange.of(day, last_day))
    )


def fraud_rate_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_TREND_TIME,
    days: int = rollups.DAYS_PER_WEEK,
) -> DataFrame:
    """Return the daily fraud rate starting ``days`` days before ``as_of``, newest first. The oldest day is partial."""
    first_day = (as_utc(as_of) - timedelta(days=days)).date()
    return rollups.fraud_rate_trend(
        _build_fact(spark, data_dir, DayRange(first_day)), as_of, days
    )


def active_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and merchant counts for each day and its trailing 7-day window."""
    return rollups.estimate_active_counts(_build_fact(spark, data_dir, DayRange()))


def _build_fact(spark: SparkSession, data_dir: str, days: DayRange) -> DataFrame:
    return payment_fact(*read_tables(spark, data_dir, *FACT_SOURCES), days)


JOBS = (
    daily_stats,
    merchant_daily_stats,
    user_daily_stats,
    category_daily_stats,
    hourly_fraud_patterns,
    fraud_rate_trend,
    active_counts_approx,
)
