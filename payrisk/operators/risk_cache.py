"""Reconstruct the expected state of the scoring service's cache at a given time from stored payments."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.times import as_utc, timestamp_literal, add_duration, utc_date
from payrisk.operators.carried_risk import COUNTER_TTL

SCORE_TTL = timedelta(hours=1)


def get_unexpired_scores(
    payments: DataFrame, as_of: datetime, ttl: timedelta = SCORE_TTL
) -> DataFrame:
    """Return ``id``, ``value`` and ``expires_at`` for stored scores still within their TTL at ``as_of``."""
    created_at = F.col("created_at")
    is_unexpired = (created_at > timestamp_literal(as_utc(as_of) - ttl)) & (
        created_at <= timestamp_literal(as_of)
    )
    return payments.filter(is_unexpired & F.isnotnull("fraud_score")).select(
        F.col("transaction_id").alias("id"),
        F.col("fraud_score").cast("bigint").alias("value"),
        add_duration(created_at, ttl).alias("expires_at"),
    )


def get_unexpired_counters(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``id``, ``value`` and ``expires_at`` for per-user fraud label counters unexpired at ``as_of``."""
    # A counter cannot expire within one day, so pre-aggregate to one row per user and day before windowing.
    daily_counts = (
        payments.filter(
            F.col("is_fraud") & (F.col("created_at") <= timestamp_literal(as_of))
        )
        .groupBy("user_id", utc_date("created_at").alias("date"))
        .agg(
            F.count("*").alias("frauds"),
            F.min("created_at").alias("first_at"),
            add_duration(F.max("created_at"), COUNTER_TTL).alias("expires_at"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    sessions = (
        daily_counts.withColumn(
            "lapsed", F.lag("expires_at").over(user_window) <= F.col("first_at")
        )
        .withColumn("run", F.count_if("lapsed").over(user_window))
        .groupBy("user_id", "run")
        .agg(F.sum("frauds").alias("frauds"), F.max("expires_at").alias("expires_at"))
    )
    unexpired = sessions.filter(F.col("expires_at") > timestamp_literal(as_of))
    return unexpired.select(
        F.col("user_id").alias("id"), F.col("frauds").alias("value"), "expires_at"
    )
