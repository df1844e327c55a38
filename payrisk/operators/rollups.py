"""Rollups of the payment fact table by UTC date.

All payment statuses are included, and amounts are summed without currency conversion. Fraud rates are
percentages.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.functions.numeric import money_mean, money_total, percentage
from payrisk.functions.times import as_utc, timestamp_literal, utc_date, utc_hour
from payrisk.operators.frames import alias_columns

SUSPICIOUS_FRAUD_RATE = 30
DAYS_PER_WEEK = 7
# 2^14 buckets give a relative standard error of about 0.8%.
_SKETCH_BITS = 14


def daily_stats(fact: DataFrame) -> DataFrame:
    """Aggregate volume, fraud metrics and exact distinct user and merchant counts by date."""
    return _aggregate_daily_metrics(
        fact,
        unique_users=F.count_distinct("user_id"),
        unique_merchants=F.count_distinct("merchant_id"),
        fraud_amount=money_total(F.when(F.col("is_fraud") == 1, F.col("amount"))),
    ).select(
        "date",
        "total_transactions",
        "total_amount",
        "avg_amount",
        "fraud_transactions",
        "fraud_amount",
        "fraud_rate",
        "unique_users",
        "unique_merchants",
    )


def merchant_daily_stats(fact: DataFrame) -> DataFrame:
    """Aggregate volume and fraud rate by date and merchant."""
    keys = ["merchant_id", "merchant_category"]
    metrics = ["total_transactions", "total_amount", "fraud_transactions", "fraud_rate"]
    return _aggregate_daily_metrics(fact, *keys).select("date", *keys, *metrics)


def user_daily_stats(fact: DataFrame) -> DataFrame:
    """Aggregate volume, average amount and fraud count by date and user."""
    keys = ["user_id", "country"]
    metrics = ["total_transactions", "total_amount", "avg_amount", "fraud_transactions"]
    return _aggregate_daily_metrics(fact, *keys).select("date", *keys, *metrics)


def category_daily_stats(fact: DataFrame) -> DataFrame:
    """Aggregate volume, fraud count and average amount by date and merchant category."""
    metrics = ["total_transactions", "fraud_transactions", "total_amount", "avg_amount"]
    return _aggregate_daily_metrics(fact, "merchant_category").select(
        "date", "merchant_category", *metrics
    )


def hourly_patterns(
    fact: DataFrame, threshold: int = SUSPICIOUS_FRAUD_RATE
) -> DataFrame:
    """Aggregate fraud rate and average amount by date and hour, flagging and labelling rates above ``threshold``."""
    metrics = ["total_transactions", "fraud_transactions", "fraud_rate", "avg_amount"]
    is_suspicious = F.col("fraud_rate") > threshold
    label = F.format_string(
        "%02dh: %s%% fraud", "hour", F.round("fraud_rate", 1).cast("string")
    )
    return _aggregate_daily_metrics(fact, utc_hour("created_at").alias("hour")).select(
        "date",
        "hour",
        *metrics,
        is_suspicious.alias("suspicious"),
        F.when(is_suspicious, label).alias("label"),
    )


def filter_suspicious_hours(
    hourly: DataFrame, threshold: int = SUSPICIOUS_FRAUD_RATE
) -> DataFrame:
    """Return the hours whose rounded fraud rate is strictly above ``threshold``."""
    return hourly.filter(F.col("fraud_rate") > threshold)


def merge_rollups(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge two rollups of disjoint sets of payments, keeping the columns of ``existing``.

    Counts and sums are additive. Averages and rates are not, so they are recomputed.
    """
    agg_funcs = {
        "total_transactions": F.sum,
        "fraud_transactions": F.sum,
        "total_amount": money_total,
    }
    totals = (
        existing.unionByName(batch.select(*existing.columns))
        .groupBy(*keys)
        .agg(
            *[
                agg_func(name).alias(name)
                for name, agg_func in agg_funcs.items()
                if name in existing.columns
            ]
        )
    )
    return _add_derived_metrics(totals).select(*existing.columns)


def fraud_rate_trend(
    fact: DataFrame, as_of: datetime, days: int | None = DAYS_PER_WEEK
) -> DataFrame:
    """Return daily fraud rates since ``days`` before ``as_of``, ranked newest first. ``None`` includes all history."""
    if days is not None:
        fact = fact.filter(
            F.col("created_at")
            >= timestamp_literal(as_utc(as_of) - timedelta(days=days))
        )
    position = F.row_number().over(Window.orderBy(F.desc("date"))).alias("position")
    return _aggregate_daily_metrics(fact).select(
        "date", position, "total_transactions", "fraud_transactions", "fraud_rate"
    )


def estimate_active_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct users and merchants for each date and its trailing seven-day window.

    Only fixed-size HyperLogLog sketches are shuffled. Weekly estimates use the union of the daily sketches.
    """
    id_columns = {"users": "user_id", "merchants": "merchant_id"}
    daily_sketches = fact.groupBy(utc_date("created_at").alias("day")).agg(
        F.count("*").alias("payments"),
        *[
            F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS).alias(name)
            for name, column in id_columns.items()
        ],
    )
    exploded = daily_sketches.withColumn(
        "date", F.explode(F.sequence("day", F.date_add("day", DAYS_PER_WEEK - 1)))
    )
    is_same_day = F.col("day") == F.col("date")
    return (
        exploded.groupBy("date")
        .agg(
            F.max(F.when(is_same_day, F.col("payments"))).alias("total_transactions"),
            *[
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(
                    f"{name}_day"
                )
                for name in id_columns
            ],
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_week")
                for name in id_columns
            ],
        )
        .filter(F.isnotnull("total_transactions"))
    )


def _aggregate_daily_metrics(
    fact: DataFrame, *keys: ColumnLike, **extra_aggs: Column
) -> DataFrame:
    """Aggregate the common metrics by date and ``keys``. Spark prunes those that a rollup does not select."""
    return _add_derived_metrics(
        fact.groupBy(utc_date("created_at").alias("date"), *keys).agg(
            F.count("*").alias("total_transactions"),
            F.sum("is_fraud").alias("fraud_transactions"),
            money_total("amount").alias("total_amount"),
            *alias_columns(extra_aggs),
        )
    )


def _add_derived_metrics(totals: DataFrame) -> DataFrame:
    totals = totals.withColumn(
        "fraud_rate", percentage("fraud_transactions", "total_transactions")
    )
    if "total_amount" in totals.columns:
        totals = totals.withColumn(
            "avg_amount", money_mean("total_amount", "total_transactions")
        )
    return totals
