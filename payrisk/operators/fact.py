"""The payment fact table: payments enriched with user country and merchant category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.times import DayRange, utc_date, whole_seconds
from payrisk.operators.skew import HotKeys, lookup_join

FACT_SCHEMA = {
    "transaction_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "status": "string",
    "payment_method": "string",
    "is_fraud": "int",
    "fraud_score": "int",
    "created_at": "timestamp",
    "country": "string",
    "merchant_category": "string",
}


def join_accounts(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join payments to users and merchants, keeping all columns of both account tables.

    Pass ``skewed_like`` to detect hot keys from a DataFrame that is cheaper to sample than ``payments``.
    """
    joined_df = payments
    hot_keys = HotKeys.of_columns(skewed_like or payments, ["user_id", "merchant_id"])
    for accounts, join_key in ((users, "user_id"), (merchants, "merchant_id")):
        joined_df = lookup_join(
            joined_df,
            accounts,
            join_key,
            spread_by="transaction_id",
            hot=hot_keys[join_key],
        )
    return joined_df


def extract_fact(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    days: DayRange = DayRange(),
) -> DataFrame:
    """Select the raw ``FACT_SCHEMA`` columns for payments within ``days`` that have a matching user and merchant."""
    return join_accounts(
        payments.filter(days.covers("created_at")),
        users.select("user_id", "country"),
        merchants.select("merchant_id", F.col("category").alias("merchant_category")),
    ).select(*FACT_SCHEMA)


def normalize_fact(raw_fact: DataFrame) -> DataFrame:
    """Cast the fraud label to 0 or 1, default null labels and scores to 0, and truncate timestamps to seconds."""
    return raw_fact.withColumns(
        {
            "is_fraud": F.coalesce(F.col("is_fraud").cast("int"), F.lit(0)),
            "fraud_score": F.coalesce("fraud_score", F.lit(0)),
            "created_at": whole_seconds("created_at"),
        }
    )


def payment_fact(
    payments: DataFrame,
    users: DataFrame,
    merchants: DataFrame,
    days: DayRange = DayRange(),
) -> DataFrame:
    """Extract and normalise the fact rows for ``days``."""
    return normalize_fact(extract_fact(payments, users, merchants, days))


def reconcile_counts(
    payments: DataFrame, fact: DataFrame, days: DayRange = DayRange()
) -> DataFrame:
    """Compare source and loaded row counts for each date present in either table."""

    def select_dates(df: DataFrame, is_source: bool) -> DataFrame:
        filtered_df = df.filter(days.covers("created_at"))
        return filtered_df.select(
            utc_date("created_at").alias("date"), F.lit(is_source).alias("is_source")
        )

    return (
        select_dates(payments, True)
        .union(select_dates(fact, False))
        .groupBy("date")
        .agg(
            F.count_if("is_source").alias("source_rows"),
            F.count_if(~F.col("is_source")).alias("loaded_rows"),
        )
        .withColumn("difference", F.col("source_rows") - F.col("loaded_rows"))
        .withColumn("passed", F.col("difference") == 0)
    )
