"""Views of the payment store for analysts and support staff."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import money_mean, money_total, percentage
from payrisk.operators.fact import join_accounts
from payrisk.operators.frames import alias_columns, union_by_name
from payrisk.operators.ordering import rank_top_n


def get_payments_by_id(
    payments: DataFrame, users: DataFrame, merchants: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return full details of payments whose ``transaction_id`` is in ``ids``. A probability of 0 becomes null."""
    matched = payments.join(
        ids.select("transaction_id").distinct(), "transaction_id", "left_semi"
    )
    enriched = join_accounts(
        matched,
        users.select(
            "user_id",
            F.col("email").alias("user_email"),
            F.col("name").alias("user_name"),
        ),
        _select_merchant_details(merchants).drop("merchant_risk_score"),
        skewed_like=payments,
    )
    return enriched.select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "payment_method",
        "card_last4",
        "is_fraud",
        "fraud_score",
        F.nullif("ml_fraud_probability", F.lit(0)).alias("ml_fraud_probability"),
        "created_at",
        "ip_address",
        "device_type",
        "user_email",
        "user_name",
        "merchant_name",
        "merchant_category",
    )


def enrich_payments(
    payments: DataFrame, users: DataFrame, merchants: DataFrame, fraud_events: DataFrame
) -> DataFrame:
    """Return payments between known accounts with user details, merchant details and a fraud event count."""
    payers = users.select(
        "user_id",
        "email",
        F.col("name").alias("user_name"),
        F.col("country").alias("user_country"),
    )
    payees = _select_merchant_details(merchants)
    # Join the event counts first, while the rows are still narrow.
    with_event_counts = payments.join(
        fraud_events.groupBy("transaction_id").count(), "transaction_id", "left"
    )
    return join_accounts(
        with_event_counts, payers, payees, skewed_like=payments
    ).select(
        "transaction_id",
        "amount",
        "currency",
        "status",
        "created_at",
        "is_fraud",
        "fraud_score",
        "ml_fraud_probability",
        *payers.columns,
        *payees.columns,
        F.coalesce("count", F.lit(0)).alias("fraud_events_count"),
    )


def list_payments(
    payments: DataFrame, limit: int = 20, offset: int = 0, is_fraud: bool | None = None
) -> DataFrame:
    """Return one page of payments, newest first, with each row's ``position`` in the full result."""
    if is_fraud is not None:
        payments = payments.filter(F.col("is_fraud") == is_fraud)
    projected = payments.select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "is_fraud",
        "fraud_score",
        "created_at",
    )
    ranked = rank_top_n(
        projected,
        [F.desc_nulls_last("created_at"), "transaction_id"],
        offset + limit,
        "position",
    )
    return ranked.filter(F.col("position") > offset).select(
        "position", *projected.columns
    )


def merchant_fraud_stats(merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute lifetime volume and fraud rate per merchant. With no payments, counts are 0 and other metrics null."""
    totals = payments.groupBy("merchant_id").agg(
        F.count("*").alias("payments"),
        F.count_if("is_fraud").alias("frauds"),
        money_total("amount").alias("total_amount"),
    )
    return merchants.join(totals, "merchant_id", "left").select(
        "merchant_id",
        F.col("name").alias("merchant_name"),
        "category",
        F.coalesce("payments", F.lit(0)).alias("total_transactions"),
        F.coalesce("frauds", F.lit(0)).alias("fraud_transactions"),
        percentage("frauds", "payments").alias("fraud_rate"),
        "total_amount",
        money_mean("total_amount", "payments").alias("avg_amount"),
    )


def top_merchants(
    merchants: DataFrame, payments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top merchants by total amount. Those with no payments rank last and show zeros."""
    order_by = [F.desc_nulls_last("total_amount"), "merchant_id"]
    return rank_top_n(
        merchant_fraud_stats(merchants, payments), order_by, limit
    ).select(
        "merchant_id",
        "rank",
        F.col("merchant_name").alias("name"),
        "category",
        "total_transactions",
        F.coalesce("total_amount", F.lit(0)).alias("total_amount"),
        "fraud_transactions",
        F.coalesce("fraud_rate", F.lit(0)).cast("decimal(5,2)").alias("fraud_rate"),
    )


def merchant_losses(
    merchants: DataFrame,
    payments: DataFrame,
    fraud_events: DataFrame,
    refunds: DataFrame,
    disputes: DataFrame,
) -> DataFrame:
    """Aggregate volume, fraud amount, critical events, successful refunds and disputed payments per merchant."""
    incidents = [
        fraud_events.filter(F.col("severity") == "critical").select(
            "transaction_id", F.lit(1).alias("event")
        ),
        refunds.filter(F.col("status") == "succeeded").select(
            "transaction_id", F.col("amount").alias("refund")
        ),
        disputes.select("transaction_id", F.lit(1).alias("dispute")),
    ]
    # Aggregate incidents to one row per payment to avoid join fan-out.
    per_payment = (
        union_by_name(incidents)
        .groupBy("transaction_id")
        .agg(
            F.count("event").alias("events"),
            F.count("refund").alias("refunds"),
            F.sum("refund").alias("refunded"),
            (F.count("dispute") > 0).alias("disputed"),
        )
    )
    measures = {
        "total_transactions": F.count("*"),
        "total_amount": money_total("amount"),
        "fraud_amount": money_total(F.when(F.col("is_fraud"), F.col("amount"))),
        "critical_events": F.sum("events"),
        "refund_count": F.sum("refunds"),
        "refund_amount": money_total("refunded"),
        "disputed_transactions": F.count_if("disputed"),
        "disputed_amount": money_total(F.when(F.col("disputed"), F.col("amount"))),
    }
    per_merchant = (
        payments.join(per_payment, "transaction_id", "left")
        .groupBy("merchant_id")
        .agg(*alias_columns(measures))
    )
    return merchants.join(per_merchant, "merchant_id", "left").select(
        "merchant_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in measures]
    )


def recompute_user_profiles(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Recompute each user's payment count and mean amount, and compare them with the stored values.

    Only successful payments that are not labelled fraud count towards a user's baseline.
    """
    baseline = payments.filter("status = 'succeeded' AND is_fraud IS NOT TRUE")
    totals = baseline.groupBy("user_id").agg(
        F.count("*").alias("payments"), money_total("amount").alias("total")
    )
    count = F.coalesce("payments", F.lit(0))
    mean = money_mean("total", "payments")
    is_current = count.eqNullSafe(F.col("total_transactions")) & mean.eqNullSafe(
        F.col("avg_amount")
    )
    return users.join(totals, "user_id", "left").select(
        "user_id",
        count.alias("total_transactions"),
        mean.alias("avg_amount"),
        F.col("total_transactions").alias("stored_total_transactions"),
        F.col("avg_amount").alias("stored_avg_amount"),
        (~is_current).alias("is_stale"),
    )


def fraud_overview(df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Return one row with ``row_count``, ``fraud_rows`` and ``fraud_rate``. The label is true or 1 for fraud."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(label_col).cast("int") == 1).alias("fraud_rows"),
    )
    return counts.withColumn("fraud_rate", percentage("fraud_rows", "row_count"))


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus the :func:`fraud_overview` of tables with an ``is_fraud`` column."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        counts = (
            fraud_overview(df)
            if "is_fraud" in df.columns
            else df.agg(F.count("*").alias("row_count"))
        )
        return counts.select(F.lit(name).alias("table_name"), "*")

    return union_by_name(summarize_table(name, df) for name, df in tables.items())


def _select_merchant_details(merchants: DataFrame) -> DataFrame:
    details = [
        F.col(name).alias(f"merchant_{name}")
        for name in ("name", "category", "risk_score")
    ]
    return merchants.select("merchant_id", *details)
