"""Reporting jobs for the payment store and its related document collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import documents, payment_reports
from payrisk.operators.frames import union_by_name
from payrisk.sources.tables import read_table, read_tables

STORED_TABLES = (
    "user_profiles",
    "merchants",
    "payments",
    "fraud_events",
    "refunds",
    "disputes",
    "product_catalog",
    "card_history",
)


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for all stored tables, with fraud rates for payments and card purchases."""
    return payment_reports.table_counts(
        {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    )


def merchant_fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime volume and fraud rate per merchant, including merchants with no payments."""
    return payment_reports.merchant_fraud_stats(
        *read_tables(spark, data_dir, "merchants", "payments")
    )


def top_merchants(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top merchants ranked by payment volume."""
    return payment_reports.top_merchants(
        *read_tables(spark, data_dir, "merchants", "payments"), limit
    )


def merchant_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's payment volume and exposure: fraud, critical events, refunds and disputes."""
    tables = read_tables(
        spark, data_dir, "merchants", "payments", "fraud_events", "refunds", "disputes"
    )
    return payment_reports.merchant_losses(*tables)


def refresh_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the per-user payment count and average amount used for scoring, and flag stale profiles."""
    return payment_reports.recompute_user_profiles(
        *read_tables(spark, data_dir, "user_profiles", "payments")
    )


def payments_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with user details, merchant details and its fraud event count."""
    tables = read_tables(
        spark, data_dir, "payments", "user_profiles", "merchants", "fraud_events"
    )
    return payment_reports.enrich_payments(*tables)


def disputed_payment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the full details of every disputed payment."""
    tables = read_tables(
        spark, data_dir, "payments", "user_profiles", "merchants", "disputes"
    )
    return payment_reports.get_payments_by_id(*tables)


def list_payments_page(
    spark: SparkSession,
    data_dir: str,
    limit: int = 20,
    offset: int = 0,
    fraud_offset: int = 20,
) -> DataFrame:
    """Return one page of all payments and one page of fraudulent payments, each ranked newest first."""
    payments = read_table(spark, data_dir, "payments")
    pages = {
        "all": payment_reports.list_payments(payments, limit, offset),
        "fraud": payment_reports.list_payments(
            payments, limit, fraud_offset, is_fraud=True
        ),
    }
    return union_by_name(
        df.select(F.lit(page).alias("page"), "*") for page, df in pages.items()
    )


def flatten_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten dispute documents into one row per evidence entry, regardless of its key."""
    return documents.flatten_disputes(read_table(spark, data_dir, "disputes"))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested merchant catalogs into one row per product."""
    return documents.flatten_catalog(read_table(spark, data_dir, "product_catalog"))


def reply_text_descriptors(
    spark: SparkSession,
    data_dir: str,
    positive: Sequence[str] = documents.POSITIVE_WORDS,
    negative: Sequence[str] = documents.NEGATIVE_WORDS,
    refusal: Sequence[str] = documents.REFUSAL_WORDS,
) -> DataFrame:
    """Compute text length, sentiment and a refusal flag for each merchant reply to a dispute."""
    replies = documents.extract_merchant_replies(
        read_table(spark, data_dir, "disputes")
    )
    return documents.add_text_descriptors(
        replies, "merchant_reply", positive, negative, refusal
    ).drop("merchant_reply")


JOBS = (
    store_overview,
    merchant_fraud_stats,
    top_merchants,
    merchant_loss_report,
    refresh_user_profiles,
    payments_detailed,
    disputed_payment_lookup,
    list_payments_page,
    flatten_disputes,
    flatten_catalog,
    reply_text_descriptors,
)
