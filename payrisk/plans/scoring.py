"""Jobs that rescore the stored payments and explain the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.ml.evaluation import backtest
from payrisk.operators import payment_events, signals
from payrisk.operators.carried_risk import carried_risk_score
from payrisk.operators.frames import union_by_name
from payrisk.operators.ordering import Slices
from payrisk.operators.risk_cache import get_unexpired_counters, get_unexpired_scores
from payrisk.operators.scoring import (
    DEFAULT_POLICY,
    RISK_FEATURES,
    decide,
    fallback_score,
    build_review_queue,
    add_risk_features,
    rule_points,
    rule_score,
)
from payrisk.operators.velocity import find_user_slices, velocity_1h
from payrisk.plans import DEFAULT_AS_OF
from payrisk.sources.sizes import materialize_for_broadcast
from payrisk.sources.tables import read_table, read_tables

_SCORED_COLUMNS = ("transaction_id", "user_id", "amount", "created_at")


def load_payment_features(
    spark: SparkSession, data_dir: str, *keep: str, slices: Slices | None = None
) -> DataFrame:
    """Load the payments of known users with their risk features and the extra payment columns in ``keep``."""
    payments, users = read_tables(spark, data_dir, "payments", "user_profiles")
    return add_risk_features(
        payments.select(*_SCORED_COLUMNS, *keep), users, slices=slices
    )


def payment_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten risk features for each payment, including the user's payment count over the past hour."""
    return load_payment_features(spark, data_dir).select(
        "transaction_id", *RISK_FEATURES
    )


def payment_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's capped score from the six rules and decide whether to approve, review or block it."""
    decisions = decide(rule_score(load_payment_features(spark, data_dir)))
    return decisions.select(
        "transaction_id", "score", "probability", "flagged", "status", "band"
    )


def payment_fallback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each payment the fallback score and status used when the service has no model or counters available."""
    decisions = decide(fallback_score(load_payment_features(spark, data_dir)))
    return decisions.select(
        "transaction_id", "score", "probability", "flagged", "status"
    )


def payment_carried_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical payments with the fallback rules, where each flag raises the user's scores for 24 hours."""
    slices = find_user_slices(read_table(spark, data_dir, "payments"))
    scored_df = carried_risk_score(
        load_payment_features(spark, data_dir, slices=slices), keep=[], slices=slices
    )
    return scored_df.select(
        "transaction_id", "user_id", "rule_points", "base_risk", "score", "flagged"
    )


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments that require manual review, with the rules that each one triggered."""
    queue = build_review_queue(rule_score(load_payment_features(spark, data_dir)))
    return queue.select(
        "transaction_id",
        "user_id",
        "amount",
        "created_at",
        "score",
        "by_score",
        "by_amount",
        "rules",
    )


def scorer_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored scores and both rule scorers against the fraud labels, by payment count and amount."""
    slices = find_user_slices(read_table(spark, data_dir, "payments"))
    features = load_payment_features(
        spark, data_dir, "is_fraud", "fraud_score", slices=slices
    )
    rule_scored_df = rule_score(features).withColumns(
        {"by_rules": F.col("flagged"), "label": F.col("is_fraud").cast("int")}
    )
    scored_df = carried_risk_score(
        rule_scored_df,
        keep=["label", "amount", "fraud_score", "by_rules"],
        slices=slices,
    )
    predictions = {
        "stored": F.coalesce("fraud_score", F.lit(0)) >= DEFAULT_POLICY.flag_score,
        "rules": F.col("by_rules"),
        "carried": F.col("flagged"),
    }
    return backtest(scored_df, predictions, "scorer")


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each of the six rules separately against the fraud labels, to check that its weight is justified."""
    features = load_payment_features(spark, data_dir, "is_fraud").withColumn(
        "label", F.col("is_fraud").cast("int")
    )
    return backtest(
        features, {rule: points > 0 for rule, points in rule_points().items()}, "rule"
    )


def emit_fraud_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate audit events for fraudulent payments that trigger the high-amount or high-velocity rule."""
    payments = read_table(spark, data_dir, "payments").select(
        *_SCORED_COLUMNS, "is_fraud"
    )
    return payment_events.emit_fraud_events(velocity_1h(payments))


def payment_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the JSON document of every stored payment, to backfill or repair the document store."""
    return payment_events.build_payment_documents(
        read_table(spark, data_dir, "payments")
    )


def payment_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the creation record of every stored payment, to backfill or repair the audit trail.

    ``status`` is the initial status, or null if it cannot be determined. ``current_status`` is the latest status.
    """
    return payment_events.rebuild_audit_log(read_table(spark, data_dir, "payments"))


def live_risk_cache(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild the payment scores and user counters that the scoring cache should contain at ``as_of``."""
    payments = read_table(spark, data_dir, "payments")
    entries = {
        "fraud_score": get_unexpired_scores(payments, as_of),
        "user_fraud": get_unexpired_counters(payments, as_of),
    }
    return union_by_name(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in entries.items()
    )


def payment_novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that deviate from the user's history: new card or category, changed IP address, unusual device."""
    return signals.add_novelty_flags(
        *read_tables(spark, data_dir, "payments", "merchants")
    )


def payment_timing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments in rapid succession, repeated failures and large weekend purchases."""
    return signals.add_timing_flags(read_table(spark, data_dir, "payments"))


def payment_ip_risk_flags(
    spark: SparkSession, data_dir: str, address_list: str | None = None
) -> DataFrame:
    """Flag payments from exit nodes, from high-risk IP addresses and from a country other than the user's.

    ``address_list`` is the path of a Parquet table with one row per ``ip_address`` and its ``exit_node``,
    ``high_risk`` and ``ip_country``. If omitted, IP reputation is derived from past fraud events.
    """
    if address_list:
        ip_reputation = spark.read.schema(signals.IP_REPUTATION_SCHEMA).parquet(
            address_list
        )
    else:
        ip_reputation = materialize_for_broadcast(
            signals.build_ip_reputation(read_table(spark, data_dir, "fraud_events"))
        )
    return signals.add_ip_risk_flags(
        *read_tables(spark, data_dir, "payments", "user_profiles"), ip_reputation
    )


JOBS = (
    payment_risk_features,
    payment_rule_scores,
    payment_fallback_scores,
    payment_carried_risk_scores,
    manual_review_queue,
    scorer_backtest,
    rule_backtest,
    emit_fraud_events,
    payment_documents,
    payment_audit_log,
    live_risk_cache,
    payment_novelty_flags,
    payment_timing_flags,
    payment_ip_risk_flags,
)
