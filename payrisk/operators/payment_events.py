"""Downstream outputs for scored payments: fraud events, documents, audit records and messages.

Each operator takes rows with the payment store's schema and is a plain projection, so it also works on
streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.times import TEXT_TIME_OPTIONS
from payrisk.operators.scoring import (
    DEFAULT_POLICY,
    HIGH_AMOUNT_POINTS,
    HIGH_VELOCITY_POINTS,
    RiskPolicy,
    decide,
)

ALERT_TOPIC = "fraud.alerts"
PAYMENT_TOPIC = "payment.events"
REQUEST_FIELDS = (
    "user_id",
    "merchant_id",
    "amount",
    "currency",
    "payment_method",
    "card_last4",
    "ip_address",
    "device_type",
)


def emit_fraud_events(
    payments: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Emit up to two events per fraudulent payment, one per triggered rule. Requires ``velocity_1h``."""

    def build_event(
        rule: str, severity: str, points: int, detail_key: str, value: Column
    ) -> Column:
        return F.struct(
            F.lit(rule).alias("rule_triggered"),
            F.lit(severity).alias("severity"),
            F.lit(points).alias("score_contribution"),
            F.concat(
                F.lit(f'{{"{detail_key}": '), value.cast("string"), F.lit("}")
            ).alias("details"),
        )

    amount = F.col("amount")
    velocity = F.col("velocity_1h")
    amount_event = build_event(
        "amount_threshold_exceeded", "high", HIGH_AMOUNT_POINTS, "amount", amount
    )
    velocity_event = build_event(
        "velocity_check_failed", "critical", HIGH_VELOCITY_POINTS, "velocity", velocity
    )
    events = F.array(
        F.when(amount > policy.high_amount, amount_event),
        F.when(velocity >= policy.high_velocity, velocity_event),
    )
    return payments.filter("is_fraud").select(
        "transaction_id", F.inline(F.array_compact(events)), "created_at"
    )


def build_payment_documents(payments: DataFrame) -> DataFrame:
    """Serialise each payment to a JSON ``document`` for a document store, keyed by ``transaction_id``."""
    fields = F.struct("transaction_id", "created_at", "fraud_score", *REQUEST_FIELDS)
    return payments.select(
        "transaction_id", F.to_json(fields, TEXT_TIME_OPTIONS).alias("document")
    )


def build_audit_log(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one ``transaction_created`` record per newly decided payment."""
    event_type = F.lit("transaction_created").alias("event_type")
    return payments.select(
        "transaction_id", event_type, "fraud_score", "status", "created_at", *extra_cols
    )


def rebuild_audit_log(
    payments: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild the :func:`build_audit_log` records from stored payments, adding ``current_status``.

    A status may have changed since creation, so the original ``status`` is set only where the current one
    matches the decision derived from the stored score. Otherwise it cannot be recovered and is null.
    """
    decided = decide(
        payments.withColumns(
            {"current_status": F.col("status"), "score": F.col("fraud_score")}
        ),
        policy,
    )
    is_unchanged = F.isnotnull("score") & (F.col("status") == F.col("current_status"))
    return build_audit_log(
        decided.withColumn("status", F.when(is_unchanged, F.col("status"))),
        "current_status",
    )


def route_events(payments: DataFrame) -> DataFrame:
    """Build one JSON message per payment in Spark's Kafka sink schema: ``key``, ``topic`` and ``value``."""
    payload = F.struct(
        "transaction_id",
        F.col("created_at").alias("timestamp"),
        "fraud_score",
        "is_fraud",
        *REQUEST_FIELDS,
    )
    return payments.select(
        F.col("transaction_id").alias("key"),
        F.when(F.col("is_fraud"), ALERT_TOPIC).otherwise(PAYMENT_TOPIC).alias("topic"),
        F.to_json(payload, TEXT_TIME_OPTIONS).alias("value"),
    )
