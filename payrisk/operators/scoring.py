"""Payment risk features, rule-based scoring and score-based decisions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.text import matching_condition_names
from payrisk.functions.times import utc_hour
from payrisk.operators.ordering import Slices
from payrisk.operators.velocity import find_user_slices, velocity_1h

# Input features of the payment model, in the order it expects.
RISK_FEATURES = (
    "amount",
    "hour",
    "velocity_1h",
    "avg_amount_user",
    "user_total_tx",
    "amount_deviation",
    "high_amount",
    "unusual_hour",
    "high_velocity",
    "new_user",
)

# Score contributions for high amount and high velocity. Fraud events report the same values.
HIGH_AMOUNT_POINTS = 30
HIGH_VELOCITY_POINTS = 35


@dataclass(frozen=True)
class RiskPolicy:
    """Business thresholds for payment scoring. Amount thresholds are the same for all currencies."""

    high_amount: int = 500
    very_high_amount: int = 1000
    new_user_amount: int = 300
    review_amount: int = 5000
    times_average: int = 3
    raised_velocity: int = 3
    high_velocity: int = 5
    unusual_hours: tuple[int, int] = (3, 6)
    established_after_payments: int = 5
    warning_score: int = 40
    flag_score: int = 70
    block_score: int = 90


DEFAULT_POLICY = RiskPolicy()


def add_risk_features(
    payments: DataFrame,
    users: DataFrame,
    policy: RiskPolicy = DEFAULT_POLICY,
    *,
    id_column: str = "transaction_id",
    history: DataFrame | None = None,
    slices: Slices | None = None,
) -> DataFrame:
    """Add the ``RISK_FEATURES`` to the payments of known users.

    The user's average amount and payment count come from the stored profile. ``history`` only affects velocity.
    Pass ``slices`` from ``find_user_slices`` if more per-user steps follow.
    """
    if slices is None:
        user_slices = find_user_slices(payments, id_column, history)
        return add_risk_features(
            payments,
            users,
            policy,
            id_column=id_column,
            history=history,
            slices=user_slices,
        ).drop("_slice")

    profiles = users.select(
        "user_id",
        F.coalesce("avg_amount", F.lit(0)).alias("avg_amount_user"),
        F.coalesce("total_transactions", F.lit(0)).alias("user_total_tx"),
    )
    enriched = slices.join(
        velocity_1h(payments, id_column, history, slices), profiles, "user_id"
    )
    amount = F.col("amount")
    average = F.col("avg_amount_user")
    deviation = F.when(
        average > 0, (amount - average).cast("double") / average.cast("double")
    ).otherwise(0.0)
    flags = {
        "high_amount": amount > policy.high_amount,
        "unusual_hour": F.col("hour").between(*policy.unusual_hours),
        "high_velocity": F.col("velocity_1h") >= policy.high_velocity,
        "new_user": F.col("user_total_tx") < policy.established_after_payments,
    }
    features = enriched.withColumns(
        {"hour": utc_hour("created_at"), "amount_deviation": deviation}
    )
    return features.withColumns(
        {name: _points(condition, 1) for name, condition in flags.items()}
    )


def rule_points(policy: RiskPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return the score contribution of each of the six rules. Requires the ``RISK_FEATURES`` columns."""
    amount = F.col("amount")
    average = F.col("avg_amount_user")
    raised_velocity_points = _points(F.col("velocity_1h") >= policy.raised_velocity, 20)
    return {
        "high_amount": F.col("high_amount") * HIGH_AMOUNT_POINTS,
        "very_high_amount": _points(amount > policy.very_high_amount, 20),
        "unusual_amount": _points(
            (average > 0) & (amount > average * policy.times_average), 25
        ),
        "velocity": F.greatest(
            F.col("high_velocity") * HIGH_VELOCITY_POINTS, raised_velocity_points
        ),
        "unusual_hour": F.col("unusual_hour") * 15,
        "new_user_amount": F.col("new_user")
        * _points(amount > policy.new_user_amount, 20),
    }


def rule_score(features: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Apply the six rules and add ``score`` (capped at 100), ``probability``, ``flagged`` and ``rules``."""
    points = rule_points(policy)
    triggered = matching_condition_names(
        {rule: contribution > 0 for rule, contribution in points.items()}
    )
    return with_score(
        features, F.least(sum(points.values()), F.lit(100)), policy
    ).withColumn("rules", triggered)


def fallback_points(policy: RiskPolicy = DEFAULT_POLICY) -> Column:
    """Return the uncapped total of the four fallback rules used when no model is deployed."""
    average = F.col("avg_amount_user")
    return (
        F.col("high_amount") * HIGH_AMOUNT_POINTS
        + _points(
            (average != 0) & (F.col("amount") > average * policy.times_average), 25
        )
        + F.col("high_velocity") * HIGH_VELOCITY_POINTS
        + F.col("unusual_hour") * 20
    )


def fallback_score(
    features: DataFrame,
    base_risk: Column | int = 0,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score payments as :func:`fallback_points` plus the caller-supplied ``base_risk``."""
    return with_score(features, fallback_points(policy) + base_risk, policy)


def with_score(
    df: DataFrame, score: Column, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``score`` and the derived ``probability`` and ``flagged`` columns."""
    return df.withColumn("score", score).withColumns(
        {
            "probability": F.col("score") / 100,
            "flagged": F.col("score") >= policy.flag_score,
        }
    )


def decide(scored: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add ``status`` (failed if blocked, pending if awaiting review) and the risk ``band`` for display."""
    score = F.col("score")
    is_flagged = score >= policy.flag_score
    return scored.withColumns(
        {
            "status": F.when(score >= policy.block_score, "failed")
            .when(is_flagged, "pending")
            .otherwise("succeeded"),
            "band": F.when(is_flagged, "danger")
            .when(score >= policy.warning_score, "warning")
            .otherwise("success"),
        }
    )


def build_review_queue(
    scored: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return payments that need manual review: flagged but not blocked, or above the review amount."""
    reasons = {
        "by_score": F.col("flagged") & (F.col("score") < policy.block_score),
        "by_amount": F.col("amount") > policy.review_amount,
    }
    return scored.withColumns(reasons).filter("by_score OR by_amount")


def _points(condition: Column, points: int) -> Column:
    return F.when(condition, points).otherwise(0)
