"""Fraud signals outside the scoring rules: changes in user behaviour, timing anomalies and IP reputation."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.json_text import string_members
from payrisk.functions.times import to_microseconds, utc_date
from payrisk.operators.ordering import Slices, find_slices, add_preceding_aggregates
from payrisk.operators.scoring import DEFAULT_POLICY
from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.operators.velocity import count_recent, find_user_slices
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import repartition_for_parallelism

IP_REPUTATION_SCHEMA = (
    "ip_address string, exit_node boolean, high_risk boolean, ip_country string"
)

_SATURDAY = 5
_ORDER_COLUMNS = ["_micros", "transaction_id"]


def add_novelty_flags(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Flag new cards, new merchant categories, IP address changes and unusual devices.

    Each payment with a timestamp is compared only with the same user's earlier payments.
    """
    count_columns = {
        "card_last4": "_card_uses",
        "category": "_category_uses",
        "device_type": "_device_uses",
    }
    categories = merchants.select("merchant_id", "category")
    hot_merchants = HotKeys(payments, "merchant_id")

    def add_usage_history(df: DataFrame, slices: Slices) -> DataFrame:
        categorised = lookup_join(
            df,
            categories,
            "merchant_id",
            "left",
            spread_by="transaction_id",
            hot=hot_merchants,
        )
        events = slices.numbered(
            categorised.select("user_id", "ip_address", *count_columns, *_ORDER_COLUMNS)
        )
        # For non-skewed users, all four windows share one shuffle.
        events = materialize(events) if slices.needed else events.repartition("user_id")
        for attribute, count_column in count_columns.items():
            events = add_preceding_aggregates(
                events,
                ["user_id", attribute],
                _ORDER_COLUMNS,
                {count_column: (F.sum, F.lit(1))},
                slices,
            )
        # Usage counts are monotonic, so the highest count on any earlier payment identifies the most-used device.
        device_sort_key = F.struct(
            (-F.coalesce("_device_uses", F.lit(0))).alias("behind"), "device_type"
        )
        aggregates = {
            "_leader": (F.min, F.when(F.isnotnull("device_type"), device_sort_key)),
            "_previous": (F.max, F.struct(*_ORDER_COLUMNS, "ip_address")),
        }
        return add_preceding_aggregates(
            events, ["user_id"], _ORDER_COLUMNS, aggregates, slices
        )

    usage_history = find_slices(
        _prepare_event_times(payments), ["user_id"], _ORDER_COLUMNS
    ).apart(_prepare_event_times(payments), add_usage_history)
    return usage_history.select(
        "transaction_id",
        (F.isnotnull("card_last4") & F.isnull("_card_uses")).alias("new_card"),
        (F.isnotnull("category") & F.isnull("_category_uses")).alias("new_category"),
        _null_to_false(F.col("ip_address") != F.col("_previous.ip_address")).alias(
            "ip_changed"
        ),
        F.col("_leader.device_type").alias("usual_device"),
        _null_to_false(F.col("device_type") != F.col("_leader.device_type")).alias(
            "unusual_device"
        ),
    )


def add_timing_flags(
    payments: DataFrame,
    rapid_gap: timedelta = timedelta(minutes=15),
    failure_window: timedelta = timedelta(minutes=20),
    large_amount: int = DEFAULT_POLICY.high_amount,
) -> DataFrame:
    """Flag rapid succession, repeated failures and large weekend purchases among payments with a timestamp."""
    is_failed = F.col("status") == "failed"
    events = _prepare_event_times(payments).select(
        "user_id", "created_at", "status", "amount", *_ORDER_COLUMNS
    )

    def add_timing_history(df: DataFrame, slices: Slices) -> DataFrame:
        failure_counts = count_recent(
            df, "recent_failures", failure_window, only=is_failed, slices=slices
        )
        return add_preceding_aggregates(
            failure_counts,
            ["user_id"],
            _ORDER_COLUMNS,
            {"_previous": (F.max, "_micros")},
            slices,
        )

    timing_history = find_user_slices(events, window=failure_window).apart(
        events, add_timing_history
    )
    gap = F.col("_micros") - F.col("_previous")
    is_weekend = F.weekday(utc_date("created_at")) >= _SATURDAY
    return timing_history.select(
        "transaction_id",
        gap.alias("gap_micros"),
        _null_to_false(gap <= to_microseconds(rapid_gap)).alias("rapid_succession"),
        "recent_failures",
        _null_to_false(is_failed & (F.col("recent_failures") > 0)).alias(
            "repeated_failure"
        ),
        _null_to_false(is_weekend & (F.col("amount") > large_amount)).alias(
            "weekend_large"
        ),
    )


def build_ip_reputation(fraud_events: DataFrame) -> DataFrame:
    """Aggregate past fraud events into one row per IP address, matching ``IP_REPUTATION_SCHEMA``."""
    # Only parse JSON that could contain the "ip" key, either literally or as a Unicode escape.
    may_contain_ip = F.col("details").contains('"ip"') | F.col("details").contains(
        "\\u"
    )
    parsed_events = repartition_for_parallelism(
        fraud_events.filter(may_contain_ip)
    ).select(
        "event_id",
        "rule_triggered",
        F.inline(F.array(string_members("details", "ip", "ip_country"))),
    )
    rule = F.col("rule_triggered")
    return (
        parsed_events.filter(F.isnotnull("ip"))
        .groupBy(F.col("ip").alias("ip_address"))
        .agg(
            F.bool_or(rule == "exit_node").alias("exit_node"),
            F.bool_or(rule == "risky_address").alias("high_risk"),
            F.max_by(
                "ip_country", F.when(F.isnotnull("ip_country"), F.col("event_id"))
            ).alias("ip_country"),
        )
    )


def add_ip_risk_flags(
    payments: DataFrame, users: DataFrame, ip_reputation: DataFrame
) -> DataFrame:
    """Flag payments by IP address risk. ``ip_reputation`` has one ``IP_REPUTATION_SCHEMA`` row per known IP."""
    enriched = payments
    for lookup, key in (
        (ip_reputation, "ip_address"),
        (users.select("user_id", "country"), "user_id"),
    ):
        enriched = lookup_join(
            enriched,
            lookup,
            key,
            "left",
            spread_by="transaction_id",
            hot=HotKeys(payments, key),
        )
    return enriched.select(
        "transaction_id",
        _null_to_false(F.col("exit_node")).alias("exit_node"),
        _null_to_false(F.col("high_risk")).alias("high_risk"),
        "ip_country",
        _null_to_false(F.upper("ip_country") != F.upper("country")).alias(
            "country_mismatch"
        ),
    )


def _prepare_event_times(payments: DataFrame) -> DataFrame:
    return payments.filter(F.isnotnull("created_at")).withColumn(
        "_micros", F.unix_micros("created_at")
    )


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
