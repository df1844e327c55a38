"""Data quality checks for the payment store.

Checks never raise. Each returns a row with ``check_name``, ``severity``, the ``violations`` count and a
``passed`` flag, so one failure does not mask another. ``tables`` maps table names to DataFrames.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.times import as_utc, timestamp_literal
from payrisk.operators.frames import union_by_name
from payrisk.operators.intake import CURRENCIES
from payrisk.operators.scoring import DEFAULT_POLICY

Tables = Mapping[str, DataFrame]

# Allowed values for the store's status and severity columns.
PAYMENT_STATUSES = ("pending", "succeeded", "failed", "refunded", "disputed")
REFUND_STATUSES = ("pending", "succeeded", "failed", "cancelled")
SEVERITIES = ("low", "medium", "high", "critical")

REQUIRED_COLUMNS = {
    "payments": ("user_id", "merchant_id", "amount", "created_at"),
    "user_profiles": ("user_id", "email"),
    "merchants": ("merchant_id",),
}
UNIQUE_COLUMNS = {
    "user_profiles": ("user_id", "email"),
    "merchants": ("merchant_id",),
    "payments": ("transaction_id",),
    "fraud_events": ("event_id",),
    "refunds": ("refund_id",),
    "disputes": ("transaction_id",),
}
FRAUD_RATE_LIMIT_PERCENT = 20
FRAUD_RATE_PERIOD = timedelta(days=30)


@dataclass(frozen=True)
class Check:
    """A check evaluated in a single scan of one table. ``violations`` is an aggregate expression."""

    name: str
    table: str
    violations: Column
    severity: str = "error"


def run_checks(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Run the checks with a single scan of each table."""
    exprs_by_table: dict[str, list[Column]] = {}
    for check in checks:
        result_expr = F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.violations.cast("bigint").alias("violations"),
        )
        exprs_by_table.setdefault(check.table, []).append(result_expr)
    results = (
        tables[table].agg(F.array(*exprs).alias("found"))
        for table, exprs in exprs_by_table.items()
    )
    return _add_passed_flag(union_by_name(results).select(F.inline("found")))


def check_nulls(tables: Tables) -> DataFrame:
    """Count nulls in the ``REQUIRED_COLUMNS``."""
    return run_checks(tables, _build_null_checks())


def check_domains(payments: DataFrame) -> DataFrame:
    """Count payments with an invalid amount, score, currency or status."""
    return run_checks({"payments": payments}, _build_domain_checks())


def check_business_rules(payments: DataFrame, as_of: datetime) -> DataFrame:
    """Warn about fraudulent payments that scored low or succeeded, and about a high recent fraud rate."""
    return run_checks({"payments": payments}, _build_business_checks(as_of))


def check_orphans(tables: Tables) -> DataFrame:
    """Count payments with no matching user or merchant, and fraud events with no matching payment."""
    return union_by_name(
        [
            _check_foreign_key(
                "orphan_user", tables["payments"], tables["user_profiles"], "user_id"
            ),
            _check_foreign_key(
                "orphan_merchant",
                tables["payments"],
                tables["merchants"],
                "merchant_id",
            ),
            _check_foreign_key(
                "orphan_event",
                tables["fraud_events"],
                tables["payments"],
                "transaction_id",
            ),
        ]
    )


def quality_report(tables: Tables, as_of: datetime) -> DataFrame:
    """Run all daily checks and add an ``overall`` row that fails on errors but not on warnings."""
    results = run_checks(
        tables,
        [
            *_build_null_checks(),
            *_build_domain_checks(),
            *_build_business_checks(as_of),
        ],
    )
    rollup_names = F.array_compact(
        F.array("check_name", F.when(F.col("severity") == "error", "overall"))
    )
    return _add_passed_flag(
        results.union(check_orphans(tables))
        .withColumn("check_name", F.explode(rollup_names))
        .groupBy("check_name", "severity")
        .agg(F.sum("violations").alias("violations"))
    )


def check_constraints(tables: Tables) -> DataFrame:
    """Check the unique, domain and foreign key constraints that a database enforces but exported files do not."""
    uniqueness_checks = [
        Check(
            f"unique_{table}_{column}",
            table,
            F.count(column) - F.count_distinct(column),
        )
        for table, columns in UNIQUE_COLUMNS.items()
        for column in columns
    ]
    negative_count = F.count_if(F.col("amount") < 0)
    domain_checks = [
        Check("negative_payment", "payments", negative_count),
        Check(
            "bad_severity",
            "fraud_events",
            _count_invalid_values("severity", SEVERITIES),
        ),
        Check(
            "bad_refund_status",
            "refunds",
            _count_invalid_values("status", REFUND_STATUSES),
        ),
        Check("negative_refund", "refunds", negative_count),
    ]
    orphan_refunds = _check_foreign_key(
        "orphan_refund", tables["refunds"], tables["payments"], "transaction_id"
    )
    return run_checks(tables, [*uniqueness_checks, *domain_checks]).union(
        orphan_refunds
    )


def _build_null_checks() -> list[Check]:
    return [
        Check(f"null_{table}_{column}", table, F.count_if(F.isnull(column)))
        for table, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]


def _build_domain_checks() -> list[Check]:
    violations = {
        "bad_amount": F.count_if(F.col("amount") <= 0),
        "bad_score": F.count_if(~F.col("fraud_score").between(0, 100)),
        "bad_currency": _count_invalid_values("currency", CURRENCIES),
        "bad_status": _count_invalid_values("status", PAYMENT_STATUSES),
    }
    return [Check(name, "payments", expr) for name, expr in violations.items()]


def _build_business_checks(as_of: datetime) -> list[Check]:
    is_fraud = F.col("is_fraud")
    is_recent = F.col("created_at") >= timestamp_literal(
        as_utc(as_of) - FRAUD_RATE_PERIOD
    )
    violations = {
        "fraud_low_score": F.count_if(
            is_fraud & (F.col("fraud_score") < DEFAULT_POLICY.flag_score)
        ),
        "fraud_succeeded": F.count_if(is_fraud & (F.col("status") == "succeeded")),
        "high_fraud_rate": F.count_if(is_recent & is_fraud) * 100
        > F.count_if(is_recent) * FRAUD_RATE_LIMIT_PERCENT,
    }
    return [
        Check(name, "payments", expr, "warning") for name, expr in violations.items()
    ]


def _check_foreign_key(
    name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    # Pre-aggregate by key to avoid join skew: each hot key becomes a single row.
    key_counts = child_df.filter(F.isnotnull(key)).groupBy(key).count()
    joined = key_counts.join(
        parent_df.select(key, F.lit(True).alias("known")), key, "left"
    )
    violations = F.coalesce(F.sum(F.when(F.isnull("known"), F.col("count"))), F.lit(0))
    return run_checks({"children": joined}, [Check(name, "children", violations)])


def _count_invalid_values(column: str, allowed: Iterable[str]) -> Column:
    return F.count_if(~F.col(column).isin(*allowed))


def _add_passed_flag(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("violations") == 0)
