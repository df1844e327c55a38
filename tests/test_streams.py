"""Test that streaming results are consistent across micro-batches, mid-batch failures and restarts."""

import json
from decimal import Decimal
from random import Random

import pytest

from payrisk.operators import drift
from payrisk.sources import files
from payrisk.sources.scratch import materialize
from payrisk.sources.snapshot import Snapshot
from payrisk.streaming import payments
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_payment,
    stopped_at,
    write_table,
    write_tables,
)


def crash_before_first_commit():
    return stopped_at(
        files, "create_json", lambda spark, path, value: path.endswith("_commit.json")
    )


def test_late_request_is_scored_and_expired_counters_are_evicted(spark, tmp_path):
    accounts = {
        "user_profiles": [{"user_id": "u1", "avg_amount": Decimal(1)}],
        "merchants": [{"merchant_id": "m1"}],
    }
    data_dir = write_tables(tmp_path / "data", accounts)
    output_dir = str(tmp_path / "out")
    counters = Snapshot(spark, f"{output_dir}/counters", "user_id string, counter int")

    def process_request(request_id: int, created_at: str, amount: str) -> dict:
        write_table(
            tmp_path / "data",
            "payment_requests",
            [make_payment("", created_at, amount, request_id=request_id)],
        )
        return index_by_key(
            payments.stream_payment_scoring(spark, data_dir, output_dir),
            "request_id",
            "score",
        )

    assert process_request(1, "2024-02-10 04:00", "600") == {1: 75}
    assert process_request(2, "2024-01-01 04:00", "600") == {1: 75, 2: 76}
    assert process_request(3, "2024-02-20 12:00", "-1") == {1: 75, 2: 76}
    assert counters.read().collect() == [("u1", 2)]
    assert process_request(4, "2024-02-20 12:00", "1") == {1: 75, 2: 76, 4: 0}
    assert counters.read().isEmpty()


def test_alert_clears_at_exactly_thirty_percent_fraud_rate(spark, tmp_path):
    fraud_payments = [make_payment(f"f{n}", is_fraud=True) for n in range(3)]
    tables = {
        "user_profiles": [{"user_id": "u1"}],
        "merchants": [{"merchant_id": "m1"}],
        "payments": fraud_payments,
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")
    assert index_by_key(
        payments.stream_suspicious_hours(spark, data_dir, output_dir),
        "hour",
        "fraud_rate",
    ) == {12: 100}
    write_table(
        tmp_path / "data", "payments", [make_payment(f"p{n}") for n in range(7)]
    )
    assert payments.stream_suspicious_hours(spark, data_dir, output_dir).isEmpty()


def test_baseline_compression_avoids_shuffle_and_preserves_ks_result(spark):
    baseline_df = drift.merge_counts(
        drift.number_counts(spark.range(20_000).selectExpr("id / 7 AS x"), ["x"])
    )
    current_df = drift.number_counts(
        spark.range(-1, 9).selectExpr("id * id * id * 8.0 AS x"), ["x"]
    )
    bucketed_df = materialize(drift.in_ranges(baseline_df, size=100))
    compressed_df = drift.compress_baseline(
        bucketed_df, materialize(drift.range_totals(bucketed_df)), current_df
    )
    assert (
        "hashpartitioning"
        not in compressed_df._jdf.queryExecution().executedPlan().toString()
        and compressed_df.count() < 1_200
    )
    assert_same_rows(
        drift.kolmogorov_smirnov(compressed_df, current_df),
        drift.kolmogorov_smirnov(baseline_df, current_df),
    )


def is_double_encoded_json_object(body: str | None) -> bool:
    try:
        return isinstance(json.loads(json.loads(body)), dict)
    except (TypeError, ValueError):
        return False
