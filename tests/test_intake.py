import pytest

from payrisk.operators import intake
from payrisk.plans.intake import process_payment_requests
from tests.support import (
    index_by_key,
    calls_of,
    make_payment,
    collect_records,
    write_table,
    write_tables,
)

ACCOUNTS = {
    "user_profiles": [{"user_id": "u1"}],
    "merchants": [{"merchant_id": "m1"}],
    "payments": [],
}


def test_late_arriving_request_does_not_reuse_transaction_id(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ACCOUNTS)
    output_dir = str(tmp_path / "out")
    for request_id, time in enumerate(["10:15:00.9", "10:15:00.1"]):
        write_table(
            tmp_path / "data",
            "payment_requests",
            [make_payment("", f"2024-02-29 {time}", request_id=request_id)],
        )
        payments_df = process_payment_requests(spark, data_dir, output_dir)
    assert index_by_key(payments_df, "request_id", "transaction_id") == {
        0: "txn_20240229101500_u1",
        1: "txn_20240229101500_u1_2",
    }


def test_rejected_request_reserves_transaction_id_across_runs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ACCOUNTS)
    output_dir = str(tmp_path / "out")
    for amounts in ({1: "0", 2: "5", 3: "0"}, {4: "5"}):
        requests = [
            make_payment("", "2024-02-29 10:15", amount, request_id=request_id)
            for request_id, amount in amounts.items()
        ]
        write_table(tmp_path / "data", "payment_requests", requests)
        transaction_ids = index_by_key(
            process_payment_requests(spark, data_dir, output_dir),
            "request_id",
            "transaction_id",
        )
    assert transaction_ids == {
        2: "txn_20240229101500_u1_2",
        4: "txn_20240229101500_u1_4",
    }


def test_rerun_validates_only_new_requests_without_double_counting(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ACCOUNTS)
    output_dir = str(tmp_path / "out")
    requests = [make_payment("", f"2024-02-29 10:0{n}", request_id=n) for n in range(4)]
    write_table(tmp_path / "data", "payment_requests", requests[:3])
    payments_df = process_payment_requests(spark, data_dir, output_dir).drop(
        "ml_fraud_probability"
    )
    write_tables(
        tmp_path / "data",
        {"payments": collect_records(payments_df), "payment_requests": requests[3:]},
    )
    with calls_of(intake, "validate_payments") as validate_calls:
        assert (
            index_by_key(
                process_payment_requests(spark, data_dir, output_dir),
                "request_id",
                "fraud_score",
            )[3]
            == 0
        )
    assert index_by_key(validate_calls[0][0], "request_id").keys() == {3}
    assert (
        index_by_key(
            spark.read.parquet(f"{output_dir}/payments"), "request_id", "velocity_1h"
        )[3]
        == 3
    )


def test_empty_model_dir_raises(spark, small_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        process_payment_requests(spark, small_dir, model_dir=str(tmp_path))
