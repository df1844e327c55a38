"""Input table schemas, as mappings from column name to Spark type."""

from collections.abc import Mapping

USER_PROFILES = {
    "user_id": "string",
    "email": "string",
    "name": "string",
    "country": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "total_transactions": "int",
    "avg_amount": "decimal(15,2)",
    "is_active": "boolean",
}

MERCHANTS = {
    "merchant_id": "string",
    "name": "string",
    "category": "string",
    "country": "string",
    "risk_score": "int",
    "created_at": "timestamp",
    "is_active": "boolean",
}

PAYMENTS = {
    "transaction_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "status": "string",
    "payment_method": "string",
    "card_last4": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "ip_address": "string",
    "device_type": "string",
    "is_fraud": "boolean",
    "fraud_score": "int",
    "ml_fraud_probability": "decimal(5,4)",
}

FRAUD_EVENTS = {
    "event_id": "bigint",
    "transaction_id": "string",
    "rule_triggered": "string",
    "severity": "string",
    "score_contribution": "int",
    "details": "string",
    "created_at": "timestamp",
}

REFUNDS = {
    "refund_id": "string",
    "transaction_id": "string",
    "amount": "decimal(15,2)",
    "reason": "string",
    "status": "string",
    "created_at": "timestamp",
    "processed_at": "timestamp",
}

DISPUTES = {
    "dispute_id": "string",
    "transaction_id": "string",
    "user_id": "string",
    "reason": "string",
    "status": "string",
    "amount": "double",
    "evidence": "string",
    "created_at": "timestamp",
}

PRODUCT_CATALOG = {
    "catalog_id": "string",
    "merchant_id": "string",
    "products": "array<struct<sku:string,name:string,price:double,category:string>>",
}

PAYMENT_REQUESTS = {
    "request_id": "bigint",
    "created_at": "timestamp",
    "user_id": "string",
    "merchant_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "payment_method": "string",
    "card_last4": "string",
    "ip_address": "string",
    "device_type": "string",
}

CARD_HISTORY = {
    "row_id": "bigint",
    "trans_date_trans_time": "timestamp",
    "cc_num": "bigint",
    "merchant": "string",
    "category": "string",
    "amt": "double",
    "first": "string",
    "last": "string",
    "gender": "string",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip": "int",
    "lat": "double",
    "long": "double",
    "city_pop": "int",
    "job": "string",
    "dob": "string",
    "trans_num": "string",
    "unix_time": "bigint",
    "merch_lat": "double",
    "merch_long": "double",
    "is_fraud": "int",
}

CARD_FEED = {"message_id": "bigint", "received_at": "timestamp", "body": "string"}

TEST_RUNS = {
    "run_id": "bigint",
    "git_commit_hash": "string",
    "git_branch": "string",
    "ci_run_id": "string",
    "environment": "string",
    "total_tests": "int",
    "passed_tests": "int",
    "failed_tests": "int",
    "skipped_tests": "int",
    "started_at": "timestamp",
    "created_by": "string",
}

TEST_RESULTS = {
    "log_id": "bigint",
    "run_id": "bigint",
    "test_name": "string",
    "test_file": "string",
    "status": "string",
    "duration_s": "double",
    "failure_text": "string",
    "model_accuracy": "double",
    "git_commit_hash": "string",
    "created_at": "timestamp",
}

TABLES = {
    "user_profiles": USER_PROFILES,
    "merchants": MERCHANTS,
    "payments": PAYMENTS,
    "fraud_events": FRAUD_EVENTS,
    "refunds": REFUNDS,
    "disputes": DISPUTES,
    "product_catalog": PRODUCT_CATALOG,
    "payment_requests": PAYMENT_REQUESTS,
    "card_history": CARD_HISTORY,
    "card_feed": CARD_FEED,
    "test_runs": TEST_RUNS,
    "test_results": TEST_RESULTS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
