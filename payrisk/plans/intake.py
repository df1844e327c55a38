"""Jobs that ingest raw payment requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.ml.registry import ModelRegistry
from payrisk.operators import intake, payment_events
from payrisk.operators.graph import fraud_edges
from payrisk.plans.decision_log import ALLOWED_LATENESS_HOURS, DecisionLog, Period
from payrisk.plans.payment_model import train_payment_model
from payrisk.session import run_concurrently
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.sizes import broadcast_if_small
from payrisk.sources.stored import read_batches, write_batch
from payrisk.sources.tables import read_table, read_tables

PROCESSED_PAYMENTS_SCHEMA = {
    "request_id": "bigint",
    "transaction_id": "string",
    "user_id": "string",
    "merchant_id": "string",
    "amount": "decimal(15,2)",
    "currency": "string",
    "status": "string",
    "payment_method": "string",
    "card_last4": "string",
    "is_fraud": "boolean",
    "fraud_score": "int",
    "ml_fraud_probability": "double",
    "ip_address": "string",
    "device_type": "string",
    "created_at": "timestamp",
}
_INTERNAL_FIELDS = {"ordinal": "int", "velocity_1h": "bigint", "base_risk": "int"}
_ISSUED_IDS_SCHEMA = (
    "request_id bigint, user_id string, created_at timestamp, ordinal int"
)
_COLUMN_RENAMES = {
    "flagged": "is_fraud",
    "score": "fraud_score",
    "probability": "ml_fraud_probability",
}


def validate_payment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the request schema and the known accounts, listing all its errors."""
    tables = read_tables(
        spark, data_dir, "payment_requests", "user_profiles", "merchants"
    )
    return intake.validate_payments(*tables).select(
        "request_id", "currency", "device_type", "errors", "accepted"
    )


def assign_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a payment id to each request with a ``user_id``, adding an ordinal suffix to same-second collisions."""
    requests = read_table(spark, data_dir, "payment_requests").filter(
        F.isnotnull("user_id")
    )
    distinct_requests = requests.select(
        "request_id", "created_at", "user_id"
    ).distinct()
    return intake.assign_payment_ids(distinct_requests, skewed_like=requests).select(
        "request_id", "transaction_id", "ordinal"
    )


def process_payment_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    late_hours: float = ALLOWED_LATENESS_HOURS,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate new requests, assign their ids, score and decide them, and return the full stored payment table.

    Each run processes only the requests that no earlier run has seen and appends one batch to these tables:
    ``payments``, ``quarantine`` (rejected requests with their errors), ``fraud_events``, ``documents``,
    ``audit``, ``messages`` (partitioned by topic) and ``fraud_edges``. If ``model_dir`` is set, its latest model
    scores the requests instead of the fallback rules. If a request arrives more than ``late_hours`` late, its user's
    counter may already be evicted. Payment history is read from ``store_dir``, which defaults to ``data_dir``.

    Rejected requests also consume an id, so the ids match those from :func:`assign_payment_ids`.
    """
    return _ingest_requests(
        spark, data_dir, output_dir, model_dir, late_hours, store_dir
    ).select(*PROCESSED_PAYMENTS_SCHEMA)


def process_payment_requests_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Ingest new requests, scoring them with the saved payment model, and return the payments with ``velocity_1h``.

    Writes the same tables as :func:`process_payment_requests`. If ``model_dir`` is not set, the model is trained on
    the stored payments during the first run and saved in ``output_dir``.
    """
    output = resolve_work_dir(spark, output_dir)
    if (
        model_dir is None
        and (registry := ModelRegistry(spark, f"{output}/model")).is_empty()
    ):
        train_payment_model(spark, data_dir, registry.path)
    return _ingest_requests(
        spark, data_dir, output, model_dir or f"{output}/model"
    ).select(*PROCESSED_PAYMENTS_SCHEMA, "velocity_1h")


def _ingest_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_dir: str | None,
    late_hours: float = ALLOWED_LATENESS_HOURS,
    store_dir: str | None = None,
) -> DataFrame:
    output = resolve_work_dir(spark, output_dir)
    columns = PROCESSED_PAYMENTS_SCHEMA | _INTERNAL_FIELDS
    model = ModelRegistry(spark, model_dir).load() if model_dir else None
    requests, users, merchants = read_tables(
        spark, data_dir, "payment_requests", "user_profiles", "merchants"
    )
    decision_log = DecisionLog(
        spark,
        f"{output}/payments",
        columns,
        f"{output}/counters",
        late_hours=late_hours,
    )
    batch = decision_log.next_batch()

    rejected = read_batches(
        spark, f"{output}/quarantine", _ISSUED_IDS_SCHEMA, before=batch
    )
    new_requests = (
        _filter_new_requests(
            requests,
            decision_log.read()
            .select("request_id")
            .union(rejected.select("request_id")),
        )
        if batch
        else requests
    )
    if new_requests.isEmpty():
        return decision_log.read()
    period = Period.around(new_requests)
    issued_ids = (
        decision_log.read(period)
        .select(*rejected.columns)
        .union(rejected.filter(period.holds))
        if batch
        else None
    )
    validated = materialize(
        intake.assign_payment_ids(
            intake.validate_payments(new_requests, users, merchants),
            issued_ids,
            new_requests,
        )
    )

    history = read_table(spark, store_dir or data_dir, "payments")
    decisions = decision_log.decide(
        validated.filter("accepted").drop("errors", "accepted"),
        users,
        period,
        history,
        model,
    )
    payments = decision_log.append(
        decisions.withColumnsRenamed(_COLUMN_RENAMES), period, batch
    )
    _write_side_outputs(
        payments, validated.filter("NOT accepted").drop("accepted"), output, batch
    )
    decision_log.commit(payments.withColumnRenamed("is_fraud", "flagged"), batch)
    return decision_log.read()


def _filter_new_requests(requests: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Return the requests whose id is not in ``seen_ids``.

    The anti join uses only ids. A small set of new ids is broadcast, which avoids shuffling the full requests.
    """
    new_ids = materialize(
        requests.select("request_id")
        .distinct()
        .join(seen_ids, "request_id", "left_anti")
    )
    return materialize(
        requests.join(broadcast_if_small(new_ids), "request_id", "left_semi")
    )


def _write_side_outputs(
    payments: DataFrame, rejected: DataFrame, output_dir: str, batch: int
) -> None:
    def make_sink(
        table_name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: tuple[str, ...] = (),
    ) -> partial:
        return partial(
            write_batch,
            df,
            f"{output_dir}/{table_name}",
            batch,
            file_format,
            partition_by,
        )

    sinks = [
        make_sink("quarantine", rejected),
        make_sink("fraud_events", payment_events.emit_fraud_events(payments)),
        make_sink(
            "documents",
            payment_events.build_payment_documents(payments).select("document"),
            "text",
        ),
        make_sink("audit", payment_events.build_audit_log(payments)),
        make_sink(
            "messages", payment_events.route_events(payments), partition_by=("topic",)
        ),
        make_sink("fraud_edges", fraud_edges(payments)),
    ]
    run_concurrently(payments.sparkSession, sinks)


JOBS = (
    validate_payment_requests,
    assign_payment_ids,
    process_payment_requests,
    process_payment_requests_with_model,
)
