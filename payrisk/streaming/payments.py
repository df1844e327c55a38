"""Streaming jobs for payment requests and stored payments."""

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import rollups
from payrisk.operators.fact import FACT_SCHEMA, payment_fact
from payrisk.operators.intake import validate_payments
from payrisk.operators.payment_events import route_events
from payrisk.plans.decision_log import ALLOWED_LATENESS_HOURS, DecisionLog, Period
from payrisk.plans.warehouse import category_summary, merge_category_batch
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.sizes import broadcast_if_small, fits_broadcast
from payrisk.sources.snapshot import Snapshot
from payrisk.sources.stored import read_or_empty
from payrisk.sources.tables import read_tables, stream_table
from payrisk.streaming import run_batches, run_stream

DECISIONS_SCHEMA = {
    "request_id": "bigint",
    "user_id": "string",
    "velocity_1h": "bigint",
    "base_risk": "int",
    "score": "int",
    "flagged": "boolean",
    "status": "string",
}
HOURLY_COUNTS_SCHEMA = "date date, hour int, total_transactions bigint, fraud_transactions bigint, fraud_rate decimal(5,2)"


def stream_payment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: str | None = None,
    late_hours: float = ALLOWED_LATENESS_HOURS,
) -> DataFrame:
    """Score each valid payment request once, keeping per-user activity and counters as state across micro-batches.

    Requests that arrive in event-time order get the same decisions as in a single batch run. A late request is
    scored against the current state, and earlier decisions are never revised. An expired counter is retained for
    another ``late_hours``; a request that arrives after that starts from 0.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    columns = DECISIONS_SCHEMA | {"created_at": "timestamp"}
    log = DecisionLog(
        spark,
        f"{work_dir}/decisions",
        columns,
        f"{work_dir}/counters",
        late_hours=late_hours,
    )

    def score_batch(requests: DataFrame, batch: int) -> None:
        if batch < log.next_batch():
            return
        users, merchants = _read_batch_accounts(requests, data_dir)
        period = Period.around(requests)
        accepted_df = validate_payments(requests, users, merchants).filter("accepted")
        unscored_df = accepted_df.join(log.read(period), "request_id", "left_anti")
        new_requests = materialize(
            unscored_df.select("request_id", "user_id", "amount", "created_at")
        )
        log.commit(
            log.append(log.decide(new_requests, users, period), period, batch), batch
        )

    requests = stream_table(spark, data_dir, "payment_requests", files_per_batch)
    run_batches(requests.writeStream, score_batch, work_dir, "payment_scoring", follow)
    return log.read().select(*DECISIONS_SCHEMA)


def stream_route_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Publish each payment exactly once as a keyed JSON message to ``messages``, partitioned by topic."""
    work_dir = resolve_work_dir(spark, output_dir)
    messages = route_events(stream_table(spark, data_dir, "payments", files_per_batch))
    writer = (
        messages.writeStream.format("parquet")
        .partitionBy("topic")
        .option("path", f"{work_dir}/messages")
    )
    run_stream(writer, work_dir, "route_events", follow)
    published_df = read_or_empty(spark, f"{work_dir}/messages", messages.schema)
    return published_df.selectExpr(
        "key AS message_key", "topic", "value AS message_value"
    )


def stream_category_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Incrementally update the daily totals per merchant category as payments arrive."""
    work_dir = resolve_work_dir(spark, output_dir)
    summary = category_summary(spark, work_dir)

    def merge_batch(payments: DataFrame, batch: int) -> None:
        merge_category_batch(
            summary,
            payment_fact(payments, *_read_batch_accounts(payments, data_dir)),
            batch,
        )

    run_batches(
        _stream_payment_facts(spark, data_dir, files_per_batch).writeStream,
        merge_batch,
        work_dir,
        "category_stats",
        follow,
    )
    return summary.read()


def stream_suspicious_hours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Maintain alerts for hours with a suspicious fraud rate, retracting those that later payments clear."""
    work_dir = resolve_work_dir(spark, output_dir)
    counts, alerts = (
        Snapshot(spark, f"{work_dir}/{name}", HOURLY_COUNTS_SCHEMA)
        for name in ("hour_counts", "hour_alerts")
    )

    def merge_batch(payments: DataFrame, batch: int) -> None:
        new_counts = rollups.hourly_patterns(
            payment_fact(payments, *_read_batch_accounts(payments, data_dir))
        )
        counts.merge(
            batch,
            lambda existing_df: rollups.merge_rollups(
                existing_df, new_counts, ["date", "hour"]
            ),
        )
        alerts.merge(batch, lambda _: rollups.filter_suspicious_hours(counts.read()))

    run_batches(
        _stream_payment_facts(spark, data_dir, files_per_batch).writeStream,
        merge_batch,
        work_dir,
        "suspicious_hours",
        follow,
    )
    return alerts.read()


def _stream_payment_facts(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream only the payments' fact columns, since Spark cannot prune columns from inside ``foreachBatch``."""
    payments = stream_table(spark, data_dir, "payments", files_per_batch)
    return payments.select(*[name for name in payments.columns if name in FACT_SCHEMA])


def _read_batch_accounts(batch: DataFrame, data_dir: str) -> list[DataFrame]:
    """Reload users and merchants for a micro-batch. A large table is filtered to the batch's keys in one scan."""

    def filter_to_batch_keys(accounts: DataFrame, join_key: str) -> DataFrame:
        if fits_broadcast(accounts):
            return accounts
        return materialize(
            accounts.join(
                broadcast_if_small(batch.select(join_key).distinct()),
                join_key,
                "left_semi",
            )
        )

    users, merchants = read_tables(
        batch.sparkSession, data_dir, "user_profiles", "merchants"
    )
    return [
        filter_to_batch_keys(
            users.select("user_id", "country", "avg_amount", "total_transactions"),
            "user_id",
        ),
        filter_to_batch_keys(
            merchants.select("merchant_id", "category"), "merchant_id"
        ),
    ]


JOBS = (
    stream_payment_scoring,
    stream_route_events,
    stream_category_stats,
    stream_suspicious_hours,
)
