"""End-to-end pipelines: payment requests to the warehouse, and card exports to the daily report."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import utc_date
from payrisk.ml.classifiers import FOREST_DEPTH
from payrisk.ml.registry import ModelRegistry
from payrisk.operators.frames import collect_as_local_df
from payrisk.operators.ordering import with_rank
from payrisk.plans import DEFAULT_AS_OF, graph, warehouse
from payrisk.plans.card_analysis import daily_card_report
from payrisk.plans.card_intake import card_csv_bulk_load
from payrisk.plans.card_models import train_if_absent
from payrisk.plans.intake import process_payment_requests
from payrisk.plans.quality import daily_quality_report
from payrisk.session import run_concurrently
from payrisk.sources.card_table import read_training_cards
from payrisk.sources.schemas import FRAUD_EVENTS, PAYMENTS, to_ddl
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.stored import read_batches, read_or_empty, write_once, write_report
from payrisk.sources.tables import read_table, table_path
from payrisk.streaming.cards import stream_card_scoring

# Payments created from a request retain the request id.
_STORED_PAYMENTS_SCHEMA = PAYMENTS | {"request_id": "bigint"}


def requests_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Ingest new requests into the payment store and refresh the warehouse from it.

    ``store`` in ``output_dir`` can be used as the data directory of any payment job. It is seeded with a copy of the
    payments and fraud events, and the requests accepted by ``intake`` are appended to it. It is the source for the
    fact table, its rollups, the quality report and the fraud graph. After the first run, only the date range with
    new payments is reloaded.

    Returns the daily rollup with each date's added payment count, reconciliation result and fraud edge count.
    The job is idempotent: rerunning it, even after an interruption, neither loses nor duplicates rows.
    """
    output = resolve_work_dir(spark, output_dir)
    store = f"{output}/store"
    intake_dir = f"{output}/intake"

    def copy_table(name: str) -> None:
        write = write_once if name in ("payments", "fraud_events") else write_report
        write(read_table(spark, data_dir, name), table_path(store, name))

    run_concurrently(
        spark,
        [
            partial(copy_table, name)
            for name in ("fraud_events", *warehouse.FACT_SOURCES)
        ],
    )
    _append_new_payments(
        process_payment_requests(spark, data_dir, intake_dir, store_dir=store),
        intake_dir,
        store,
    )

    steps = [
        partial(_load_and_roll_up, spark, store, output),
        partial(daily_quality_report, spark, store, output, as_of),
        partial(graph.fraud_graph_merge, spark, store, output),
    ]
    daily_stats, _, fraud_graph = run_concurrently(spark, steps)

    payments = read_or_empty(
        spark, table_path(store, "payments"), to_ddl(_STORED_PAYMENTS_SCHEMA)
    )
    added_facts = warehouse.read_fact(spark, output).join(
        payments.filter("request_id IS NOT NULL"), "transaction_id", "semi"
    )
    load_report = read_or_empty(
        spark, f"{output}/load_report", warehouse.LOAD_REPORT_SCHEMA
    )
    return (
        daily_stats.join(
            _count_by_date(added_facts, "added_transactions"), "date", "left"
        )
        .join(
            load_report.selectExpr(
                "date", "extracted AS source_rows", "extracted = loaded AS reconciled"
            ),
            "date",
        )
        .join(
            _count_by_date(fraud_graph.filter("kind = 'edge'"), "fraud_edges"),
            "date",
            "left",
        )
        .fillna(0, ["added_transactions", "fraud_edges"])
    )


def cards_to_daily_report(
    spark: SparkSession,
    data_dir: str,
    csv_path: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    source: str | None = None,
    depth: int = FOREST_DEPTH,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load the card exports, score the feed into the same table, and report yesterday's purchases from it.

    If ``model_dir`` has no model yet, one is trained on the loaded rows, or on ``source`` if given. The report's
    fraud totals are based on predictions. The job is idempotent: rerunning it, even after an interruption, neither
    loses nor duplicates rows.
    """
    output = resolve_work_dir(spark, output_dir)
    registry = ModelRegistry(spark, model_dir or f"{output}/model")
    card_csv_bulk_load(spark, csv_path, output)
    train_if_absent(
        registry,
        read_training_cards(spark, data_dir, source or f"table:{output}"),
        as_of,
        depth,
    )
    stream_card_scoring(spark, data_dir, output, registry.path, as_of, files_per_batch)

    train_rows = (
        F.lit(registry.describe()["details"].get("train_rows"))
        .cast("bigint")
        .alias("train_rows")
    )
    purchase_columns = [
        "row_id",
        "trans_date_trans_time",
        "trans_num",
        "merchant",
        "category",
        "amt",
        "is_fraud",
        "prediction",
    ]
    daily_total_columns = [
        "day_transactions",
        "day_amount",
        "day_frauds",
        "day_fraud_amount",
    ]
    report = daily_card_report(spark, output, as_of, from_card_table=True)
    return report.select(
        "position", *purchase_columns, train_rows, *daily_total_columns
    )


def _load_and_roll_up(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Load and roll up the date range whose payment counts changed since the last run, and return the daily rollup."""
    daily_counts = collect_as_local_df(
        _count_by_date(read_table(spark, store, "payments"), "payments").dropna()
    )
    rolled_up_counts = read_or_empty(spark, f"{output}/rolled_up", daily_counts.schema)
    start_date, end_date = (
        daily_counts.subtract(rolled_up_counts)
        .agg(F.min("date"), F.max("date"))
        .first()
    )
    if start_date is None and not rolled_up_counts.isEmpty():
        return spark.read.parquet(f"{output}/daily_stats")
    warehouse.nightly_fact_load(spark, store, output, start_date, end_date)
    daily_stats = warehouse.nightly_rollups(
        spark, store, output, start_date, end_date, from_stored_fact=True
    )
    write_report(daily_counts, f"{output}/rolled_up")
    return daily_stats


def _count_by_date(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(utc_date("created_at").alias("date")).agg(
        F.count("*").alias(name)
    )


def _append_new_payments(processed: DataFrame, intake_dir: str, store: str) -> None:
    """Append payments not yet in the store, writing their fraud events first so an interruption cannot lose any."""
    spark = processed.sparkSession
    event_key = ["transaction_id", "rule_triggered"]
    new_payments = materialize(
        processed.join(
            read_table(spark, store, "payments"), "transaction_id", "left_anti"
        )
    )
    stored_events = read_table(spark, store, "fraud_events")
    intake_events = read_batches(
        spark, f"{intake_dir}/fraud_events", to_ddl(FRAUD_EVENTS)
    ).join(new_payments, "transaction_id", "semi")
    new_events = with_rank(
        materialize(intake_events.join(stored_events, event_key, "left_anti")),
        [],
        event_key,
        "event_id",
    )
    max_event_id = stored_events.agg(F.max("event_id")).first()[0] or 0
    events_with_ids = new_events.withColumn(
        "event_id", F.col("event_id") + max_event_id
    )
    events_with_ids.select(*FRAUD_EVENTS).write.mode("append").parquet(
        table_path(store, "fraud_events")
    )

    columns = [
        F.col(name).try_cast(data_type)
        for name, data_type in _STORED_PAYMENTS_SCHEMA.items()
    ]
    payments = (
        new_payments.withColumn("updated_at", F.col("created_at"))
        .select(*columns)
        .toDF(*_STORED_PAYMENTS_SCHEMA)
    )
    payments.write.mode("append").parquet(table_path(store, "payments"))


JOBS = (requests_to_warehouse, cards_to_daily_report)
