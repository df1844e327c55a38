"""Streaming jobs for the raw card feed. Feed files must arrive in ``message_id`` order."""

from datetime import date, datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import strip
from payrisk.functions.times import utc_date
from payrisk.ml.model import predict_cards
from payrisk.operators import drift
from payrisk.operators.card_features import with_features
from payrisk.operators.frames import union_by_name
from payrisk.operators.ordering import first_per_key
from payrisk.plans import DEFAULT_AS_OF
from payrisk.plans.card_models import serving_model
from payrisk.session import ROCKSDB_STATE_SETTINGS, default_settings, run_concurrently
from payrisk.sources import card_feed
from payrisk.sources.card_csv import export_scored_csv
from payrisk.sources.card_table import CardTable
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.snapshot import Snapshot
from payrisk.sources.stored import (
    build_once,
    read_batches,
    read_dated_batches,
    write_batch,
    write_dated_batch,
    write_once,
)
from payrisk.sources.tables import read_table, stream_table
from payrisk.streaming import run_batches

FIRST_OCCURRENCES_SCHEMA = (
    "trans_num string, message_id bigint, position int, received_at timestamp"
)
SCORED_COLUMNS = (
    "trans_num",
    *card_feed.FEED_ORDER,
    "trans_date_trans_time",
    "cc_num",
    "category",
    "amt",
    "is_fraud",
)
ALERT_COLUMNS = ("trans_num", "trans_date_trans_time", "category", "amt")
DRIFT_REPORT_SCHEMA = "date date, feature string, method string, current_rows bigint, statistic double, drifted boolean"

# Maps each method to (features, value count function, test function, test statistic column).
_DRIFT_METHODS = {
    "ks": (
        drift.DRIFT_NUMERIC_FEATURES,
        drift.number_counts,
        drift.kolmogorov_smirnov,
        "ks_statistic",
    ),
    "psi": (
        drift.DRIFT_CATEGORICAL_FEATURES,
        drift.text_counts,
        drift.population_stability,
        "psi",
    ),
}
# A drift test uses one column per day, so a long backlog is processed in chunks.
_DAYS_PER_TEST = 20


def first_copies(records: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``trans_num``, keeping the first occurrence. Needs update mode; state never expires.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. The aggregation keeps the earliest
    in feed order, and the batch timestamps distinguish new keys from those seen in an earlier batch.
    """
    return (
        records.filter(F.isnotnull("trans_num"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("trans_num")
        .agg(
            F.min(F.struct(*card_feed.FEED_ORDER, "received_at")).alias("earliest"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("trans_num", "earliest.*")
    )


def stream_card_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Deduplicate the feed and append the first occurrence of each purchase to ``first_copies``."""
    work_dir = resolve_work_dir(spark, output_dir)
    path = f"{work_dir}/first_copies"
    records = card_feed.feed_records(
        stream_table(spark, data_dir, "card_feed", files_per_batch)
    )
    writer = first_copies(
        records.withColumn("trans_num", strip("trans_num"))
    ).writeStream.outputMode("update")
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        run_batches(
            writer,
            lambda df, batch_id: write_batch(df, path, batch_id),
            work_dir,
            "card_dedup",
            follow,
        )
    return read_batches(spark, path, FIRST_OCCURRENCES_SCHEMA)


def stream_card_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Archive, decode, validate and score the feed, store the deduplicated purchases, and raise fraud alerts.

    Writes ``archive``, ``undecodable_messages``, ``invalid_records``, ``scored_csv`` and ``alerts``. Purchases are
    appended to the ``cards`` table with their ``prediction``, and those added by the stream are returned. Uses the
    latest model in ``model_dir``; if that is not given, a model is trained on the card history on the first run.

    Seen ``trans_num`` keys are held in streaming state, so a micro-batch never scans the table. Keys loaded into
    the table by batch jobs are read into that state once.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    table = CardTable(spark, work_dir)
    is_alert = F.col("prediction") == 1
    model = serving_model(
        spark, data_dir, model_dir, as_of, own_dir=f"{work_dir}/model"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = materialize(batch_df)
        messages = input_df.filter(F.isnull("new_number")).drop("new_number")
        records, undecodable_df = card_feed.checked_once(messages)
        scored_df = materialize(
            predict_cards(card_feed.valid_purchases(records), model, as_of)
        )

        def store_and_alert() -> None:
            deduped_df = first_per_key(scored_df, ["trans_num"], card_feed.FEED_ORDER)
            new_df = deduped_df.join(
                input_df.select(F.col("new_number").alias("trans_num")),
                "trans_num",
                "left_semi",
            )
            alerts = table.add_batch(new_df, batch_id).filter(is_alert)
            write_batch(alerts.select(*ALERT_COLUMNS), f"{work_dir}/alerts", batch_id)

        sinks = [
            store_and_alert,
            partial(
                card_feed.archive_raw_json, messages, f"{work_dir}/archive", batch_id
            ),
            partial(
                write_batch,
                undecodable_df,
                f"{work_dir}/undecodable_messages",
                batch_id,
            ),
            partial(
                write_batch,
                records.filter("NOT valid"),
                f"{work_dir}/invalid_records",
                batch_id,
            ),
            partial(export_scored_csv, scored_df, f"{work_dir}/scored_csv", batch_id),
        ]
        run_concurrently(spark, sinks)

    feed = stream_table(spark, data_dir, "card_feed", files_per_batch)
    # Batch-loaded purchases have a null message_id, which sorts first, so they count as the first occurrence.
    first_occurrences = first_copies(
        union_by_name([card_feed.feed_purchases(feed), table.loaded_numbers()])
    )
    new_keys = first_occurrences.filter(F.isnotnull("message_id")).select(
        F.col("trans_num").alias("new_number")
    )
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        run_batches(
            union_by_name([feed, new_keys]).writeStream.outputMode("update"),
            score_batch,
            work_dir,
            "card_scoring",
            follow,
        )
    return (
        table.read()
        .filter("batch >= 0")
        .select(*SCORED_COLUMNS, "prediction", is_alert.alias("alert"))
    )


def stream_feed_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    files_per_batch: int | None = None,
    follow: str | None = None,
) -> DataFrame:
    """Maintain a daily drift report comparing valid feed records with the card history baseline.

    Baseline values are counted and bucketed into ranges once, on the first run. Each micro-batch appends its value
    counts by day. Only the affected days are retested, against the ranges that their values fall into.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    report = Snapshot(spark, f"{work_dir}/drift_report", DRIFT_REPORT_SCHEMA)
    history = with_features(read_table(spark, data_dir, "card_history"), as_of)

    def get_baseline(method: str, current_counts: DataFrame) -> DataFrame:
        features, count_fn, _, _ = _DRIFT_METHODS[method]
        counts = write_once(
            drift.merge_counts(count_fn(history, features)),
            f"{work_dir}/{method}_baseline_counts",
        )
        if method != "ks":
            return counts
        bucketed_counts = build_once(
            spark, partial(drift.in_ranges, counts), f"{work_dir}/ks_baseline_ranges"
        )
        totals = write_once(
            drift.range_totals(bucketed_counts), f"{work_dir}/ks_baseline_totals"
        )
        return drift.compress_baseline(bucketed_counts, totals, current_counts)

    def recompute_drift(
        method: str, purchases: DataFrame, days: list[date], batch_id: int
    ) -> DataFrame:
        features, count_fn, test_fn, statistic_column = _DRIFT_METHODS[method]
        new_counts = drift.merge_counts(count_fn(purchases, features, ["date"]))
        path = f"{work_dir}/{method}_feed_counts"
        write_dated_batch(new_counts, path, "date", batch_id)
        chunk_counts = {
            chunk: read_dated_batches(spark, path, new_counts.schema, chunk)
            for chunk in batched(days, _DAYS_PER_TEST)
        }
        results = union_by_name(
            test_fn(get_baseline(method, counts), counts, chunk)
            for chunk, counts in chunk_counts.items()
        )
        columns = {"method": F.lit(method), "statistic": F.col(statistic_column)}
        return results.withColumns(columns).select(
            "date", "feature", "method", "current_rows", "statistic", "drifted"
        )

    def update_report(messages: DataFrame, batch_id: int) -> None:
        purchases = materialize(
            with_features(card_feed.feed_purchases(messages), as_of).select(
                utc_date("received_at").alias("date"),
                *drift.DRIFT_NUMERIC_FEATURES,
                *drift.DRIFT_CATEGORICAL_FEATURES,
            )
        )
        if days := [day for (day,) in purchases.select("date").distinct().collect()]:
            results = run_concurrently(
                spark,
                [
                    partial(recompute_drift, method, purchases, days, batch_id)
                    for method in _DRIFT_METHODS
                ],
            )
            report.merge(
                batch_id,
                lambda existing_df: union_by_name(
                    [existing_df.filter(~F.col("date").isin(days)), *results]
                ),
            )

    messages = stream_table(spark, data_dir, "card_feed", files_per_batch)
    run_batches(messages.writeStream, update_report, work_dir, "feed_drift", follow)
    return report.read()


JOBS = (stream_card_dedup, stream_card_scoring, stream_feed_drift)
