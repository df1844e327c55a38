"""Nightly jobs that refresh the analytics tables.

The jobs share one output directory containing ``fact``, its ``load_report``, the rollups and ``fact_compacted``.
"""

import logging
from bisect import bisect
from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import DayRange, utc_date, utc_midnight
from payrisk.operators import rollups
from payrisk.operators.fact import FACT_SCHEMA, payment_fact, reconcile_counts
from payrisk.operators.frames import collect_as_local_df, union_by_name
from payrisk.session import run_concurrently
from payrisk.sources import files
from payrisk.sources.compaction import (
    compact_day_partitions,
    compact_table,
    list_up_to_date_months,
    mark_outdated,
)
from payrisk.sources.schemas import to_ddl
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.snapshot import Snapshot
from payrisk.sources.stored import (
    finish_replacement,
    read_or_empty,
    replace_day_partitions,
    replace_day_rows,
    write_report,
)
from payrisk.sources.tables import read_table, read_tables, create_local_df

FACT_SOURCES = ("payments", "user_profiles", "merchants")
FACT_ORDER = ("created_at", "transaction_id")
LOAD_REPORT_SCHEMA = "date date, extracted bigint, loaded bigint, status string"
CATEGORY_SUMMARY_SCHEMA = (
    "date date, merchant_category string, total_transactions bigint, fraud_transactions bigint, "
    "total_amount decimal(38,2), avg_amount decimal(15,2)"
)
_CATEGORY_BATCH_SCHEMA = f"{CATEGORY_SUMMARY_SCHEMA}, batch date, checksum string"

_log = logging.getLogger(__name__)


def read_fact(
    spark: SparkSession, output_dir: str, days: DayRange = DayRange()
) -> DataFrame:
    """Read the fact rows for ``days``, using a month's compacted files when they are up to date.

    Partitions outside the range are pruned.
    """
    compacted_months = list_up_to_date_months(spark, f"{output_dir}/fact_compacted")
    months = [
        month
        for month in files.list_matching_names(spark, f"{output_dir}/fact/month=*")
        if _overlaps(month, days)
    ]
    dfs = [create_local_df(spark, [], to_ddl(FACT_SCHEMA))]
    if uncompacted_paths := [
        f"{output_dir}/fact/{month}"
        for month in months
        if month not in compacted_months
    ]:
        reader = spark.read.schema(
            to_ddl(FACT_SCHEMA | {"month": "string", "date": "date"})
        )
        uncompacted_df = reader.option("basePath", f"{output_dir}/fact").parquet(
            *uncompacted_paths
        )
        dfs.append(
            uncompacted_df.filter(days.covers(utc_midnight("date"))).select(
                *FACT_SCHEMA
            )
        )
    if compacted_paths := [
        f"{output_dir}/fact_compacted/{month}"
        for month in months
        if month in compacted_months
    ]:
        dfs.append(
            spark.read.schema(to_ddl(FACT_SCHEMA))
            .parquet(*compacted_paths)
            .filter(days.covers("created_at"))
        )
    return union_by_name(dfs)


def load_fact(fact: DataFrame, output_dir: str, days: DayRange = DayRange()) -> None:
    """Overwrite the partitions for ``days`` with ``fact``, partitioned by month and date and sorted by time."""
    spark = fact.sparkSession
    compacted_path = f"{output_dir}/fact_compacted"
    for month in list_up_to_date_months(spark, compacted_path):
        if _overlaps(month, days):
            mark_outdated(spark, compacted_path, month)
    replace_day_partitions(
        fact.withColumn("date", utc_date("created_at")),
        f"{output_dir}/fact",
        days,
        FACT_ORDER,
    )


def nightly_fact_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
    last_day: date | None = None,
    resume: bool = False,
    days_at_once: int | None = None,
) -> DataFrame:
    """Load a day, a date range or the full history into the fact table, reconcile it, and return the table.

    Reloading a day overwrites its partition. ``load_report`` records source and loaded row counts per day; a day
    with mismatched counts is marked as failed but is not rolled back. Use ``days_at_once`` to split a long backfill
    into chunks. After an interruption, ``resume`` loads only the days in the range that are missing from the report.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    days = DayRange.of(day, last_day)
    payments, users, merchants = read_tables(spark, data_dir, *FACT_SOURCES)
    loaded_days = (
        _read_reported_days(spark, f"{work_dir}/load_report", days) if resume else set()
    )
    for chunk in (
        _chunk_pending_days(payments, days, loaded_days, days_at_once)
        if loaded_days or days_at_once
        else [days]
    ):
        load_fact(payment_fact(payments, users, merchants, chunk), work_dir, chunk)
        _write_load_report(payments, work_dir, chunk)
    return read_fact(spark, work_dir)


def nightly_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
    last_day: date | None = None,
    from_stored_fact: bool = False,
) -> DataFrame:
    """Rebuild the daily, merchant, user and hourly rollups for a date range, and return the stored daily rollup.

    Hours with a suspicious fraud rate are written to ``suspicious_hours``. Fact rows are derived from the source
    tables, or read from the output of :func:`nightly_fact_load` if ``from_stored_fact`` is set.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    days = DayRange.of(day, last_day)
    if from_stored_fact:
        fact = read_fact(spark, work_dir, days)
    else:
        derived_fact = payment_fact(*read_tables(spark, data_dir, *FACT_SOURCES), days)
        fact = materialize(
            derived_fact.drop(
                "transaction_id", "currency", "status", "payment_method", "fraud_score"
            )
        )
    daily_df = rollups.daily_stats(fact)
    hourly_df = rollups.hourly_patterns(fact)

    def write_hourly_rollups() -> None:
        replace_day_rows(hourly_df, f"{work_dir}/hourly_patterns", days)
        stored_df = read_or_empty(
            spark, f"{work_dir}/hourly_patterns", hourly_df.schema
        )
        write_report(
            rollups.filter_suspicious_hours(stored_df), f"{work_dir}/suspicious_hours"
        )

    def write_and_compact(df: DataFrame, table_name: str, sort_key: str) -> None:
        replace_day_partitions(df, f"{work_dir}/{table_name}", days, [sort_key])
        compact_day_partitions(spark, f"{work_dir}/{table_name}", [sort_key], days)

    # The daily and hourly tables have few rows per day and are fully rewritten, so they need no compaction.
    write_actions = [
        partial(replace_day_rows, daily_df, f"{work_dir}/daily_stats", days),
        write_hourly_rollups,
        partial(
            write_and_compact,
            rollups.merchant_daily_stats(fact),
            "merchant_daily_stats",
            "merchant_id",
        ),
        partial(
            write_and_compact,
            rollups.user_daily_stats(fact),
            "user_daily_stats",
            "user_id",
        ),
    ]
    run_concurrently(spark, write_actions)
    return read_or_empty(spark, f"{work_dir}/daily_stats", daily_df.schema)


def reconcile_fact_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Reconcile daily row counts between the stored fact table and the source payments."""
    days = DayRange.of(day, last_day)
    return reconcile_counts(
        read_table(spark, data_dir, "payments"),
        read_fact(spark, output_dir, days),
        days,
    )


def compact_fact_table(
    spark: SparkSession, output_dir: str, month_of: date | None = None
) -> DataFrame:
    """Compact one or all months of the fact table into a few sorted files, and return the table.

    Readers use the compacted files until a day in that month is reloaded. The daily partitions are kept for that case.
    """
    month_glob = f"{month_of:%Y-%m}" if month_of else "*"
    compact_table(
        spark,
        f"{output_dir}/fact",
        f"{output_dir}/fact_compacted",
        FACT_ORDER,
        month_glob,
    )
    return read_fact(spark, output_dir)


def category_summary(spark: SparkSession, output_dir: str) -> Snapshot:
    """Return the snapshot table that holds the summary by day and merchant category."""
    return Snapshot(spark, f"{output_dir}/category_summary", CATEGORY_SUMMARY_SCHEMA)


def merge_category_batch(summary: Snapshot, fact: DataFrame, batch: int | str) -> None:
    """Merge a batch of new fact rows into the summary. Idempotent: an already merged batch is skipped."""
    keys = ["date", "merchant_category"]
    summary.merge(
        batch,
        lambda stored_df: rollups.merge_rollups(
            stored_df, rollups.category_daily_stats(fact), keys
        ),
    )


def category_stats_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge payments into the daily category summary, batched by ``updated_at`` month.

    ``category_batches`` stores each batch's partial aggregates with a checksum of its inputs. If the checksum
    changes, the batch is recomputed and its previous aggregates are replaced. Unchanged batches are skipped.
    """
    work_dir = resolve_work_dir(spark, output_dir)
    summary = category_summary(spark, work_dir)
    partials = Snapshot(spark, f"{work_dir}/category_batches", _CATEGORY_BATCH_SCHEMA)
    payments, users, merchants = read_tables(spark, data_dir, *FACT_SOURCES)
    source_checksums = _compute_batch_checksums(payments, users, merchants)
    stored_checksums = dict(
        partials.read().select("batch", "checksum").distinct().collect()
    )

    for month in sorted(
        source_checksums.keys() | stored_checksums.keys(),
        key=lambda month: month or date.max,
    ):
        if source_checksums.get(month) != stored_checksums.get(month):
            batch = payments.filter(
                DayRange.month_of(month).covers("updated_at")
                if month
                else F.isnull("updated_at")
            )
            metadata = {
                "batch": F.lit(month).cast("date"),
                "checksum": F.lit(source_checksums.get(month)).cast("string"),
            }
            batch_stats = rollups.category_daily_stats(
                payment_fact(batch, users, merchants)
            ).withColumns(metadata)
            partials.publish(
                partials.read()
                .filter(~F.col("batch").eqNullSafe(metadata["batch"]))
                .unionByName(batch_stats)
            )
    summary.publish(
        rollups.merge_rollups(
            summary.read().limit(0), partials.read(), ["date", "merchant_category"]
        )
    )
    return summary.read()


def _compute_batch_checksums(
    payments: DataFrame, users: DataFrame, merchants: DataFrame
) -> dict[date | None, str]:
    """Compute a checksum per ``updated_at`` month, covering its payments and the user and merchant dimensions."""

    def checksum(*columns: str) -> Column:
        return F.concat_ws(
            ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
        )

    dim_checksums = users.agg(checksum("user_id")), merchants.agg(
        checksum("merchant_id", "category")
    )
    payment_checksum = checksum(
        "user_id", "merchant_id", "amount", "is_fraud", "created_at"
    )
    monthly_df = payments.groupBy(
        F.trunc(utc_date("updated_at"), "month").alias("month")
    ).agg(payment_checksum.alias("own"))
    return dict(
        monthly_df.select(
            "month", F.concat_ws(" ", "own", *[df.scalar() for df in dim_checksums])
        ).collect()
    )


def _overlaps(month_partition: str, days: DayRange) -> bool:
    month = DayRange.month_of(
        date.fromisoformat(f"{month_partition.removeprefix('month=')}-01")
    )
    return max(month.first, days.first or date.min) <= min(
        month.last, days.last or date.max
    )


def _chunk_pending_days(
    payments: DataFrame, days: DayRange, loaded_days: set[date], size: int | None
) -> Iterator[DayRange]:
    """Yield subranges of ``days`` that exclude ``loaded_days``, each with at most ``size`` days that have payments."""
    dates = (
        payments.filter(days.covers("created_at"))
        .select(utc_date("created_at"))
        .distinct()
    )
    pending_days = sorted({day for (day,) in dates.collect()} - loaded_days)
    bounds = sorted(loaded_days)
    one_day = timedelta(days=1)
    for gap_index, gap_days in groupby(pending_days, partial(bisect, bounds)):
        first = bounds[gap_index - 1] + one_day if gap_index else days.first
        last = bounds[gap_index] - one_day if gap_index < len(bounds) else days.last
        chunk_starts = list(gap_days)[size::size] if size else []
        yield from map(
            DayRange,
            [first, *chunk_starts],
            [*(start - one_day for start in chunk_starts), last],
        )
    if not pending_days and not loaded_days:
        yield days


def _write_load_report(payments: DataFrame, output_dir: str, days: DayRange) -> None:
    report = collect_as_local_df(
        reconcile_counts(
            payments, read_fact(payments.sparkSession, output_dir, days), days
        ).select(
            "date",
            F.col("source_rows").alias("extracted"),
            F.col("loaded_rows").alias("loaded"),
            F.when(F.col("passed"), "succeeded").otherwise("failed").alias("status"),
        )
    )
    replace_day_rows(report, f"{output_dir}/load_report", days)
    if failed_days := report.filter("status = 'failed'").collect():
        _log.warning(
            "%d days hold fewer rows than their source; see %s/load_report",
            len(failed_days),
            output_dir,
        )


def _read_reported_days(
    spark: SparkSession, report_path: str, days: DayRange
) -> set[date]:
    finish_replacement(spark, report_path)
    return {
        row.date
        for row in read_or_empty(spark, report_path, LOAD_REPORT_SCHEMA).collect()
        if row.date in days
    }


JOBS = (
    nightly_fact_load,
    nightly_rollups,
    reconcile_fact_counts,
    compact_fact_table,
    category_stats_merge,
)
