from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from payrisk.functions.times import DayRange
from payrisk.operators.fact import payment_fact
from payrisk.plans import rollups_sql, warehouse
from payrisk.plans.shared_sql import FACT_ROWS
from payrisk.sources import files
from payrisk.sources.compaction import compact_day_partitions, compact_table
from payrisk.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    calls_of,
    make_payment,
    collect_records,
    run_sql,
    stopped_at,
    parse_utc,
    write_tables,
)

FIRST, SECOND, THIRD = (date(2024, 2, day) for day in (1, 2, 3))
ACCOUNTS = {
    "user_profiles": [{"user_id": "u1", "country": "FR"}],
    "merchants": [{"merchant_id": "m1", "category": "fuel"}],
}
ORIGINAL_PAYMENTS = [
    make_payment("a", "2024-02-01 10:00"),
    make_payment("b", "2024-02-02 10:00"),
    make_payment("orphan", "2024-02-02 11:00", user_id="nobody"),
    make_payment("c", "2024-02-03 10:00", is_fraud=True),
]
CORRECTED_PAYMENTS = [
    make_payment("a", "2024-02-01 10:00", "99"),
    make_payment("b", "2024-02-02 10:00", "20"),
    make_payment("late", "2024-02-02 09:00"),
]


@pytest.fixture
def sources(tmp_path) -> list[str]:
    """Write two source snapshots; the second has updated amounts, a late-arriving payment and a now-empty day."""
    return [
        write_tables(tmp_path / f"v{n}", ACCOUNTS | {"payments": rows})
        for n, rows in enumerate([ORIGINAL_PAYMENTS, CORRECTED_PAYMENTS])
    ]


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_reload_overwrites_only_requested_date_partitions(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    warehouse.nightly_fact_load(spark, sources[0], output_dir)
    statuses = index_by_key(
        spark.read.parquet(f"{output_dir}/load_report"), "date", "status"
    )
    assert statuses == {FIRST: "succeeded", SECOND: "failed", THIRD: "succeeded"}
    assert index_by_key(
        warehouse.reconcile_fact_counts(spark, sources[1], output_dir),
        "date",
        "difference",
    ) == {
        FIRST: 0,
        SECOND: 1,
        THIRD: -1,
    }

    first_day_files = list_parquet_files(
        tmp_path / "out/fact/month=2024-02/date=2024-02-01"
    )
    fact_df = warehouse.nightly_fact_load(spark, sources[1], output_dir, SECOND, THIRD)
    assert index_by_key(fact_df, "transaction_id", "amount") == {
        "a": 10,
        "b": 20,
        "late": 10,
    }
    assert first_day_files and first_day_files <= list_parquet_files(
        tmp_path / "out/fact"
    )
    assert index_by_key(
        spark.read.parquet(f"{output_dir}/load_report"), "date", "loaded"
    ) == {FIRST: 1, SECOND: 2}


def test_resume_skips_reported_days_and_loads_remaining(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    warehouse.nightly_fact_load(spark, sources[0], output_dir, FIRST)
    existing_files = list_parquet_files(tmp_path / "out/fact")
    with stopped_at(warehouse, "replace_day_rows"):
        warehouse.nightly_fact_load(
            spark, sources[0], output_dir, FIRST, THIRD, resume=True
        )
    for _ in range(2):
        fact_df = warehouse.nightly_fact_load(
            spark, sources[0], output_dir, FIRST, THIRD, resume=True
        )
        assert_same_rows(fact_df, run_sql(sources[0], FACT_ROWS))
    assert existing_files < list_parquet_files(tmp_path / "out/fact")


def test_interrupted_backfill_preserves_completed_batches(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    with stopped_at(warehouse, "load_fact", lambda df, path, days: THIRD in days):
        warehouse.nightly_fact_load(spark, sources[0], output_dir, days_at_once=2)
    existing_files = list_parquet_files(tmp_path / "out/fact")
    assert index_by_key(
        spark.read.parquet(f"{output_dir}/load_report"), "date"
    ).keys() == {FIRST, SECOND}
    fact_df = warehouse.nightly_fact_load(
        spark, sources[0], output_dir, resume=True, days_at_once=2
    )
    assert_same_rows(fact_df, run_sql(sources[0], FACT_ROWS))
    assert existing_files < list_parquet_files(tmp_path / "out/fact")


def test_backfill_after_latest_nightly_run_loads_full_history(
    spark, small_dir, tmp_path
):
    warehouse.nightly_fact_load(spark, small_dir, str(tmp_path), date(2024, 2, 29))
    fact_df = warehouse.nightly_fact_load(
        spark, small_dir, str(tmp_path), resume=True, days_at_once=45
    )
    assert_same_rows(fact_df, run_sql(small_dir, FACT_ROWS))


def test_resume_backfills_gap_between_loaded_days(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    for day in (FIRST, THIRD):
        warehouse.nightly_fact_load(spark, sources[0], output_dir, day)
    existing_files = list_parquet_files(tmp_path / "out/fact")
    fact_df = warehouse.nightly_fact_load(spark, sources[0], output_dir, resume=True)
    assert_same_rows(fact_df, run_sql(sources[0], FACT_ROWS))
    assert existing_files < list_parquet_files(tmp_path / "out/fact")


def test_category_summary_reflects_updated_and_deleted_batches(spark, tmp_path):
    january, february, march = (
        make_payment(f"m{n}", updated_at=parse_utc(f"2024-0{n}-05 00:00"))
        for n in (1, 2, 3)
    )
    before = [january, february, march, make_payment("undated")]
    after = [
        january,
        february,
        march | {"updated_at": february["updated_at"]},
        make_payment("undated"),
        make_payment("more"),
    ]
    for n, payments in enumerate([before, after]):
        data_dir = write_tables(tmp_path / f"v{n}", ACCOUNTS | {"payments": payments})
        with calls_of(warehouse, "payment_fact") as payment_fact_calls:
            summary_df = warehouse.category_stats_merge(
                spark, data_dir, str(tmp_path / "out")
            )
        assert_same_rows(
            summary_df, run_sql(data_dir, rollups_sql.CATEGORY_DAILY_STATS)
        )
    assert len(payment_fact_calls) == 3


def test_readers_use_compacted_month_until_reload(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    warehouse.nightly_fact_load(spark, sources[0], output_dir)
    warehouse.compact_fact_table(spark, output_dir)
    (file,) = warehouse.read_fact(spark, output_dir).inputFiles()
    assert "fact_compacted" in file
    assert index_by_key(
        warehouse.read_fact(spark, output_dir, DayRange(SECOND, SECOND)),
        "transaction_id",
    ).keys() == {"b"}
    reloaded_rows = collect_records(
        warehouse.nightly_fact_load(spark, sources[1], output_dir, SECOND)
    )
    assert {row["transaction_id"] for row in reloaded_rows} == {"a", "b", "late", "c"}
    assert_same_rows(warehouse.compact_fact_table(spark, output_dir), reloaded_rows)


def test_rollups_overwrite_only_requested_days(spark, sources, tmp_path):
    output_dir = str(tmp_path / "out")
    warehouse.nightly_rollups(spark, sources[0], output_dir)
    assert index_by_key(
        spark.read.parquet(f"{output_dir}/suspicious_hours"), "date", "label"
    ) == {THIRD: "10h: 100.0% fraud"}
    warehouse.nightly_rollups(spark, sources[1], output_dir, SECOND, THIRD)
    for table in ("daily_stats", "merchant_daily_stats", "user_daily_stats"):
        assert index_by_key(
            spark.read.parquet(f"{output_dir}/{table}"), "date", "total_amount"
        ) == {FIRST: 10, SECOND: 30}
    assert spark.read.parquet(f"{output_dir}/suspicious_hours").isEmpty()


@pytest.mark.parametrize(("file_rows", "expected_files"), [(200, 3), (1, 5)])
def test_large_month_is_compacted_into_fewer_sorted_files(
    spark, tmp_path, file_rows, expected_files
):
    spark.range(600).repartition(6).write.parquet(
        f"{tmp_path}/daily/month=2024-02/date={FIRST}"
    )
    compact_table(
        spark, f"{tmp_path}/daily", f"{tmp_path}/monthly", ["id"], file_rows=file_rows
    )
    ids_per_file = sorted(
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in list_parquet_files(tmp_path / "monthly")
    )
    assert len(ids_per_file) == expected_files and sum(ids_per_file, []) == list(
        range(600)
    )


def test_only_fragmented_days_are_compacted(spark, tmp_path):
    for day, num_partitions in ((FIRST, 6), (SECOND, 1)):
        spark.range(0, 60, 1, num_partitions).write.parquet(
            f"{tmp_path}/month=2024-02/date={day}"
        )
    original_rows = collect_records(spark.read.parquet(str(tmp_path)))
    assert compact_day_partitions(spark, str(tmp_path), ["id"]) == [
        f"month=2024-02/date={FIRST}"
    ]
    assert len(list_parquet_files(tmp_path)) == 2
    assert_same_rows(spark.read.parquet(str(tmp_path)), original_rows)


def test_category_summary_merges_each_batch_exactly_once(spark, sources, tmp_path):
    summary = warehouse.category_summary(spark, str(tmp_path / "out"))
    fact_df = payment_fact(*read_tables(spark, sources[0], *warehouse.FACT_SOURCES))
    for batch_id in ("a", "b", "a", "c"):
        warehouse.merge_category_batch(summary, fact_df, batch_id)
    with stopped_at(files, "create_json"):
        warehouse.merge_category_batch(summary, fact_df, "d")
    assert index_by_key(summary.read(), "date", "total_transactions")[FIRST] == 3
    for batch_id in ("d", "a", "d"):
        warehouse.merge_category_batch(summary, fact_df, batch_id)
    merged_row = index_by_key(summary.read(), "date")[FIRST]
    assert (
        merged_row["total_transactions"],
        merged_row["total_amount"],
        merged_row["avg_amount"],
    ) == (4, 40, 10)
