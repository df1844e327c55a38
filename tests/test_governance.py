"""Tests for data retention, user erasure and pseudonymization."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

from payrisk.operators.privacy import ERASURE_KEYS, apply_retention, erase_users
from payrisk.plans import privacy
from tests.support import (
    assert_same_rows,
    index_by_key,
    create_table_df,
    make_payment,
    stopped_at,
    parse_utc,
    write_table,
    write_tables,
)

ARCHIVED_PAYMENTS = [
    make_payment("old", "2022-01-31 00:00"),
    make_payment("just too old", "2022-02-27 23:59:59.999999"),
    make_payment("on the limit", "2022-02-28 00:00"),
    make_payment("recent", "2024-01-01 00:00"),
    make_payment("undated", None),
]
LEAP_DAY = parse_utc("2024-02-29 00:00")


def read_values_from_all_files(directory: Path, column: str) -> set:
    tables = [
        pq.ParquetFile(file).read()
        for file in directory.rglob("*.parquet")
        if file.is_file()
    ]
    return {
        value
        for table in tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


@pytest.mark.parametrize(
    ("kind", "year"), [("predictions", 2024), ("aggregates", 2027), ("audit", 2029)]
)
def test_retention_period_depends_on_record_kind(spark, kind, year):
    retained_df = apply_retention(
        create_table_df(spark, "payments", ARCHIVED_PAYMENTS),
        kind,
        parse_utc(f"{year}-02-28 00:00"),
    )
    assert index_by_key(retained_df, "transaction_id").keys() == {
        "on the limit",
        "recent",
        "undated",
    }


def test_purge_recovers_from_crash_and_deletes_expired_rows_from_disk(spark, tmp_path):
    for kind in ("predictions", "audit"):
        privacy.append_to_archive(
            create_table_df(spark, "payments", ARCHIVED_PAYMENTS), str(tmp_path), kind
        )
    recent_files = set(tmp_path.glob("*/month=2024-01/*"))

    with stopped_at(
        DataFrameWriter,
        "parquet",
        lambda writer, path: path.endswith("predictions/month=2022-02"),
    ):
        privacy.retention_purge(spark, str(tmp_path), LEAP_DAY)
    privacy.retention_purge(spark, str(tmp_path), LEAP_DAY)
    rerun_report = index_by_key(
        privacy.retention_purge(spark, str(tmp_path), LEAP_DAY), "kind"
    )

    assert {
        kind: (row["purged_rows"], row["kept_rows"])
        for kind, row in rerun_report.items()
    } == {"predictions": (0, 3), "audit": (0, 5)}
    assert rerun_report["predictions"]["oldest_kept"] == parse_utc("2022-02-28 00:00")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/predictions").drop("month"),
        create_table_df(spark, "payments", ARCHIVED_PAYMENTS[2:]),
    )
    assert read_values_from_all_files(tmp_path / "predictions", "transaction_id") == {
        "on the limit",
        "recent",
        "undated",
    }
    assert recent_files == set(tmp_path.glob("*/month=2024-01/*"))


def test_erasure_rewrites_only_affected_partitions(spark, tmp_path):
    users = [
        {"user_id": "u1", "is_active": True},
        {"user_id": "gone", "is_active": False},
    ]
    empty_tables = {name: [] for name in ERASURE_KEYS if name != "payments"}
    data_dir = write_tables(tmp_path, empty_tables | {"user_profiles": users})
    payments = [
        make_payment("a", "2024-01-01 00:00"),
        make_payment("b"),
        make_payment("c", user_id="gone"),
    ]
    privacy.append_to_archive(
        create_table_df(spark, "payments", payments), data_dir, "payments.parquet"
    )
    january_files = set(tmp_path.glob("payments.parquet/month=2024-01/*"))
    privacy.erase_closed_users(spark, data_dir)
    months = index_by_key(
        spark.read.parquet(f"{data_dir}/payments.parquet"), "transaction_id", "month"
    )
    assert months == {"a": "2024-01", "b": "2024-02"}
    assert january_files == set(tmp_path.glob("payments.parquet/month=2024-01/*"))


def test_erasure_cascades_from_payments_to_child_tables(spark):
    rows = [make_payment("theirs", user_id="gone"), make_payment("other")]
    tables = {
        name: create_table_df(
            spark, name, rows if name in ("payments", "refunds") else []
        )
        for name in ERASURE_KEYS
    }
    remaining = erase_users(
        tables, create_table_df(spark, "user_profiles", rows[:1]).select("user_id")
    )
    assert index_by_key(remaining["refunds"], "transaction_id").keys() == {"other"}


def test_pseudonymization_requires_salt(spark, small_dir, monkeypatch):
    monkeypatch.delenv(privacy.SALT_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret salt"):
        privacy.pseudonymize_cards(spark, small_dir)


def test_salt_is_read_from_environment(spark, tmp_path, monkeypatch):
    # Dummy salt, used only in this test.
    monkeypatch.setenv(privacy.SALT_ENV_VAR, "pepper")
    pseudonymized_df = privacy.pseudonymize_payments(
        spark, write_tables(tmp_path, {"payments": [make_payment("a")]})
    )
    assert (
        pseudonymized_df.first().user_hash == hashlib.sha256(b"pepper:u1").hexdigest()
    )
