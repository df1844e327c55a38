import gzip
import json
import math
import uuid
from datetime import date

import pytest

from payrisk.functions.text import read_date
from payrisk.sources import database
from payrisk.sources.card_csv import read_cards_csv
from payrisk.sources.card_table import read_training_cards
from payrisk.sources.database import (
    PASSWORD_ENV_VAR,
    USER_ENV_VAR,
    Database,
    append_sql_table,
    read_sql_table,
)
from tests.support import assert_same_rows, index_by_key, settings, parse_utc


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in Spark's JVM, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_csv_columns_are_resolved_by_name_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "﻿amt,note,row_id,dob\r\n1.5,x,1,1980-02-30\r\nmany,y,2,1980-02-29\r\n"
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b",trans_date_trans_time,amt\n3,2024-01-02 03:04:05,7\n")
    )
    (tmp_path / "c.csv").write_text("")
    cards = index_by_key(read_cards_csv(spark, str(tmp_path)), "row_id")
    assert {
        key: (row["amt"], row["dob"], row["trans_date_trans_time"])
        for key, row in cards.items()
    } == {
        1: (1.5, None, None),
        2: (None, date(1980, 2, 29), None),
        3: (7.0, None, parse_utc("2024-01-02 03:04:05")),
    }


def test_jdbc_read_preserves_rows_with_duplicate_and_null_keys(spark, database_url):
    df = spark.range(9).selectExpr("nullif(id % 3, 0) AS key", "id")
    append_sql_table(df, Database(database_url), "repeats", "key")
    assert_same_rows(
        read_sql_table(spark, Database(database_url), "repeats", "key"), df
    )


def test_retried_inserts_do_not_create_duplicates(spark, database_url, monkeypatch):
    original_stage = database._stage
    monkeypatch.setattr(
        database, "_stage", lambda *args: [original_stage(*args) for _ in range(2)]
    )
    append_sql_table(
        spark.range(5).toDF("row_id"), Database(database_url), "once", "row_id"
    )
    assert sorted(spark.read.jdbc(database_url, "once").collect()) == [
        (n,) for n in range(5)
    ]
    assert read_training_cards(spark, "", f"{database_url}#once").count() == 5


def test_large_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "row_id,amt\n" + "".join(f"{n},1.5\n" for n in range(5_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        cards_df = read_cards_csv(spark, str(tmp_path), single_line=True)
        partition_by_row_id = index_by_key(
            cards_df.selectExpr("row_id", "spark_partition_id() AS task"),
            "row_id",
            "task",
        )
    assert (
        partition_by_row_id.keys() == set(range(5_000))
        and len(set(partition_by_row_id.values())) > 3
    )


def test_credentials_are_read_from_environment(monkeypatch):
    # Dummy credentials, used only in this test.
    monkeypatch.setenv(USER_ENV_VAR, "loader")
    monkeypatch.setenv(PASSWORD_ENV_VAR, "not-a-secret")
    assert Database("jdbc:example").properties() == {
        "user": "loader",
        "password": "not-a-secret",
    }
