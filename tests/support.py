"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.operators.skew import MIN_SLICE_ROWS_SETTING
from payrisk.sources.schemas import TABLES, to_ddl

Record = dict[str, Any]

# Forces a few hundred rows through the large-input code paths, in a time zone that observes DST.
LARGE_INPUT_CONF = {
    MIN_SLICE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[Callable, Future]:
    """Call ``run_job`` concurrently on the ``job`` parameter of every selected test that uses this fixture.

    A single job on small tables leaves most cores idle. A job's exception is raised by its ``Future.result()``.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in tests)
        }


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: Any, name: str, when: Callable[..., bool] = lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject a crash at the first ``owner.name`` call whose arguments satisfy ``when``, and assert the block fails."""
    original = getattr(owner, name)

    def crash_on_match(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, crash_on_match)
        yield


@contextmanager
def calls_of(owner: Any, name: str) -> Iterator[list[tuple]]:
    """Spy on ``owner.name``, yielding a list that records the positional arguments of each call."""
    original, calls = getattr(owner, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, spy)
        yield calls


def make_payment(
    transaction_id: str,
    created_at: str | None = "2024-02-01 12:00",
    amount: str = "10",
    **changed,
) -> Record:
    """Build a payment record with default values, overriding any columns given in ``changed``."""
    defaults = {
        "user_id": "u1",
        "merchant_id": "m1",
        "currency": "EUR",
        "status": "succeeded",
        "payment_method": "card",
    }
    fields = {
        "transaction_id": transaction_id,
        "created_at": created_at and parse_utc(created_at),
        "amount": Decimal(amount),
    }
    return defaults | fields | changed


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_table(data_dir: Path, table: str, rows: Iterable[Record]) -> None:
    """Append a Parquet file to an input table. Files get increasing mtimes so a stream reads them in order."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_number:03}.parquet"
    pq.write_table(_to_arrow_table(table, rows), part_path)
    os.utime(part_path, (1_700_000_000 + part_number,) * 2)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write several input tables and return their data directory."""
    for table, rows in tables.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the session time zone."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def index_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Map each key to its row, or to its ``value_col`` value if given. Keys must be unique."""
    records = collect_records(df)
    by_key = {row[key_col]: row[value_col] if value_col else row for row in records}
    assert len(by_key) == len(records), f"{key_col} is not unique"
    return by_key


def run_sql(data_dir: str | Path, statement: str) -> list[Record]:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        rows = connection.sql(statement).to_arrow_table().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | Sequence[Record], expected: DataFrame | Sequence[Record]
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual_rows, expected_rows = (
        collect_records(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(
        sorted(actual_rows, key=_get_row_sort_key),
        sorted(expected_rows, key=_get_row_sort_key),
    ):
        assert list(got) == list(want), f"columns {list(got)} instead of {list(want)}"
        assert _values_match(
            list(got.values()), list(want.values())
        ), f"{got} instead of {want}"


def _to_arrow_table(table: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _get_row_sort_key(row: Record) -> list[str]:
    return [str(value) for value in row.values() if not isinstance(value, float | list)]


def _values_match(got: Any, want: Any) -> bool:
    if isinstance(got, list) and isinstance(want, list):
        return len(got) == len(want) and all(map(_values_match, got, want))
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
