"""Idempotent Parquet writes: a rerun, or a restart after a failure, neither duplicates nor loses rows.

Each table must have only one writer at a time.
"""

from collections.abc import Callable, Container, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.functions.times import DayRange, utc_midnight
from payrisk.sources import files
from payrisk.sources.sizes import fits_broadcast
from payrisk.sources.tables import create_local_df

Schema = StructType | str


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def write_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a result that is recomputed on every run, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_once(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows unless an earlier run completed the write, and return the stored table."""
    return build_once(rows.sparkSession, lambda: rows, path)


def build_once(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Like :func:`write_once`, but call ``build`` lazily, for DataFrames that are expensive even to plan."""
    marker_path = f"{path}/_complete.json"
    if not files.exists(spark, marker_path):
        files.create_json(
            spark, marker_path, write_report(build(), path).schema.jsonValue()
        )
    return spark.read.schema(
        StructType.fromJson(files.read_json(spark, marker_path))
    ).parquet(path)


def append_missing(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose key is not in the table yet, using null-safe key comparison.

    For a small batch and a large table, a semi join first filters the existing keys to avoid shuffling the table.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        existing_df = spark.read.schema(rows.schema).parquet(path)
        incoming_keys = rows.select(*keys)
        existing_keys = existing_df.select(
            *[F.col(key).alias(f"_stored_{key}") for key in keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_stored_{key}")) for key in keys
        ]
        if not fits_broadcast(existing_keys) and fits_broadcast(incoming_keys):
            existing_keys = existing_keys.join(
                incoming_keys, join_condition, "left_semi"
            )
        rows = rows.join(existing_keys, join_condition, "left_anti")
    rows.write.mode("append").parquet(path)


def write_batch(
    rows: DataFrame,
    path: str,
    batch: int,
    file_format: str = "parquet",
    by: Sequence[str] = (),
    **options,
) -> str:
    """Write a batch to its partition of an append-only table and return that path. A retry overwrites the batch."""
    batch_dir = f"{path}/batch={batch}"
    rows.write.mode("overwrite").partitionBy(*by).options(**options).save(
        batch_dir, file_format
    )
    return batch_dir


def write_dated_batch(
    rows: DataFrame,
    path: str,
    date_column: str,
    batch: int,
    file_format: str = "parquet",
    **options,
) -> None:
    """Like :func:`write_batch`, but partition by date and then by batch, for tables that are read by date."""
    (
        rows.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(date_column, "batch")
        .save(path, file_format)
    )


def read_batches(
    spark: SparkSession, path: str, schema: Schema, before: int | None = None
) -> DataFrame:
    """Read the rows written by :func:`write_batch`, optionally limited to batch ids below ``before``."""
    return _filter_batches(
        read_or_empty(spark, path, schema), None if before is None else range(before)
    )


def read_dated_batches(
    spark: SparkSession,
    path: str,
    schema: Schema,
    days: Container[date],
    batches: range | None = None,
) -> DataFrame:
    """Read the given ``date`` partitions written by :func:`write_dated_batch`, without listing other days' files."""
    partitions = files.list_matching_names(spark, f"{path}/date=[0-9]*")
    partition_dirs = [
        f"{path}/{name}"
        for name in partitions
        if date.fromisoformat(name.removeprefix("date=")) in days
    ]
    if not partition_dirs:
        return create_local_df(spark, [], schema)
    return _filter_batches(
        spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs),
        batches,
    )


def _filter_batches(rows: DataFrame, batches: range | None) -> DataFrame:
    if batches is not None and "batch" in rows.columns:
        rows = rows.filter(F.col("batch").between(batches.start, batches.stop - 1))
    return rows.drop("batch")


def list_day_partitions(spark: SparkSession, path: str) -> list[date]:
    """List the partition dates of a table written by :func:`replace_day_partitions`."""
    partitions = files.list_matching_names(spark, f"{path}/month=*/date=*")
    return [
        date.fromisoformat(partition.removeprefix("date=")) for partition in partitions
    ]


def write_day_partitions(rows: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Overwrite the ``month=/date=`` partitions of the dates in ``rows`` with sorted, evenly sized files."""
    (
        rows.withColumn("month", F.substring(F.col("date").cast("string"), 1, 7))
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        .hint("rebalance", "date")
        .sortWithinPartitions("month", "date", *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "date")
        .parquet(path)
    )


def replace_day_partitions(
    rows: DataFrame, path: str, days: DayRange, sort_by: Sequence[str]
) -> None:
    """Overwrite a large table's partitions for ``days`` with ``rows``, leaving other partitions untouched."""
    spark = rows.sparkSession
    for month in files.list_matching_names(spark, f"{path}/month=*"):
        finish_pending_replacements(spark, f"{path}/{month}")
    day_dirs = [
        f"{path}/month={day:%Y-%m}/date={day}"
        for day in list_day_partitions(spark, path)
        if day in days
    ]
    old_files = {
        day_dir: files.find_first_match(spark, f"{day_dir}/part-*")
        for day_dir in day_dirs
    }
    write_day_partitions(rows, path, sort_by)
    # Dynamic overwrite skips days that no longer have rows, so clear any partition that still has its old files.
    for day_dir, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            rows.drop("date").limit(0).write.mode("overwrite").parquet(day_dir)


def replace_day_rows(rows: DataFrame, path: str, days: DayRange) -> None:
    """Replace the rows for ``days`` in an unpartitioned table with few rows per date, keeping it sorted by date."""

    def replace_days(existing_df: DataFrame) -> DataFrame:
        other_days_df = existing_df.filter(~days.covers(utc_midnight("date")))
        return (
            other_days_df.unionByName(rows)
            .hint("rebalance")
            .sortWithinPartitions("date")
        )

    update_rows(rows.sparkSession, path, rows.schema, replace_days)


def update_rows(
    spark: SparkSession,
    path: str,
    schema: Schema,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite a directory by applying ``transform`` to its rows (empty if it is new); see :func:`replace_rows`."""
    finish_replacement(spark, path)
    replace_rows(transform(read_or_empty(spark, path, schema)), path)


def replace_rows(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with rows that may be derived from it, leaving no copy of the old data.

    The rows are written to a staging directory first, so a complete copy always exists. After an interruption,
    call :func:`finish_replacement` before reading the directory.
    """
    spark = rows.sparkSession
    staging_dir = _staging_path(path)
    rows.write.mode("overwrite").parquet(staging_dir)
    files.create_json(
        spark,
        f"{staging_dir}/_staged.json",
        files.list_matching_names(spark, f"{staging_dir}/part-*"),
    )
    finish_replacement(spark, path)
    fs, hadoop_path = files.get_fs_and_path(spark, staging_dir)
    fs.delete(hadoop_path, True)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a :func:`replace_rows` whose rows are fully staged but not yet applied. Otherwise do nothing."""
    staging_dir = _staging_path(path)
    staged_files = files.read_json(spark, f"{staging_dir}/_staged.json")
    if staged_files is None or files.exists(spark, f"{staging_dir}/_applied.json"):
        return
    if staged_files == files.list_matching_names(spark, f"{staging_dir}/part-*"):
        spark.read.parquet(staging_dir).write.mode("overwrite").parquet(path)
        files.create_json(spark, f"{staging_dir}/_applied.json", {})


def finish_pending_replacements(spark: SparkSession, parent_dir: str) -> None:
    """Call :func:`finish_replacement` for every direct subdirectory of ``parent_dir`` that has staged data."""
    for name in files.list_matching_names(spark, _staging_path(f"{parent_dir}/*")):
        finish_replacement(spark, f"{parent_dir}/{name}")


def _staging_path(path: str) -> str:
    parent_dir, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent_dir}/_staging/{name}"
