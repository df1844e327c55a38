"""Compact the small files produced by daily loads into fewer, sorted files."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import DayRange
from payrisk.session import run_concurrently
from payrisk.sources import files
from payrisk.sources.stored import replace_rows, list_day_partitions

TARGET_FILE_BYTES = 128 * 1024**2
# Each file is sorted by a single task, and its decompressed rows take several times their on-disk size.
TARGET_FILE_ROWS = 1_000_000


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    sort_by: Sequence[str],
    month_glob: str = "*",
    file_bytes: int = TARGET_FILE_BYTES,
    file_rows: int = TARGET_FILE_ROWS,
) -> None:
    """Compact a ``month=/date=`` partitioned table into a ``month=`` partitioned copy with files near ``file_bytes``.

    ``month_glob`` is a pattern such as ``2024-0[12]``. The source is never modified, so an interrupted job leaves it
    intact, and a month replaces its previous copy only once fully written. A month's files cover disjoint
    ranges of ``sort_by``, which enables data skipping. Up-to-date months are not rewritten.
    Files are split further to stay near ``file_rows``, provided the month still has fewer files than before.
    """

    def compact_month(month: str) -> None:
        df = (
            spark.read.option("basePath", source)
            .parquet(f"{source}/{month}")
            .drop("date")
        )
        num_files_by_size = math.ceil(
            files.get_size_bytes(spark, f"{source}/{month}") / file_bytes
        )
        num_files_by_rows = min(
            math.ceil(df.count() / file_rows), len(df.inputFiles()) - 1
        )
        writer = _repartition_and_sort(
            df, max(num_files_by_size, num_files_by_rows), ["month", *sort_by]
        ).write.partitionBy("month")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            target
        )
        # Dynamic partition overwrite is a no-op for an empty month, so its old copy stays marked as outdated.
        if not files.exists(spark, f"{target}/{month}/_outdated.json"):
            files.create_json(spark, f"{target}/{month}/_complete.json", {})

    pending_months = set(
        files.list_matching_names(spark, f"{source}/month={month_glob}")
    ) - list_up_to_date_months(spark, target)
    run_concurrently(
        spark, [partial(compact_month, month) for month in sorted(pending_months)]
    )


def list_up_to_date_months(spark: SparkSession, target: str) -> set[str]:
    """Return the ``month=`` partitions that :func:`compact_table` completed and whose source has not changed since."""

    def has_marker(month: str, marker: str) -> bool:
        return files.exists(spark, f"{target}/{month}/{marker}.json")

    months = files.list_matching_names(spark, f"{target}/month=*")
    return {
        month
        for month in months
        if has_marker(month, "_complete") and not has_marker(month, "_outdated")
    }


def mark_outdated(spark: SparkSession, target: str, month: str) -> None:
    """Invalidate an up-to-date compacted month. Call this before modifying its source partitions."""
    files.create_json(spark, f"{target}/{month}/_outdated.json", {})


def compact_day_partitions(
    spark: SparkSession,
    path: str,
    sort_by: Sequence[str],
    days: DayRange = DayRange(),
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact fragmented partitions within ``days`` in place and return their relative paths.

    A partition is fragmented if it has more than twice the target file count for its size.
    """
    partition_paths = [
        f"{path}/month={day:%Y-%m}/date={day}"
        for day in list_day_partitions(spark, path)
        if day in days
    ]
    if not partition_paths:
        return []
    target_file_count = F.ceil(F.sum("length") / file_bytes)
    fragmented_partitions = (
        spark.read.load(
            path if days == DayRange() else partition_paths,
            "binaryFile",
            recursiveFileLookup=True,
        )
        .groupBy(
            F.regexp_extract("path", r"(month=[^/]+/date=[^/]+)/[^/]+$", 1).alias(
                "folder"
            )
        )
        .agg(target_file_count.alias("needed"), F.count("*").alias("found"))
        .filter("found > 2 * needed")
        .collect()
    )
    for partition in fragmented_partitions:
        partition_path = f"{path}/{partition.folder}"
        replace_rows(
            _repartition_and_sort(
                spark.read.parquet(partition_path), partition.needed, sort_by
            ),
            partition_path,
        )
    return [partition.folder for partition in fragmented_partitions]


def _repartition_and_sort(
    df: DataFrame, num_partitions: int, sort_by: Sequence[str]
) -> DataFrame:
    return df.repartitionByRange(num_partitions, *sort_by).sortWithinPartitions(
        *sort_by
    )
