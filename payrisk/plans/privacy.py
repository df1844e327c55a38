"""Jobs that publish pseudonymised copies, purge expired records and erase closed accounts."""

import os
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import as_utc, utc_month
from payrisk.operators import privacy
from payrisk.operators.frames import collect_as_local_df, union_by_name
from payrisk.session import run_concurrently
from payrisk.sources import files
from payrisk.sources.scratch import resolve_work_dir, materialize
from payrisk.sources.sizes import repartition_for_parallelism
from payrisk.sources.stored import (
    finish_replacement,
    finish_pending_replacements,
    replace_rows,
    write_batch,
    write_report,
)
from payrisk.sources.tables import read_table, create_local_df, table_path

SALT_ENV_VAR = "PAYRISK_SALT"


def pseudonymize_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Publish the card purchases with the card number hashed and masked, and PII columns dropped.

    A salt is required, and defaults to the environment variable ``PAYRISK_SALT``.
    """
    pseudonymized_df = privacy.pseudonymize_cards(
        repartition_for_parallelism(read_table(spark, data_dir, "card_history")),
        _salt(salt),
    )
    return write_report(
        pseudonymized_df, f"{resolve_work_dir(spark, output_dir)}/pseudonymized_cards"
    )


def pseudonymize_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
) -> DataFrame:
    """Publish the payments without IP addresses and with hashed user IDs, which remain usable as join keys.

    A salt is required, and defaults to the environment variable ``PAYRISK_SALT``.
    """
    pseudonymized_df = privacy.pseudonymize_payments(
        repartition_for_parallelism(read_table(spark, data_dir, "payments")),
        _salt(salt),
    )
    return write_report(
        pseudonymized_df,
        f"{resolve_work_dir(spark, output_dir)}/pseudonymized_payments",
    )


def append_to_archive(rows: DataFrame, archive_dir: str, kind: str) -> None:
    """Append rows to the archive for record type ``kind``, partitioned by the month of ``created_at``."""
    archive_df = rows.withColumn("month", utc_month("created_at"))
    archive_df.write.mode("append").partitionBy("month").parquet(
        f"{archive_dir}/{kind}"
    )


def retention_purge(
    spark: SparkSession, archive_dir: str, as_of: datetime
) -> DataFrame:
    """Delete archived predictions, aggregates and audit records that are past their retention period.

    Fully expired monthly partitions are truncated, and only the one containing the cutoff is rewritten.
    Returns one row per record type with the purged and retained row counts.
    """
    kinds = [
        kind
        for kind in privacy.RETENTION_YEARS
        if files.exists(spark, f"{archive_dir}/{kind}")
    ]
    if not kinds:
        raise FileNotFoundError(
            f"{archive_dir} holds none of {list(privacy.RETENTION_YEARS)}"
        )
    return union_by_name(
        run_concurrently(
            spark,
            [
                partial(_purge_expired, spark, f"{archive_dir}/{kind}", kind, as_of)
                for kind in kinds
            ],
        )
    )


def erase_closed_users(spark: SparkSession, store_dir: str) -> DataFrame:
    """Erase users with closed accounts, and all their related records, from the tables in ``store_dir``.

    Only affected folders are rewritten, which preserves each table's partitioning. Dependent tables are
    processed first. Rerun the job to resume after an interruption. Returns one row per table with its
    ``erased_rows``, including those from interrupted attempts, and adds the result to ``erasure_report``.
    """
    journal_dir = f"{store_dir}/_erasures"
    run_id = len(files.list_matching_names(spark, f"{journal_dir}/done-*"))
    attempt_paths = [
        f"{journal_dir}/{name}"
        for name in files.list_matching_names(spark, f"{journal_dir}/plan-{run_id}-*")
    ]
    interrupted_plans = [files.read_json(spark, path) for path in attempt_paths]
    for folder in {
        folder
        for plan in interrupted_plans
        for table_plan in plan.values()
        for folder in table_plan["folders"]
    }:
        finish_replacement(spark, folder)

    tables = {
        name: _read_with_folder_column(spark, table_path(store_dir, name))
        for name in privacy.ERASURE_KEYS
    }
    ids_to_erase = {
        "user_id": materialize(privacy.get_closed_user_ids(tables["user_profiles"]))
    }
    ids_to_erase["transaction_id"] = materialize(
        privacy.get_user_transaction_ids(tables["payments"], ids_to_erase["user_id"])
    )

    def build_table_plan(name: str) -> dict:
        counts_before, counts_after = (
            dict(df.groupBy("_folder").count().collect())
            for df in (
                tables[name],
                privacy.exclude_erased_rows(tables[name], name, ids_to_erase),
            )
        )
        affected_folders = [
            unquote(folder)
            for folder in counts_before
            if counts_after.get(folder) != counts_before[folder]
        ]
        return {
            "rows": sum(counts_before.values()),
            "survivors": sum(counts_after.values()),
            "folders": affected_folders,
        }

    def rewrite_folder(name: str, folder: str) -> None:
        columns = _read_with_merged_schema(spark, folder).columns
        base_path = table_path(store_dir, name)
        is_partition = (
            files.get_fs_and_path(spark, folder)[1].getName() != f"{name}.parquet"
        )
        df = _read_with_merged_schema(
            spark, folder, **({"basePath": base_path} if is_partition else {})
        )
        replace_rows(
            privacy.exclude_erased_rows(df, name, ids_to_erase).select(*columns), folder
        )

    plan = dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(build_table_plan, name) for name in tables]
            ),
            strict=True,
        )
    )
    files.create_json(
        spark, f"{journal_dir}/plan-{run_id}-{len(attempt_paths):06}.json", plan
    )
    for names in (
        tables.keys() - privacy.ERASED_LAST,
        *([name] for name in privacy.ERASED_LAST),
    ):
        run_concurrently(
            spark,
            [
                partial(rewrite_folder, name, folder)
                for name in names
                for folder in plan[name]["folders"]
            ],
        )

    initial_plan = interrupted_plans[0] if interrupted_plans else plan
    erased_counts = [
        (name, initial_plan[name]["rows"] - plan[name]["survivors"]) for name in tables
    ]
    report = create_local_df(
        spark, erased_counts, "table_name string, erased_rows bigint"
    )
    write_batch(report.hint("rebalance"), f"{store_dir}/erasure_report", run_id)
    files.create_json(spark, f"{journal_dir}/done-{run_id}.json", {})
    return report


def _read_with_folder_column(spark: SparkSession, path: str) -> DataFrame:
    """Read a table and add ``_folder``: each row's source directory, or the file path for a single-file table."""
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    file_path = F.col("_metadata.file_path")
    folder = (
        F.regexp_replace(file_path, "/[^/]*$", "")
        if file_system.getFileStatus(hadoop_path).isDirectory()
        else file_path
    )
    return _read_with_merged_schema(spark, path).withColumn("_folder", folder)


def _purge_expired(
    spark: SparkSession, path: str, kind: str, as_of: datetime
) -> DataFrame:
    def read_timestamps() -> DataFrame:
        return spark.read.schema("created_at timestamp, month string").parquet(path)

    def purge_partition(partition: Row) -> None:
        folder = f"{path}/month={partition.month}"
        df = _read_with_merged_schema(spark, folder)
        if partition.expired == partition.stored:
            df.limit(0).write.mode("overwrite").parquet(folder)
        else:
            replace_rows(privacy.apply_retention(df, kind, as_of), folder)

    finish_pending_replacements(spark, path)
    count_exprs = F.count("*").alias("stored"), F.count_if(
        privacy.is_expired(kind, as_of)
    ).alias("expired")
    affected_partitions = (
        read_timestamps()
        .groupBy("month")
        .agg(*count_exprs)
        .filter("expired > 0")
        .collect()
    )
    run_concurrently(
        spark,
        [partial(purge_partition, partition) for partition in affected_partitions],
    )
    return collect_as_local_df(
        read_timestamps().agg(
            F.lit(as_utc(as_of).date()).alias("as_of"),
            F.lit(kind).alias("kind"),
            F.lit(sum(partition.expired for partition in affected_partitions))
            .cast("bigint")
            .alias("purged_rows"),
            F.count("*").alias("kept_rows"),
            F.min("created_at").alias("oldest_kept"),
        )
    )


def _read_with_merged_schema(
    spark: SparkSession, path: str, **options: str
) -> DataFrame:
    """Read Parquet with schema merging, so that a rewrite keeps columns present in only some files."""
    return spark.read.options(mergeSchema=True, **options).parquet(path)


def _salt(explicit_salt: str | None) -> str:
    if salt := explicit_salt or os.environ.get(SALT_ENV_VAR):
        return salt
    raise ValueError(
        f"Pass a secret salt or set {SALT_ENV_VAR}: with a known salt, the hashed values can be guessed"
    )


JOBS = (pseudonymize_cards, pseudonymize_payments, retention_purge, erase_closed_users)
