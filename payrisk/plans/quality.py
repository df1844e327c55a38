"""Jobs that run data quality checks on the payment store."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import as_utc
from payrisk.operators import quality
from payrisk.operators.frames import collect_as_local_df
from payrisk.plans import DEFAULT_AS_OF
from payrisk.sources.scratch import resolve_work_dir
from payrisk.sources.stored import write_report
from payrisk.sources.tables import read_table

_log = logging.getLogger(__name__)


def daily_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the null, domain, referential integrity and business rule checks, and write the daily ``quality_report``.

    The stored rows include the :func:`run_status`. All rows are returned whether or not the run failed.
    """
    tables = _read(
        spark, data_dir, "payments", "user_profiles", "merchants", "fraud_events"
    )
    report = collect_as_local_df(quality.quality_report(tables, as_of))
    status = run_status(report)
    path = f"{resolve_work_dir(spark, output_dir)}/quality_report/report_date={as_utc(as_of).date()}"
    stored_report = write_report(
        report.withColumn("run_status", F.lit(status)).hint("rebalance"), path
    )
    if status == "failed":
        _log.warning("The payment store failed its quality checks; see %s", path)
    return stored_report.drop("run_status")


def run_status(report: DataFrame) -> str:
    """Return ``failed`` if the quality report contains an error, else ``passed``. Warnings never fail a run."""
    return (
        "passed" if report.filter("check_name = 'overall'").first().passed else "failed"
    )


def check_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate exported files against the unique, domain and foreign key constraints expected of the source databases."""
    return quality.check_constraints(
        _read(spark, data_dir, *quality.UNIQUE_COLUMNS)
    ).drop("severity")


def _read(spark: SparkSession, data_dir: str, *names: str) -> quality.Tables:
    return {name: read_table(spark, data_dir, name) for name in names}


JOBS = (daily_quality_report, check_store_constraints)
