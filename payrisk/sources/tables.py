"""Readers for the input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.functions.times import DayRange, utc_date
from payrisk.sources.schemas import TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema, plus any ``optional`` columns present in its files."""
    path = table_path(data_dir, name)
    file_dtypes = spark.read.parquet(path).dtypes if optional else []
    extra_columns = {
        column: data_type for column, data_type in file_dtypes if column in optional
    }
    return spark.read.schema(to_ddl(TABLES[name] | extra_columns)).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source, oldest files first."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def iter_monthly_batches(
    df: DataFrame, time_column: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield one named backfill batch per UTC month, oldest first, then one for any rows with a null timestamp."""
    months = {
        month
        for (month,) in df.select(F.trunc(utc_date(time_column), "month"))
        .distinct()
        .collect()
    }
    for month in sorted(months - {None}):
        yield f"{month:%Y-%m}", df.where(DayRange.month_of(month).covers(time_column))
    if None in months:
        yield "undated", df.where(F.isnull(time_column))


def load_ids(spark: SparkSession, ids: Sequence[str], column: str) -> DataFrame:
    """Load ids into a single-column DataFrame. An ``@path`` entry expands to all lines of the text files there."""
    paths = [entry.removeprefix("@") for entry in ids if entry.startswith("@")]
    inline_df = create_local_df(
        spark,
        [(entry,) for entry in ids if not entry.startswith("@")],
        f"{column} string",
    )
    return inline_df.union(spark.read.text(paths)) if paths else inline_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted parameters, that needs no Python worker to read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
