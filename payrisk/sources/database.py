"""Read and write relational database tables over JDBC."""

import os
import uuid
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite_or_null
from payrisk.sources.scratch import materialize

USER_ENV_VAR = "PAYRISK_DB_USER"
PASSWORD_ENV_VAR = "PAYRISK_DB_PASSWORD"
INSERT_BATCH_ROWS = 1000


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its concurrent connection limit. Credentials are read from environment variables."""

    url: str = field(repr=False)
    connections: int = 8

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC reader and writer."""
        credentials = {
            "user": os.environ.get(USER_ENV_VAR),
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        return {name: value for name, value in credentials.items() if value is not None}


def read_sql_table(
    spark: SparkSession, database: Database, table: str, key: str
) -> DataFrame:
    """Read the full table in parallel, range-partitioned on the integer column ``key``, which need not be unique."""
    properties = database.properties()
    quoted_key = _quote_identifier(spark, database, key)
    bounds_query = f"(SELECT MIN({quoted_key}) AS lowest, MAX({quoted_key}) AS highest FROM {table}) bounds"
    min_key, max_key = spark.read.jdbc(
        database.url, bounds_query, properties=properties
    ).first()
    properties["fetchsize"] = str(INSERT_BATCH_ROWS)
    if min_key is None:
        return spark.read.jdbc(database.url, table, properties=properties)
    return spark.read.jdbc(
        database.url,
        table,
        key,
        min_key,
        max_key,
        database.connections,
        properties=properties,
    )


def append_sql_table(rows: DataFrame, database: Database, table: str, key: str) -> None:
    """Append rows whose integer ``key`` is not yet in the table, exactly once, creating the table if needed.

    A task that commits and then loses its executor is retried, which duplicates its rows. Tasks therefore write to
    a staging table, and a single statement deduplicates the rows and inserts them into the target.
    SQL has no NaN or infinity, so these are stored as null.
    """
    spark = rows.sparkSession
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    sanitized_df = rows.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in rows.dtypes
            if data_type == "double"
        }
    )
    sanitized_df.limit(0).write.jdbc(
        database.url, table, "append", database.properties()
    )
    existing_keys = read_sql_table(spark, database, table, key).select(
        F.col(key).alias("_known")
    )
    new_df = sanitized_df.join(
        existing_keys, F.col(key).eqNullSafe(F.col("_known")), "left_anti"
    )
    numbered_df = materialize(
        new_df.withColumn("row_no", F.monotonically_increasing_id())
    )
    # Spark's random functions repeat their values on task retry, so use a JVM UUID to distinguish duplicates.
    staging_df = numbered_df.repartition(database.connections).withColumn(
        "copy_no", F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    )

    row_col, copy_col, *columns = (
        _quote_identifier(spark, database, name)
        for name in ("row_no", "copy_no", *rows.columns)
    )
    staging_df.limit(0).write.jdbc(
        database.url, staging, "error", database.properties()
    )
    try:
        _stage(staging_df, database, staging)
        _execute(
            spark,
            database,
            f"CREATE INDEX {staging.rpartition('.')[2]}_rows ON {staging} ({row_col}, {copy_col})",
        )
        is_duplicate = f"EXISTS (SELECT 1 FROM {staging} t WHERE t.{row_col} = s.{row_col} AND t.{copy_col} < s.{copy_col})"
        column_list = ", ".join(columns)
        insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} s WHERE NOT {is_duplicate}"
        _execute(spark, database, insert_sql)
    finally:
        _execute(spark, database, f"DROP TABLE {staging}")


def _stage(rows: DataFrame, database: Database, staging: str) -> None:
    rows.write.option("batchsize", INSERT_BATCH_ROWS).jdbc(
        database.url, staging, "append", database.properties()
    )


def _execute(spark: SparkSession, database: Database, statement: str) -> None:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties().items():
        properties.setProperty(name, value)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)
    ) as connection:
        connection.createStatement().executeUpdate(statement)


def _quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(column)
