"""The shared card purchase table, written by batch loads, merges and the scoring stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import read_date
from payrisk.sources import files
from payrisk.sources.card_csv import CARD_TABLE_SCHEMA, read_cards_csv
from payrisk.sources.database import Database, read_sql_table
from payrisk.sources.schemas import CARD_HISTORY, to_ddl
from payrisk.sources.scratch import materialize
from payrisk.sources.stored import read_or_empty, write_batch, write_once
from payrisk.sources.tables import read_table

STORED_CARD_SCHEMA = CARD_TABLE_SCHEMA | {
    "message_id": "bigint",
    "position": "int",
    "prediction": "int",
    "created_at": "timestamp",
}


@dataclass(frozen=True)
class CardTable:
    """The ``cards`` table in ``output_dir``. Streaming batch IDs start at 0; batch jobs use negative IDs."""

    spark: SparkSession
    output_dir: str

    @property
    def loaded_path(self) -> str:
        """Path of the partition that batch jobs append to."""
        return f"{self.output_dir}/cards/batch=-1"

    def read(self) -> DataFrame:
        """Read all purchases, including the ``batch`` partition column."""
        return read_or_empty(
            self.spark,
            f"{self.output_dir}/cards",
            to_ddl(STORED_CARD_SCHEMA | {"batch": "bigint"}),
        )

    def start_from(self, history: DataFrame) -> None:
        """Seed the table with ``history``, unless a batch job has already loaded data into it."""
        if not files.exists(self.spark, self.loaded_path):
            write_once(to_stored_schema(history), f"{self.output_dir}/cards/batch=-2")

    def loaded_numbers(self) -> DataFrame:
        """Return a stream of the ``trans_num`` values written by batch jobs, reading each file once."""
        return self.spark.readStream.schema("trans_num string").parquet(
            f"{self.output_dir}/cards/batch=-[0-9]"
        )

    def add_batch(self, purchases: DataFrame, batch: int) -> DataFrame:
        """Write a micro-batch and return it as read back from storage. Replaying a batch overwrites it."""
        batch_path = write_batch(
            to_stored_schema(purchases), f"{self.output_dir}/cards", batch
        )
        return read_or_empty(self.spark, batch_path, to_ddl(STORED_CARD_SCHEMA))


def to_stored_schema(purchases: DataFrame) -> DataFrame:
    """Conform raw purchases to ``STORED_CARD_SCHEMA``."""
    return _conform_to_schema(
        purchases.withColumn("dob", read_date("dob")), STORED_CARD_SCHEMA
    )


def read_training_cards(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read training data with the ``card_history`` schema from ``source``, or from ``card_history`` by default.

    ``source`` is ``table:<output_dir>`` for the batch-loaded rows of a card table, ``csv:<path>`` for the
    well-formed rows of CSV exports, or ``jdbc:<address>#<table>`` for a database table.
    """
    if source is None:
        return read_table(spark, data_dir, "card_history")
    scheme, _, location = source.partition(":")
    if scheme == "table":
        cards = CardTable(spark, location).read().filter(F.isnotnull("row_id"))
    elif scheme == "csv":
        cards = read_cards_csv(spark, location).filter(F.isnull("unreadable_line"))
    elif scheme == "jdbc" and "#" in location:
        url, _, table = source.rpartition("#")
        cards = read_sql_table(spark, Database(url), table, "row_id")
    else:
        raise ValueError(
            "A source is table:<folder>, csv:<path> or jdbc:<address>#<table>"
        )
    history = _conform_to_schema(cards, CARD_HISTORY)
    return history if scheme == "table" else materialize(history)


def _conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in schema
    }
    return df.select(
        *[column.cast(schema[name]).alias(name) for name, column in columns.items()]
    )
