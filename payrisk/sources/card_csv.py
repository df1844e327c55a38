"""Read and write card purchases as CSV files with a header and RFC 4180 quoting."""

import csv
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import read_date
from payrisk.functions.times import TEXT_TIME_OPTIONS
from payrisk.session import run_concurrently
from payrisk.sources import files
from payrisk.sources.card_feed import RECORD_FIELDS
from payrisk.sources.schemas import CARD_HISTORY, to_ddl
from payrisk.sources.stored import write_batch
from payrisk.sources.tables import create_local_df

CARD_TABLE_SCHEMA = {**CARD_HISTORY, "dob": "date"}

_CORRUPT_RECORD_FIELD = {"unreadable_line": "string"}
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_WRITE_OPTIONS = {**_DIALECT, **TEXT_TIME_OPTIONS}
CSV_READ_OPTIONS = {**_DIALECT, "multiLine": True, "timeZone": "UTC"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, preserving commas, quotes, line breaks and surrounding whitespace in values."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def export_scored_csv(scored: DataFrame, path: str, batch: int) -> None:
    """Export a batch of scored feed records with their input fields and ``prediction``."""
    write_batch(
        scored.select(*RECORD_FIELDS, "prediction"),
        path,
        batch,
        "csv",
        **CSV_WRITE_OPTIONS,
    )


def read_cards_csv(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file, directory or glob into the ``CARD_TABLE_SCHEMA`` columns plus ``unreadable_line``.

    Columns are matched by name per file: unknown columns are ignored and missing columns are null. An unnamed
    first column is read as the export's ``row_id``. Empty values and invalid birth dates become null. Rows with any
    other malformed value, or the wrong number of fields, keep their raw text in ``unreadable_line``.

    Multiline values are supported by default, so each file is read by a single task. Set ``single_line`` only if
    no value spans lines; it lets Spark split large files across tasks.
    """
    paths = [unquote(uri) for uri in spark.read.text(path).inputFiles()]
    headers = run_concurrently(
        spark, [partial(files.first_line, spark, file) for file in paths], at_once=32
    )
    paths_by_header: dict[str, list[str]] = {}
    for file, header in zip(paths, headers, strict=True):
        if header:
            paths_by_header.setdefault(header, []).append(file)

    cards = create_local_df(
        spark, [], to_ddl(CARD_TABLE_SCHEMA | _CORRUPT_RECORD_FIELD)
    )
    # Disable column pruning so that the parser detects rows with too few fields.
    parser_options = {
        "multiLine": not single_line,
        "columnNameOfCorruptRecord": "unreadable_line",
        "columnPruning": False,
    }
    for header, group_paths in paths_by_header.items():
        columns = _declared_columns(header)
        df = (
            spark.read.schema(to_ddl(columns | _CORRUPT_RECORD_FIELD))
            .options(**CSV_READ_OPTIONS | parser_options)
            .csv(group_paths)
        )
        cards = cards.union(
            df.select(
                *[
                    _normalize_card_column(name, name in columns)
                    for name in CARD_TABLE_SCHEMA
                ],
                *_CORRUPT_RECORD_FIELD,
            )
        )
    return cards


def _declared_columns(header: str) -> dict[str, str]:
    names = next(csv.reader([header.removeprefix("\ufeff")]))
    names[0] = names[0] or ("" if "row_id" in names else "row_id")
    columns: dict[str, str] = {}
    for index, name in enumerate(names):
        if name in CARD_HISTORY and name not in columns:
            columns[name] = CARD_HISTORY[name]
        else:
            columns[f"_ignored_{index}"] = "string"
    return columns


def _normalize_card_column(name: str, is_present: bool) -> Column:
    if not is_present:
        return F.lit(None).cast(CARD_TABLE_SCHEMA[name])
    if name == "dob":
        return read_date(name)
    return (
        F.nullif(name, F.lit(""))
        if CARD_TABLE_SCHEMA[name] == "string"
        else F.col(name)
    )
