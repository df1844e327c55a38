"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.tables import create_local_df

_MAX_COLLECTED_ROWS = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row, using a scalar subquery that runs once."""
    subquery = totals.select(F.struct(*totals.columns)).scalar()
    return df.select("*", F.inline(F.array(subquery)))


def melt(
    df: DataFrame,
    columns: Mapping[str, Column],
    key_col: str,
    id_cols: Iterable[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``key_col`` and ``value``, with one row per input row and column."""
    pairs = [
        F.struct(F.lit(key).alias(key_col), column.alias("value"))
        for key, column in columns.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def fill_missing_keys(
    df: DataFrame, key_col: str, expected_keys: Iterable[str]
) -> DataFrame:
    """Left join ``expected_keys`` to ``df`` on ``key_col``, producing a row of nulls for each missing key."""
    keys_df = create_local_df(
        df.sparkSession, [(key,) for key in expected_keys], f"{key_col} string"
    )
    return keys_df.join(df, key_col, "left")


def collect_as_local_df(
    summary: DataFrame, at_most: int = _MAX_COLLECTED_ROWS
) -> DataFrame:
    """Collect a small summary to the driver once and return it as a local relation that is safe to broadcast."""
    table = summary.limit(at_most + 1).toArrow()
    if table.num_rows > at_most:
        raise ValueError(
            f"Expected a summary of at most {at_most} rows: {summary.columns}"
        )
    return summary.sparkSession.createDataFrame(table, summary.schema)
