"""Encode categorical and numeric columns as model features. All encodings are fitted on training data only."""

from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column
from payrisk.functions.numeric import finite_or_null
from payrisk.functions.text import matching_condition_names, read_date
from payrisk.operators.frames import melt, fill_missing_keys, union_by_name
from payrisk.operators.ordering import with_rank
from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.session import run_concurrently
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import materialize_for_broadcast
from payrisk.sources.tables import create_local_df

NULL_LABEL = "nan"


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes rows as one-hot indicators followed by standardised numeric features, using sparse vectors if smaller.

    ``scales`` holds the mean and standard deviation of each numeric column; missing values are imputed with the
    mean, or 0 with ``missing_as_zero``. ``codes`` is the lookup table for all categorical columns and may be
    arbitrarily large. ``indicators`` holds the one-hot width of each column; null and unseen values encode as all
    zeros. Columns in ``label_coded`` are label-encoded as the numeric ``<column>_code`` instead.
    """

    scales: dict[str, Sequence[float | None]]
    indicators: dict[str, int] = field(default_factory=dict)
    label_coded: Sequence[str] = ()
    missing_as_zero: bool = False
    codes: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        categorical_cols: Sequence[str] = (),
        numeric_cols: Sequence[str] = (),
    ) -> "FeatureEncoder":
        """Fit one-hot categories, dropping the lowest, and numeric means and population standard deviations."""
        if not categorical_cols:
            return cls(_fit_scales(train, numeric_cols))
        values = melt(
            train, {name: F.col(name) for name in categorical_cols}, "column_name"
        ).filter(F.isnotnull("value"))
        fit_tasks = [
            partial(_fit_scales, train, numeric_cols),
            partial(_build_code_table, values),
        ]
        scales, codes_df = run_concurrently(train.sparkSession, fit_tasks)
        max_codes = dict(codes_df.groupBy("column_name").max("code").collect())
        return cls(
            scales,
            {name: max_codes[name] for name in categorical_cols if max_codes.get(name)},
            codes=codes_df,
        )

    @classmethod
    def unscaled(cls, numeric_cols: Sequence[str]) -> "FeatureEncoder":
        """Create an encoder that leaves numeric columns unscaled and fills missing values with 0."""
        return cls({name: (0.0, 1.0) for name in numeric_cols})

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.indicators.values()) + len(self.scales)

    def settings(self) -> dict:
        """Return all fields except the code table."""
        return {
            attr.name: getattr(self, attr.name)
            for attr in fields(self)
            if attr.name != "codes"
        }

    def layout(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector index, with the feature name and its fitted category or scale."""
        category_dfs, offset = [], 0
        for column, count in self.indicators.items():
            codes_df = self.codes.filter(
                (F.col("column_name") == column) & (F.col("code") > 0)
            )
            feature_name = F.concat(F.lit(f"{column}_"), "value")
            category_df = codes_df.select(
                F.col("code") + (offset - 1), feature_name, "value"
            )
            category_dfs.append(category_df.toDF("place", "feature", "category"))
            offset += count
        numeric_rows = [
            (index, name, None, *scale)
            for index, (name, scale) in enumerate(self.scales.items(), offset)
        ]
        schema = (
            "place int, feature string, category string, mean double, deviation double"
        )
        return union_by_name(
            [create_local_df(spark, numeric_rows, schema), *category_dfs]
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an MLlib vector with no missing values."""
        category_exprs = {name: F.col(name) for name in self.indicators}
        row_struct = F.struct(*df.columns)
        encoded_df = (
            label_encode(df, self.codes, self.label_coded, row_struct)
            if self.label_coded
            else df
        )
        values = {
            name: (
                F.coalesce(finite_or_null(name), F.lit(0.0))
                if self.missing_as_zero
                else name
            )
            for name in self.scales
        }
        scaled = {
            f"_scaled_{name}": standard_scale(values[name], *scale)
            for name, scale in self.scales.items()
        }
        if not category_exprs:
            return encoded_df.select(
                *df.columns,
                array_to_vector(F.array(*scaled.values())).alias("features"),
            )
        one_hot_df = one_hot(
            _with_codes(encoded_df, self.codes, category_exprs, row_struct),
            self.indicators,
        ).withColumns(scaled)
        input_cols = [*(f"{name}_indicators" for name in category_exprs), *scaled]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        features = F.col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return assembler.transform(one_hot_df).select(*df.columns, features)


def one_hot(encoded_df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """One-hot encode each ``<column>_code`` as sparse ``<column>_indicators``. Code 0 and null give all zeros."""

    def category_index(name: str, width: int) -> Column:
        # MLlib drops the last declared category, so that index encodes as all zeros.
        index = F.when(F.col(f"{name}_code") > 0, F.col(f"{name}_code") - 1).otherwise(
            width
        )
        return index.alias(
            f"_place_{name}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": width + 1}},
        )

    indexed_df = encoded_df.select("*", *map(category_index, widths, widths.values()))
    index_cols = [f"_place_{name}" for name in widths]
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=[f"{name}_indicators" for name in widths]
    )
    return encoder.fit(indexed_df).transform(indexed_df).drop(*index_cols)


def standard_scale(
    column: ColumnLike, mean: float | None, stddev: float | None
) -> Column:
    """Return ``(value - mean) / stddev``. A constant column is divided by 1; a missing value or mean gives 0."""
    return F.coalesce(
        finite_or_null(
            (as_column(column).cast("double") - F.lit(mean)) / (stddev or 1.0)
        ),
        F.lit(0.0),
    )


def assemble_features(
    train: DataFrame, df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, FeatureEncoder]:
    """Fit an encoder on ``columns``, treating strings as categorical, and add the ``features`` array to ``df``."""
    categorical_cols = [
        name
        for name, data_type in train.select(*columns).dtypes
        if data_type == "string"
    ]
    encoder = FeatureEncoder.fit(
        train,
        categorical_cols,
        [name for name in columns if name not in categorical_cols],
    )
    return (
        encoder.encode(df).withColumn("features", vector_to_array("features")),
        encoder,
    )


def fit_label_codes(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the code table: each column's values numbered from 0 in code point order, with their ``count``.

    The result stays a DataFrame because the cardinality of a column such as the merchant grows with the data.
    """
    return _build_code_table(
        melt(train, {name: _fill_null_label(name) for name in columns}, "column_name")
    )


def label_encode(
    df: DataFrame, codes_df: DataFrame, columns: Sequence[str], key: ColumnLike
) -> DataFrame:
    """Add ``<column>_code`` for each column, and ``unseen``, which lists the columns whose value has no code.

    Unseen values fall back to the code of the most frequent training value.
    """
    modes_df = codes_df.groupBy("column_name").agg(
        F.min_by("code", F.struct(-F.col("count"), "code"))
    )
    fallbacks = dict(modes_df.collect())
    return _with_codes(
        df, codes_df, {name: _fill_null_label(name) for name in columns}, key
    ).select(
        *df.columns,
        *[
            F.coalesce(f"{name}_code", F.lit(fallbacks.get(name, 0))).alias(
                f"{name}_code"
            )
            for name in columns
        ],
        matching_condition_names(
            {name: F.isnull(f"{name}_code") for name in columns}
        ).alias("unseen"),
    )


def count_unseen_values(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with an unseen value, per column, in the output of :func:`label_encode`."""
    counts_df = (
        encoded_df.select(F.explode("unseen").alias("column_name"))
        .groupBy("column_name")
        .count()
    )
    return fill_missing_keys(
        counts_df.withColumnRenamed("count", "unseen_rows"), "column_name", columns
    ).fillna(0)


def epoch_days(column: str) -> Column:
    """Convert a date to days since the Unix epoch, or 0 if it cannot be parsed."""
    return F.coalesce(F.unix_date(read_date(column)), F.lit(0))


def _fill_null_label(column: str) -> Column:
    return F.coalesce(column, F.lit(NULL_LABEL))


def _build_code_table(values: DataFrame) -> DataFrame:
    counts_df = materialize(values.groupBy("column_name", "value").count())
    ranked_df = with_rank(counts_df, ["column_name"], ["value"], "code")
    return materialize(ranked_df.withColumn("code", (F.col("code") - 1).cast("int")))


def _with_codes(
    df: DataFrame,
    codes_df: DataFrame,
    category_exprs: dict[str, Column],
    spread_by: ColumnLike,
) -> DataFrame:
    """Add ``<name>_code`` for each categorical expression, or null if the value is not in the code table."""
    encoded_df = df.withColumns(
        {f"_{name}": expr for name, expr in category_exprs.items()}
    )
    hot_keys = HotKeys.of_columns(encoded_df, [f"_{name}" for name in category_exprs])
    for name in category_exprs:
        lookup_df = (
            codes_df.filter(F.col("column_name") == name)
            .select("value", "code")
            .toDF(f"_{name}", f"{name}_code")
        )
        encoded_df = lookup_join(
            encoded_df,
            materialize_for_broadcast(lookup_df),
            f"_{name}",
            "left",
            spread_by=spread_by,
            hot=hot_keys[f"_{name}"],
        )
    return encoded_df


def _fit_scales(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, Sequence[float | None]]:
    if not columns:
        return {}
    agg_exprs = [
        F.array(
            F.avg(finite_or_null(name)),
            F.stddev_pop(finite_or_null(name)),
            F.min(finite_or_null(name)),
        )
        for name in columns
    ]
    # Summing a large constant accumulates floating-point error, so use the minimum as a constant column's mean.
    return {
        name: (mean if stddev else min_value, stddev)
        for name, (mean, stddev, min_value) in zip(
            columns, train.agg(*agg_exprs).first(), strict=True
        )
    }
