"""Impute missing values from the training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite_or_null
from payrisk.ml.neighbours import find_nearest_donors
from payrisk.operators.frames import melt
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import materialize_for_broadcast, repartition_for_parallelism

DEFAULT_NEIGHBOURS = 5


def impute_mode(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null strings with the training mode, breaking ties by lowest value, and add ``filled_count``."""
    values_df = melt(train, {name: F.col(name) for name in columns}, "column").filter(
        F.isnotnull("value")
    )
    counts_df = values_df.groupBy("column", "value").count()
    modes = dict(
        counts_df.groupBy("column")
        .agg(F.min_by("value", F.struct(-F.col("count"), "value")))
        .collect()
    )
    result_df = df.withColumn(
        "filled_count", sum((F.isnull(name).cast("int") for name in modes), F.lit(0))
    )
    return result_df.fillna(modes) if modes else result_df


def compute_knn_fill_values(
    train: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Return one row per missing value: ``key``, ``feature`` and ``filled``, the mean of its k nearest donors.

    Distances use unscaled features. A missing value with no donors falls back to the feature's training mean.
    """
    numeric_cols = [finite_or_null(name).alias(name) for name in columns]
    donors_df = materialize(
        repartition_for_parallelism(train.select(key, *numeric_cols))
    )
    missing_indices = F.array_compact(
        F.array(*[F.when(F.isnull(name), index) for index, name in enumerate(columns)])
    )
    missing_df = materialize(
        df.select(key, *numeric_cols).withColumn("target", F.explode(missing_indices))
    )
    neighbours_df = find_nearest_donors(donors_df, missing_df, key, columns, k)
    neighbour_means_df = neighbours_df.groupBy(key, "target").agg(
        F.avg("value").alias("mean")
    )
    training_means = donors_df.agg(F.array(*[F.avg(name) for name in columns])).scalar()
    return missing_df.join(neighbour_means_df, [key, "target"], "left").select(
        key,
        F.get(F.lit(list(columns)), "target").alias("feature"),
        F.coalesce("mean", F.get(training_means, "target")).alias("filled"),
    )


def impute_knn(
    train: DataFrame,
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Cast ``columns`` to double and impute their missing values using :func:`compute_knn_fill_values`."""
    fill_values_df = (
        compute_knn_fill_values(train, df, columns, key, k)
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("feature", "filled"))).alias(
                "_fills"
            )
        )
    )
    imputed_cols = {
        name: F.coalesce(finite_or_null(name), F.try_element_at("_fills", F.lit(name)))
        for name in columns
    }
    return (
        df.join(materialize_for_broadcast(fill_values_df), key, "left")
        .withColumns(imputed_cols)
        .drop("_fills")
    )
