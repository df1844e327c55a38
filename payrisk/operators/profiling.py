"""Column profiles, histograms and class balance. Null, NaN and infinite numbers all count as missing."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite_or_null
from payrisk.operators.frames import (
    collect_as_local_df,
    melt,
    alias_columns,
    fill_missing_keys,
    union_by_name,
)
from payrisk.operators.ordering import find_slices
from payrisk.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Sketch sizes: about 0.8% standard error on a distinct count, and under 0.2% on a quantile's rank.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 2048
_SKETCH_MERGE_GROUPS = 256


def class_balance(df: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Compute each class's size, share and balanced weight. ``trainable`` requires 2+ classes, each with 2+ rows."""
    all_classes = Window.partitionBy()
    class_size = F.col("class_rows")
    labelled_count = F.sum(class_size).over(all_classes)
    class_count = F.count("*").over(all_classes)
    return (
        df.filter(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("class_rows"))
        .withColumns(
            {
                "share": class_size / labelled_count,
                "balanced_weight": labelled_count / (class_count * class_size),
                "trainable": (class_count >= 2)
                & (F.min(class_size).over(all_classes) >= 2),
            }
        )
    )


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's completeness, mean, sample standard deviation, min, max and exact interpolated quartiles.

    Value counts are aggregated per slice first, so only the slices that contain a quartile are sorted.
    """
    values = melt(df, {name: finite_or_null(name) for name in columns}, "column_name")
    counts = materialize(values.groupBy("column_name", "value").count())
    slices = find_slices(counts, ["column_name"], ["value"])
    sliced = slices.numbered(counts)
    offsets = collect_as_local_df(
        _compute_slice_offsets(sliced), at_most=len(columns) + len(slices.cut_groups)
    )

    totals = offsets.filter("is_first").select(
        "column_name", "present", "missing_pct", "mean", "min", "max"
    )
    sum_of_squares = F.sum(F.col("count") * F.pow(F.col("value") - F.col("mean"), 2))
    stats = (
        counts.join(F.broadcast(totals), "column_name")
        .groupBy(totals.columns)
        .agg(F.sqrt(F.try_divide(sum_of_squares, F.col("present") - 1)).alias("stddev"))
    )
    profile = fill_missing_keys(
        stats.join(_compute_quartiles(sliced, offsets), "column_name", "left"),
        "column_name",
        columns,
    )
    return profile.fillna(0, ["present"]).select(
        "column_name",
        "present",
        "missing_pct",
        "mean",
        "stddev",
        "min",
        *QUARTILES,
        "max",
    )


def text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's completeness, exact distinct count and mode, breaking ties by lowest value."""
    counts = (
        melt(df, {name: F.col(name) for name in columns}, "column_name")
        .groupBy("column_name", "value")
        .count()
    )
    has_value = F.isnotnull("value")
    present_count = F.sum(F.when(has_value, F.col("count")).otherwise(0))
    mode = F.min(
        F.when(has_value, F.struct((-F.col("count")).alias("behind"), "value"))
    )
    profile = counts.groupBy("column_name").agg(
        present_count.alias("present"),
        ((F.sum("count") - present_count) * 100 / F.sum("count")).alias("missing_pct"),
        F.count("value").alias("distinct_values"),
        mode["value"].alias("top_value"),
        (-mode["behind"]).alias("top_count"),
    )
    return fill_missing_keys(profile, "column_name", columns).fillna(
        0, ["present", "distinct_values", "top_count"]
    )


def profile_columns(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Union the numeric and text profiles into one DataFrame."""
    return union_by_name(
        [numeric_profile(df, numeric_cols), text_profile(df, text_cols)]
    )


def approximate_profile(
    df: DataFrame, numeric_cols: Sequence[str], text_cols: Sequence[str]
) -> DataFrame:
    """Compute exact completeness and approximate distinct counts and quartiles in one scan, with no large shuffle.

    Sketches are merged in two stages, so no task receives one from every input split.
    """
    sketches, summaries = [], []
    for i, name in enumerate([*numeric_cols, *text_cols]):
        is_present = (
            finite_or_null(name).isNotNull()
            if name in numeric_cols
            else F.isnotnull(name)
        )
        sketches.append(F.count_if(is_present).alias(f"present_{i}"))
        hashes = F.when(is_present, F.xxhash64(name))
        sketches.append(
            F.hll_sketch_agg(hashes, _DISTINCT_SKETCH_BITS).alias(f"distinct_{i}")
        )
        present_count = F.coalesce(F.sum(f"present_{i}"), F.lit(0))
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_cols:
            sketches.append(
                F.kll_sketch_agg_double(
                    finite_or_null(name), _QUANTILE_SKETCH_SIZE
                ).alias(f"ranks_{i}")
            )
            kll_sketch = F.kll_merge_agg_double(f"ranks_{i}", _QUANTILE_SKETCH_SIZE)
            quartiles = F.when(
                present_count > 0,
                F.kll_sketch_get_quantile_double(
                    kll_sketch, F.lit([*QUARTILES.values()])
                ),
            )
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                present_count.alias("present"),
                F.hll_sketch_estimate(F.hll_union_agg(f"distinct_{i}")).alias(
                    "distinct_estimate"
                ),
                quartiles.alias("quartiles"),
            )
        )
    merged = (
        df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(*sketches)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
    )
    return merged.withColumns(
        {name: F.get("quartiles", i) for i, name in enumerate(QUARTILES)}
    ).drop("quartiles")


def feature_histograms(
    df: DataFrame, features: Sequence[str], bins: int = 50
) -> DataFrame:
    """Build equal-width histograms, keeping empty bins. The last bin holds the max; a constant feature gets one bin."""
    values = melt(
        df, {name: finite_or_null(name) for name in features}, "feature"
    ).filter(F.isnotnull("value"))
    ranges = collect_as_local_df(
        values.groupBy("feature").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    last_bin = F.when(width > 0, bins - 1).otherwise(0)
    bin_index = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), width)).cast("int"),
        last_bin,
    )
    counts = (
        values.join(F.broadcast(ranges), "feature")
        .groupBy("feature", bin_index.alias("bin"))
        .count()
    )
    return (
        ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .join(counts, ["feature", "bin"], "left")
        .select(
            "feature",
            "bin",
            (low + F.col("bin") * width / bins).alias("bin_start"),
            (low + (F.col("bin") + 1) * width / bins).alias("bin_end"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def _compute_slice_offsets(counts: DataFrame) -> DataFrame:
    """Return one row per slice with its rank range ``[start, stop)`` and its column's summary statistics."""
    window = Window.partitionBy("column_name")
    value = F.col("value")
    count = F.col("count")
    size = F.sum(F.when(value.isNotNull(), count).otherwise(0))
    row_count, present_count, total = (
        F.sum(agg).over(window) for agg in (F.sum(count), size, F.sum(value * count))
    )
    min_value = F.min(F.min(value)).over(window)
    max_value = F.max(F.max(value)).over(window)
    stop = F.sum(size).over(window.orderBy("_slice"))
    measures = {
        "start": stop - size,
        "stop": stop,
        "is_first": F.row_number().over(window.orderBy("_slice")) == 1,
        "present": present_count,
        "missing_pct": (row_count - present_count) * 100 / row_count,
        "mean": F.when(min_value == max_value, min_value).otherwise(
            F.try_divide(total, present_count)
        ),
        "min": min_value,
        "max": max_value,
    }
    return counts.groupBy("column_name", "_slice").agg(*alias_columns(measures))


def _compute_quartiles(counts: DataFrame, offsets: DataFrame) -> DataFrame:
    ranks = {
        name: (F.col("present") - 1) * fraction for name, fraction in QUARTILES.items()
    }
    start, stop = F.col("start"), F.col("stop")
    quartile_slices = offsets.filter(
        reduce(or_, [(start - 1 < rank) & (rank < stop) for rank in ranks.values()])
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("column_name", "_slice").orderBy("value")
    )
    ranked = (
        counts.filter(F.isnotnull("value"))
        .join(F.broadcast(quartile_slices), ["column_name", "_slice"])
        .withColumns(
            {
                "start": start + cumulative_count - F.col("count"),
                "stop": start + cumulative_count,
            }
        )
    )

    def value_at(rank: Column) -> Column:
        return F.max(F.when((start <= rank) & (rank < stop), F.col("value")))

    def interpolate(rank: Column) -> Column:
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked.groupBy("column_name").agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )
