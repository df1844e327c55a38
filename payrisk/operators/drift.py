"""Feature drift detection between baseline and current data.

Both tests operate on *counts*: rows of ``feature``, ``value`` and ``count``. Counts are additive across batches,
so a stream can maintain them incrementally. When ``days`` is given, the current counts must also have a ``date``,
and each day is tested separately against the same baseline in a single pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite_or_null
from payrisk.operators.frames import (
    melt,
    alias_columns,
    fill_missing_keys,
    union_by_name,
)
from payrisk.operators.ordering import add_preceding_aggregates, with_rank
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import broadcast_if_small

DRIFT_NUMERIC_FEATURES = ("ccn_len", "distance_km", "age", "amt", "trans_hour")
DRIFT_CATEGORICAL_FEATURES = ("category", "state", "gender")
SIGNIFICANCE_LEVEL = 0.05
PSI_THRESHOLD = 0.1
MIN_PROPORTION = 1e-4
VALUES_PER_RANGE = 256


def number_counts(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features into unaggregated counts; missing and non-finite values become null."""
    return melt(
        rows, {name: finite_or_null(name) for name in features}, "feature", keep
    ).withColumn("count", F.lit(1))


def text_counts(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical features into unaggregated counts."""
    return melt(
        rows, {name: F.col(name) for name in features}, "feature", keep
    ).withColumn("count", F.lit(1))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count``, grouping by all other columns."""
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def in_ranges(counts: DataFrame, size: int = VALUES_PER_RANGE) -> DataFrame:
    """Add a ``range`` bucket to aggregated numeric counts; a feature's lowest ``size`` values form range 0."""
    ranked_df = with_rank(
        counts.filter(F.isnotnull("value")), ["feature"], ["value"], "range"
    )
    return ranked_df.withColumn("range", F.floor((F.col("range") - 1) / size))


def range_totals(bucketed_counts: DataFrame) -> DataFrame:
    """Return the minimum value and total count for each feature and range."""
    return bucketed_counts.groupBy("feature", "range").agg(
        F.min("value").alias("value"), F.sum("count").alias("count")
    )


def compress_baseline(
    bucketed_counts: DataFrame, totals: DataFrame, current: DataFrame
) -> DataFrame:
    """Compress a large baseline without changing its :func:`kolmogorov_smirnov` result against ``current``.

    The current CDF is constant across a range with no current values, so that range's total is sufficient.
    Only the remaining ranges are taken from the full baseline, without shuffling or sorting it.
    """
    current_values = current.filter(F.isnotnull("value")).select(
        "feature", "value", F.lit(True).alias("is_current")
    )
    values_with_range = add_preceding_aggregates(
        union_by_name([totals, current_values]),
        ["feature"],
        ["value", "is_current"],
        {"within": (F.max, "range")},
    )
    matched_ranges = materialize(
        values_with_range.filter("is_current")
        .select("feature", F.col("within").alias("range"))
        .distinct()
    )
    join_keys = ["feature", "range"]
    matched_ranges = broadcast_if_small(matched_ranges)
    return union_by_name(
        [
            bucketed_counts.join(matched_ranges, join_keys, "left_semi"),
            totals.join(matched_ranges, join_keys, "left_anti"),
        ]
    ).drop("range")


def numeric_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the :func:`kolmogorov_smirnov` test between two tables for each feature."""
    results = kolmogorov_smirnov(
        number_counts(baseline, features), number_counts(current, features), alpha=alpha
    )
    return fill_missing_keys(results, "feature", features).fillna(
        0, ["baseline_rows", "current_rows"]
    )


def categorical_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    limit: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute the :func:`population_stability` index between two tables for each feature."""
    results = population_stability(
        text_counts(baseline, features), text_counts(current, features), limit=limit
    )
    return fill_missing_keys(results, "feature", features).fillna(
        0, ["baseline_rows", "current_rows", "distinct_values"]
    )


def kolmogorov_smirnov(
    baseline: DataFrame,
    current: DataFrame,
    days: Sequence[date] = (),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute the exact two-sample KS statistic and its asymptotic p-value from :func:`number_counts`."""
    samples = _Samples.of(baseline, current, days)
    preceding_sums = {f"{name}_below": (F.sum, name) for name in samples.names}
    cumulative_counts = add_preceding_aggregates(
        samples.counts, ["feature"], ["value"], preceding_sums
    ).fillna(0, list(preceding_sums))

    def build_metrics(name: str) -> dict[str, Column]:
        baseline_cdf, current_cdf = (
            F.expr(f"try_divide({sample}_below + {sample}, {sample}_rows)")
            for sample in ("baseline", name)
        )
        return {"ks_statistic": F.max(F.abs(current_cdf - baseline_cdf))}

    n = F.col("baseline_rows")
    m = F.col("current_rows")
    z = F.col("ks_statistic") * F.sqrt(F.try_divide(n.cast("double") * m, n + m))
    results = samples.measure(cumulative_counts, build_metrics).withColumn(
        "p_value", _kolmogorov_p_value(z)
    )
    return results.withColumn("drifted", F.col("p_value") < alpha)


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    days: Sequence[date] = (),
    limit: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compute the PSI from :func:`text_counts`, clamping proportions to at least ``MIN_PROPORTION``."""
    samples = _Samples.of(baseline, current, days)

    def compute_proportion(name: str) -> Column:
        return F.when(
            F.col(f"{name}_rows") > 0,
            F.greatest(F.col(name) / F.col(f"{name}_rows"), F.lit(MIN_PROPORTION)),
        )

    def build_metrics(name: str) -> dict[str, Column]:
        p = compute_proportion(name)
        q = compute_proportion("baseline")
        return {
            "distinct_values": F.count_if(F.col("baseline") + F.col(name) > 0),
            "psi": F.sum((p - q) * F.ln(p / q)),
        }

    return samples.measure(samples.counts, build_metrics).withColumn(
        "drifted", F.col("psi") >= limit
    )


@dataclass(frozen=True)
class _Samples:
    """Materialised counts per feature and value, with one column for the baseline and one per current sample."""

    counts: DataFrame
    day_of: dict[str, date | None]

    @classmethod
    def of(
        cls, baseline: DataFrame, current: DataFrame, days: Sequence[date]
    ) -> "_Samples":
        day_by_sample = {f"current_{i}": day for i, day in enumerate(days or [None])}
        sample_filters = {
            name: F.col("date") == day if day else ~F.col("is_baseline")
            for name, day in day_by_sample.items()
        }
        # Nulls are not counted, but their rows are retained so that all-null features still appear in the result.
        count_exprs = {
            name: F.sum(
                F.when(in_sample & F.isnotnull("value"), F.col("count")).otherwise(0)
            )
            for name, in_sample in {
                "baseline": F.col("is_baseline"),
                **sample_filters,
            }.items()
        }
        combined_df = union_by_name(
            [
                baseline.withColumn("is_baseline", F.lit(True)),
                current.withColumn("is_baseline", F.lit(False)),
            ]
        )
        return cls(
            materialize(
                combined_df.groupBy("feature", "value").agg(*alias_columns(count_exprs))
            ),
            day_by_sample,
        )

    @property
    def names(self) -> list[str]:
        return ["baseline", *self.day_of]

    def measure(
        self, df: DataFrame, build_metrics: Callable[[str], dict[str, Column]]
    ) -> DataFrame:
        """Aggregate metrics per feature and current sample. Metrics may reference each sample's ``<name>_rows``."""
        sample_sizes = self.counts.groupBy("feature").agg(
            *[F.sum(name).alias(f"{name}_rows") for name in self.names]
        )

        def build_result_struct(name: str, day: date | None) -> Column:
            row_counts = {
                "baseline_rows": F.max("baseline_rows"),
                "current_rows": F.max(f"{name}_rows"),
            }
            return F.struct(
                *alias_columns(
                    ({"date": F.lit(day)} if day else {})
                    | row_counts
                    | build_metrics(name)
                )
            )

        results = F.array(
            *[build_result_struct(name, day) for name, day in self.day_of.items()]
        ).alias("results")
        # The sample sizes have one row per feature, so they are safe to broadcast.
        feature_results = (
            df.join(F.broadcast(sample_sizes), "feature")
            .groupBy("feature")
            .agg(results)
        )
        return feature_results.select("feature", F.inline("results"))


def _kolmogorov_p_value(z: Column) -> Column:
    """Return the probability of a scaled KS statistic of at least ``z`` if both samples share a distribution."""

    def add_term(acc: Column, k: Column) -> Column:
        return acc + F.pow(F.lit(-1), k - 1) * F.exp(-2 * k * k * z * z)

    series = 2 * F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.lit(0.0), add_term)
    # The series converges too slowly near 0, where the p-value is effectively 1.
    return F.when(z < 0.2, 1.0).when(series < 1e-12, 0.0).otherwise(series)
