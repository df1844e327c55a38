"""Card history analysis jobs: reporting, data profiling and drift detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.times import timestamp_literal
from payrisk.operators import card_reports, drift, profiling
from payrisk.operators.card_features import with_features
from payrisk.operators.correlation import correlation_matrix
from payrisk.plans import DEFAULT_AS_OF
from payrisk.sources.card_table import CardTable
from payrisk.sources.schemas import CARD_HISTORY
from payrisk.sources.sizes import repartition_for_parallelism
from payrisk.sources.tables import read_table

TEXT_COLUMNS = tuple(
    name for name, data_type in CARD_HISTORY.items() if data_type == "string"
)
NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in CARD_HISTORY.items()
    if data_type in ("int", "bigint", "double") and name != "row_id"
)
DERIVED_NUMERIC_FEATURES = ("bin", "ccn_len", "distance_km", "age", "trans_hour")
HISTOGRAM_FEATURES = ("age", "amt", "trans_hour", "distance_km", "ccn_len")
DEFAULT_CURRENT_FROM = datetime(2024, 2, 1, tzinfo=UTC)


def daily_card_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    from_card_table: bool = False,
) -> DataFrame:
    """List purchases from the day before ``as_of``, newest first, with daily totals and fraud totals.

    If ``from_card_table`` is set, read the ``cards`` table that batch loads and the scoring stream maintain
    in ``data_dir``, and count fraud from its predictions.
    """
    if from_card_table:
        return card_reports.daily_card_report(CardTable(spark, data_dir).read(), as_of)
    cards = read_table(spark, data_dir, "card_history", optional=["prediction"])
    return card_reports.daily_card_report(cards, as_of)


def card_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's count, proportion and class weight, and whether a model can be trained."""
    return profiling.class_balance(_read_cards(spark, data_dir))


def card_fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent card purchases by hour of day."""
    return card_reports.fraud_by_hour(_read_cards(spark, data_dir))


def card_fraud_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank purchase categories by fraud count, with the cumulative total and share."""
    return card_reports.fraud_pareto(_read_cards(spark, data_dir))


def card_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distance between the cardholder's home and the purchase location."""
    return card_reports.distance_summary(_read_cards(spark, data_dir))


def merchant_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud map dataset: coordinates, merchant totals and the map centre."""
    return card_reports.merchant_map_points(_read_cards(spark, data_dir))


def card_feature_histograms(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, bins: int = 50
) -> DataFrame:
    """Compute histograms of the main numeric features for fraudulent purchases."""
    frauds = _read_cards(spark, data_dir).filter(F.col("is_fraud") == 1)
    return profiling.feature_histograms(
        with_features(frauds, as_of), HISTOGRAM_FEATURES, bins
    )


def card_correlation_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute pairwise Pearson correlations for the numeric columns and derived features."""
    return correlation_matrix(
        with_features(_read_cards(spark, data_dir), as_of),
        [*NUMERIC_COLUMNS, *DERIVED_NUMERIC_FEATURES],
    )


def card_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column: completeness, mean, spread and exact quartiles."""
    return profiling.numeric_profile(_read_cards(spark, data_dir), NUMERIC_COLUMNS)


def card_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column: completeness, distinct values and the most frequent value."""
    return profiling.text_profile(_read_cards(spark, data_dir), TEXT_COLUMNS)


def card_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in a single pass, using approximate distinct counts and quartiles."""
    return profiling.approximate_profile(
        repartition_for_parallelism(_read_cards(spark, data_dir)),
        NUMERIC_COLUMNS,
        TEXT_COLUMNS,
    )


def card_numeric_drift(
    spark: SparkSession,
    data_dir: str,
    current_from: datetime = DEFAULT_CURRENT_FROM,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Test each numeric feature for drift between the purchases before and since ``current_from``."""
    periods = _split_periods(
        with_features(_read_cards(spark, data_dir), as_of), current_from
    )
    return drift.numeric_drift(*periods, drift.DRIFT_NUMERIC_FEATURES)


def card_categorical_drift(
    spark: SparkSession, data_dir: str, current_from: datetime = DEFAULT_CURRENT_FROM
) -> DataFrame:
    """Measure each categorical feature's drift between the purchases before and since ``current_from``."""
    return drift.categorical_drift(
        *_split_periods(_read_cards(spark, data_dir), current_from),
        drift.DRIFT_CATEGORICAL_FEATURES
    )


def _read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_history")


def _split_periods(
    cards: DataFrame, current_from: datetime
) -> tuple[DataFrame, DataFrame]:
    is_current = F.col("trans_date_trans_time") >= timestamp_literal(current_from)
    return cards.filter(~is_current), cards.filter(is_current)


JOBS = (
    daily_card_report,
    card_class_balance,
    card_fraud_by_hour,
    card_fraud_pareto,
    card_distance_summary,
    merchant_map_points,
    card_feature_histograms,
    card_correlation_matrix,
    card_numeric_profile,
    card_text_profile,
    card_profile_approx,
    card_numeric_drift,
    card_categorical_drift,
)
