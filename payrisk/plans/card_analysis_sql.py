"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.card_analysis`."""

from collections.abc import Sequence

from payrisk.operators.drift import DRIFT_NUMERIC_FEATURES, DRIFT_CATEGORICAL_FEATURES
from payrisk.plans.card_analysis import (
    DERIVED_NUMERIC_FEATURES,
    HISTOGRAM_FEATURES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from payrisk.plans.shared_sql import CARD_FEATURES, finite


def unpivot_numeric(features: Sequence[str]) -> str:
    """Build a select list that unpivots numeric columns to ``feature`` and ``value``, nulling non-finite values."""
    values = ", ".join(finite(f'"{name}"') for name in features)
    return f"unnest({list(features)}) AS feature, unnest([{values}]) AS value"


def unpivot_text(features: Sequence[str]) -> str:
    """Build a select list that unpivots text columns to ``feature`` and ``value``."""
    values = ", ".join(f'"{name}"' for name in features)
    return f"unnest({list(features)}) AS feature, unnest([{values}]) AS value"


def ks_tests(samples_sql: str) -> str:
    """Build a query that runs a two-sample Kolmogorov-Smirnov test per ``part`` and ``feature``.

    ``samples_sql`` must return ``part``, ``feature``, ``is_current`` and ``value``.
    """
    return f"""
WITH counts AS (
    SELECT part, feature, value, count(value) FILTER (NOT is_current) AS b, count(value) FILTER (is_current) AS c
    FROM ({samples_sql}) GROUP BY ALL),
steps AS (
    SELECT *, sum(b) OVER upto / nullif(sum(b) OVER test, 0) - sum(c) OVER upto / nullif(sum(c) OVER test, 0) AS gap
    FROM counts WINDOW test AS (PARTITION BY part, feature), upto AS (PARTITION BY part, feature ORDER BY value)),
tests AS (
    SELECT part, feature, CAST(sum(b) AS BIGINT) AS baseline_rows, CAST(sum(c) AS BIGINT) AS current_rows,
           max(abs(gap)) AS ks_statistic, max(abs(gap)) * sqrt(sum(b) * sum(c) / greatest(sum(b) + sum(c), 1)) AS z
    FROM steps GROUP BY part, feature),
tails AS (SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)]) AS tail FROM tests)
SELECT * EXCLUDE (z, tail), CASE WHEN z < 0.2 THEN 1 WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
       p_value < 0.05 AS drifted
FROM tails"""


def psi_scores(samples_sql: str) -> str:
    """Build a query that computes the population stability index (PSI) per ``part`` and ``feature``.

    ``samples_sql`` must return ``part``, ``feature``, ``is_current`` and ``value``.
    """
    return f"""
WITH counts AS (
    SELECT part, feature, value, count(value) FILTER (NOT is_current) AS b, count(value) FILTER (is_current) AS c
    FROM ({samples_sql}) GROUP BY ALL),
shares AS (
    SELECT *, greatest(c / greatest(sum(c) OVER test, 1), 0.0001) AS p,
              greatest(b / greatest(sum(b) OVER test, 1), 0.0001) AS q
    FROM counts WINDOW test AS (PARTITION BY part, feature))
SELECT part, feature, CAST(sum(b) AS BIGINT) AS baseline_rows, CAST(sum(c) AS BIGINT) AS current_rows,
       count(value) AS distinct_values, if(sum(b) * sum(c) > 0, sum((p - q) * ln(p / q)), NULL) AS psi,
       psi >= 0.1 AS drifted
FROM shares GROUP BY part, feature"""


def _select_period_samples(unpivot_sql: str) -> str:
    is_current = "trans_date_trans_time::TIMESTAMP >= TIMESTAMP '2024-02-01'"
    return f"SELECT 0 AS part, {is_current} AS is_current, {unpivot_sql} FROM ({CARD_FEATURES}) WHERE is_current IS NOT NULL"


NUMERIC_DRIFT = f"SELECT * EXCLUDE (part) FROM ({ks_tests(_select_period_samples(unpivot_numeric(DRIFT_NUMERIC_FEATURES)))})"

CATEGORICAL_DRIFT = f"SELECT * EXCLUDE (part) FROM ({psi_scores(_select_period_samples(unpivot_text(DRIFT_CATEGORICAL_FEATURES)))})"

DAILY_CARD_REPORT = f"""
SELECT row_id, row_number() OVER (ORDER BY trans_date_trans_time DESC, row_id) AS position,
       trans_date_trans_time::TIMESTAMP AS trans_date_trans_time, trans_num, merchant, category, amt, is_fraud,
       count(*) OVER () AS day_transactions, coalesce(sum({finite("amt")}) OVER (), 0) AS day_amount,
       count(*) FILTER (is_fraud = 1) OVER () AS day_frauds,
       coalesce(sum({finite("amt")}) FILTER (is_fraud = 1) OVER (), 0) AS day_fraud_amount
FROM card_history WHERE CAST(trans_date_trans_time::TIMESTAMP AS DATE) = DATE '2024-02-29'"""

CLASS_BALANCE = """
SELECT is_fraud, class_rows, class_rows / sum(class_rows) OVER () AS share,
       sum(class_rows) OVER () / (count(*) OVER () * class_rows) AS balanced_weight,
       count(*) OVER () >= 2 AND min(class_rows) OVER () >= 2 AS trainable
FROM (SELECT is_fraud, count(*) AS class_rows FROM card_history WHERE is_fraud IS NOT NULL GROUP BY ALL)"""

FRAUD_BY_HOUR = f"""
SELECT trans_hour, count(*) AS fraud_count FROM ({CARD_FEATURES})
WHERE is_fraud = 1 AND trans_hour IS NOT NULL GROUP BY ALL"""

FRAUD_PARETO = """
SELECT category, CAST(row_number() OVER ranking AS INT) AS rank, fraud_count,
       CAST(sum(fraud_count) OVER ranking AS BIGINT) AS cumulative_count,
       100 * sum(fraud_count) OVER ranking / sum(fraud_count) OVER () AS cumulative_pct
FROM (SELECT category, count(*) AS fraud_count FROM card_history
      WHERE is_fraud = 1 AND category IS NOT NULL GROUP BY ALL)
WINDOW ranking AS (ORDER BY fraud_count DESC, category)"""

DISTANCE_SUMMARY = f"""
SELECT count(distance_km) AS measured_rows, count(*) - count(distance_km) AS skipped_rows,
       min(distance_km) AS min_km, avg(distance_km) AS mean_km, max(distance_km) AS max_km
FROM ({CARD_FEATURES})"""

MAP_POINTS = f"""
SELECT row_id, merchant, merch_lat, merch_long, amt, is_fraud, if(is_fraud = 1, 'fraud', 'legitimate') AS layer,
       if(merchant IS NULL, NULL, count(*) OVER shop) AS merchant_transactions,
       if(merchant IS NULL, NULL, count(*) FILTER (is_fraud = 1) OVER shop) AS merchant_frauds,
       avg({finite("merch_lat")}) OVER () AS center_lat, avg({finite("merch_long")}) OVER () AS center_long
FROM card_history WINDOW shop AS (PARTITION BY merchant) QUALIFY isfinite(merch_lat) AND isfinite(merch_long)"""

FRAUD_HISTOGRAMS = f"""
WITH samples AS (
    SELECT * FROM (SELECT {unpivot_numeric(HISTOGRAM_FEATURES)} FROM ({CARD_FEATURES}) WHERE is_fraud = 1)
    WHERE value IS NOT NULL),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM samples GROUP BY ALL),
binned AS (
    SELECT feature, if(hi > lo, least(49, floor(50 * (value - lo) / (hi - lo))), 0) AS bin, value
    FROM samples JOIN ranges USING (feature))
SELECT feature, CAST(bin AS INT) AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_end, count(value) AS row_count
FROM (SELECT *, unnest(range(if(hi > lo, 50, 1))) AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL"""

CORRELATION_MATRIX = f"""
WITH samples AS (SELECT row_id, {unpivot_numeric([*NUMERIC_COLUMNS, *DERIVED_NUMERIC_FEATURES])} FROM ({CARD_FEATURES}))
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
       {finite("corr(a.value, b.value)")} AS r
FROM samples a JOIN samples b USING (row_id) GROUP BY ALL"""

NUMERIC_PROFILE = f"""
SELECT feature AS column_name, count(value) AS present, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT {unpivot_numeric(NUMERIC_COLUMNS)} FROM card_history) GROUP BY ALL"""

TEXT_PROFILE = f"""
SELECT feature AS column_name, CAST(sum(filled) AS BIGINT) AS present, 100 * sum(n - filled) / sum(n) AS missing_pct,
       count(value) AS distinct_values, first(value ORDER BY filled DESC, value) AS top_value, max(filled) AS top_count
FROM (SELECT feature, value, count(*) AS n, count(value) AS filled
      FROM (SELECT {unpivot_text(TEXT_COLUMNS)} FROM card_history) GROUP BY ALL)
GROUP BY ALL"""
