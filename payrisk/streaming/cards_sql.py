"""DuckDB reference queries for the output of :mod:`payrisk.streaming.cards` after all messages are processed."""

from payrisk.operators.drift import DRIFT_NUMERIC_FEATURES, DRIFT_CATEGORICAL_FEATURES
from payrisk.plans.card_analysis_sql import (
    ks_tests,
    unpivot_numeric,
    psi_scores,
    unpivot_text,
)
from payrisk.plans.shared_sql import (
    CARD_FEATURES,
    RAW_RECORDS,
    VALID_PURCHASES,
    strip_field,
    with_card_features,
)

FIRST_OCCURRENCES = f"""
SELECT * FROM (SELECT {strip_field("trans_num")} AS trans_num, message_id, position, received_at FROM ({RAW_RECORDS}))
WHERE trans_num IS NOT NULL QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY message_id, position) = 1"""


def _build_daily_samples_sql(values_sql: str) -> str:
    return f"""
    SELECT part, true AS is_current, {values_sql} FROM feed
    UNION ALL SELECT part, false, {values_sql} FROM history, (SELECT DISTINCT part FROM feed)"""


FEED_DRIFT = f"""
WITH feed AS MATERIALIZED (
    SELECT *, CAST(received_at AS DATE) AS part FROM ({with_card_features(f"({VALID_PURCHASES})")})),
history AS MATERIALIZED ({CARD_FEATURES})
SELECT part AS date, feature, 'ks' AS method, current_rows, ks_statistic AS statistic, drifted
FROM ({ks_tests(_build_daily_samples_sql(unpivot_numeric(DRIFT_NUMERIC_FEATURES)))})
UNION ALL
SELECT part, feature, 'psi', current_rows, psi, drifted
FROM ({psi_scores(_build_daily_samples_sql(unpivot_text(DRIFT_CATEGORICAL_FEATURES)))})"""
