"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.card_preparation`."""

from payrisk.operators.card_features import MODEL_NUMERIC_FEATURES
from payrisk.plans.card_analysis_sql import unpivot_text
from payrisk.plans.card_preparation import LABEL_CODED, MODE_FILLED, NEIGHBOUR_FILLED
from payrisk.plans.shared_sql import CARD_FEATURES, finite, parse_iso_date

_CARDS = f"""
SELECT *, coalesce(trans_date_trans_time::TIMESTAMP < TIMESTAMP '2024-02-12', false) AS is_train
FROM ({CARD_FEATURES})"""

MODEL_FEATURES = f"""
SELECT row_id, cc_num, category, amt, ccn_len, bin, distance_km, age, trans_hour, is_fraud FROM ({CARD_FEATURES})"""

EXPLORATION_FEATURES = f"""
SELECT row_id, planar_km, age_years, CAST(isodow(made) - 1 AS INT) AS weekday, CAST(month(made) AS INT) AS month,
       dayname(made) AS day_name, monthname(made) AS month_name
FROM (SELECT *, trans_date_trans_time::TIMESTAMP AS made FROM ({CARD_FEATURES}))"""

_STANDARDISED_COLUMNS = ", ".join(
    f"""coalesce(({finite(name)} - avg({finite(name)}) FILTER (is_train) OVER ())
                 / coalesce(nullif(stddev_pop({finite(name)}) FILTER (is_train) OVER (), 0), 1), 0)"""
    for name in MODEL_NUMERIC_FEATURES
)
FEATURE_VECTORS = f"""
WITH cards AS ({_CARDS}),
fitted AS (
    SELECT coalesce(list(DISTINCT category ORDER BY category)[2:], []) AS categories
    FROM cards WHERE is_train AND category IS NOT NULL)
SELECT row_id, is_train,
       list_concat([CAST(if(known = category, 1, 0) AS DOUBLE) FOR known IN categories], [{_STANDARDISED_COLUMNS}]) AS features
FROM cards, fitted"""

_CODE_COLUMNS = ", ".join(
    f"CAST(max(code) FILTER (feature = '{name}') AS INT) AS {name}_code"
    for name in LABEL_CODED
)
LABEL_CODES = f"""
WITH labels AS (
    SELECT * REPLACE (coalesce(value, 'nan') AS value)
    FROM (SELECT row_id, is_train, dob, {unpivot_text(LABEL_CODED)} FROM ({_CARDS}))),
codes AS (
    SELECT feature, value, count(*) AS n, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS own
    FROM labels WHERE is_train GROUP BY feature, value),
fallbacks AS (SELECT feature, first(own ORDER BY n DESC, own) AS fallback FROM codes GROUP BY ALL)
SELECT row_id, {_CODE_COLUMNS}, CAST(count(*) - count(own) AS INT) AS unseen_count,
       CAST(coalesce({parse_iso_date("dob")} - DATE '1970-01-01', 0) AS INT) AS dob_days
FROM (SELECT *, coalesce(own, fallback, 0) AS code
      FROM labels LEFT JOIN codes USING (feature, value) LEFT JOIN fallbacks USING (feature))
GROUP BY row_id, dob"""

_IMPUTED_COLUMNS = ", ".join(
    f"max(coalesce(value, usual)) FILTER (feature = '{name}') AS {name}"
    for name in MODE_FILLED
)
MODE_IMPUTATION = f"""
WITH labels AS (SELECT row_id, is_train, {unpivot_text(MODE_FILLED)} FROM ({_CARDS})),
modes AS (
    SELECT feature, value AS usual FROM labels WHERE is_train AND value IS NOT NULL GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1)
SELECT row_id, {_IMPUTED_COLUMNS}, CAST(count(usual) FILTER (value IS NULL) AS INT) AS filled_count
FROM labels LEFT JOIN modes USING (feature) GROUP BY row_id"""

KNN_IMPUTATION = f"""
WITH points AS (SELECT row_id, is_train, [{", ".join(map(finite, NEIGHBOUR_FILLED))}] AS point FROM ({_CARDS})),
cells AS (SELECT *, unnest({list(NEIGHBOUR_FILLED)}) AS feature, unnest(point) AS value FROM points),
gaps AS (SELECT * FROM cells WHERE value IS NULL),
donors AS (SELECT * FROM cells WHERE is_train AND value IS NOT NULL),
nearest AS (
    SELECT g.row_id, feature, d.value,
           list_avg([(g.point[i] - d.point[i]) * (g.point[i] - d.point[i]) FOR i IN [1, 2, 3, 4, 5]]) AS distance
    FROM gaps g JOIN donors d USING (feature) WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g.row_id, feature ORDER BY distance, d.row_id) <= 5)
SELECT row_id, feature, coalesce(avg(n.value), any_value(overall)) AS filled
FROM gaps LEFT JOIN nearest n USING (row_id, feature)
     LEFT JOIN (SELECT feature, avg(value) AS overall FROM donors GROUP BY ALL) USING (feature)
GROUP BY ALL"""
