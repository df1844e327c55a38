"""DuckDB reference queries for the evaluation jobs in :mod:`payrisk.plans.payment_model`."""

_LABELLED_PREDICTIONS = """
SELECT CAST(created_at::TIMESTAMP AS DATE) AS date, CAST(is_fraud AS INT) AS actual, ml_fraud_probability AS score,
       CAST(ml_fraud_probability >= 0.70 AS INT) AS predicted
FROM payments WHERE is_fraud IS NOT NULL AND ml_fraud_probability IS NOT NULL"""

_PAIRWISE_AUC = (
    "avg(CASE WHEN f.score > o.score THEN 1 WHEN f.score = o.score THEN 0.5 ELSE 0 END)"
)

CONFUSION_MATRIX = f"""
SELECT actual, predicted, count(score) AS row_count,
       count(score) / greatest(sum(count(score)) OVER (PARTITION BY actual), 1) AS share_of_actual
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) LEFT JOIN ({_LABELLED_PREDICTIONS}) USING (actual, predicted)
GROUP BY actual, predicted"""

CLASSIFICATION_REPORT = f"""
WITH judged AS ({_LABELLED_PREDICTIONS}),
classes AS (
    SELECT label, count(*) FILTER (actual = class) AS support,
           count(*) FILTER (actual = class AND predicted = class) AS hits,
           hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(support, 1) AS r,
           if(hits > 0, 2 * p * r / (p + r), 0) AS f1
    FROM (VALUES ('non_fraud', 0), ('fraud', 1)) c(label, class) LEFT JOIN judged ON true GROUP BY label)
SELECT *, (SELECT coalesce(avg(CAST(actual = predicted AS INT)), 0) FROM judged) AS accuracy FROM (
    SELECT label, p AS "precision", r AS recall, f1, support FROM classes
    UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT) FROM classes
    UNION ALL SELECT 'weighted_avg', sum(p * weight), sum(r * weight), sum(f1 * weight), CAST(sum(support) AS BIGINT)
              FROM (SELECT *, support / greatest(sum(support) OVER (), 1) AS weight FROM classes))"""

ROC_CURVE = f"""
WITH judged AS ({_LABELLED_PREDICTIONS})
SELECT DISTINCT score AS threshold, count(*) FILTER (actual = 1) OVER down AS true_positives,
       count(*) FILTER (actual = 0) OVER down AS false_positives,
       true_positives / nullif(sum(actual) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - actual) OVER (), 0) AS fpr,
       (SELECT {_PAIRWISE_AUC} FROM judged f JOIN judged o ON f.actual = 1 AND o.actual = 0) AS auc
FROM judged WINDOW down AS (ORDER BY score DESC)"""

DAILY_MODEL_GATE = f"""
WITH judged AS (SELECT * FROM ({_LABELLED_PREDICTIONS}) WHERE date IS NOT NULL),
areas AS (
    SELECT date, {_PAIRWISE_AUC} AS auc FROM judged f JOIN judged o USING (date)
    WHERE f.actual = 1 AND o.actual = 0 GROUP BY date),
days AS (
    SELECT date, count(*) AS row_count, count(*) FILTER (actual = predicted) AS correct,
           2 * sum(actual * predicted) AS hits, greatest(sum(actual + predicted), 1) AS chances
    FROM judged GROUP BY date)
SELECT date, row_count, correct / row_count AS accuracy, hits / chances AS f1, auc,
       100 * correct >= 92 * row_count AND 100 * hits >= 85 * chances AS passed
FROM days LEFT JOIN areas USING (date)"""
