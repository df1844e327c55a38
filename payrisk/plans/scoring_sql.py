"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.scoring`."""

from payrisk.plans.shared_sql import FALLBACK_POINTS, STATUS, build_counter_ctes

# Payment ``e`` was made by the same user before payment ``p``.
_EARLIER_PAYMENT_CONDITION = """e.user_id = p.user_id
    AND (e.created_at < p.created_at OR e.created_at = p.created_at AND e.transaction_id < p.transaction_id)"""
_MICROS_SINCE = "epoch_us(p.created_at) - epoch_us(e.created_at)"

_WITH_VELOCITY = f"""
SELECT p.* REPLACE (p.created_at::TIMESTAMP AS created_at),
       (SELECT count(*) FROM payments e WHERE {_EARLIER_PAYMENT_CONDITION} AND {_MICROS_SINCE} <= 3600000000) AS velocity_1h
FROM payments p"""

_WITH_PROFILE = f"""
SELECT p.*, CAST(hour(p.created_at) AS INT) AS hour, coalesce(u.avg_amount, 0) AS avg_amount,
       coalesce(u.total_transactions, 0) AS user_total_tx
FROM ({_WITH_VELOCITY}) p JOIN user_profiles u USING (user_id)"""

_WITH_RULE_SCORE = f"""
SELECT *, least(100, if(amount > 500, 30, 0) + if(amount > 1000, 20, 0)
                     + if(avg_amount > 0 AND amount > 3 * avg_amount, 25, 0)
                     + if(velocity_1h >= 5, 35, if(velocity_1h >= 3, 20, 0)) + if(hour BETWEEN 3 AND 6, 15, 0)
                     + if(user_total_tx < 5 AND amount > 300, 20, 0)) AS score
FROM ({_WITH_PROFILE})"""

RISK_FEATURES = f"""
SELECT transaction_id, amount, hour, velocity_1h, avg_amount AS avg_amount_user, user_total_tx,
       if(avg_amount > 0, CAST(amount - avg_amount AS DOUBLE) / avg_amount, 0) AS amount_deviation,
       if(amount > 500, 1, 0) AS high_amount, if(hour BETWEEN 3 AND 6, 1, 0) AS unusual_hour,
       if(velocity_1h >= 5, 1, 0) AS high_velocity, if(user_total_tx < 5, 1, 0) AS new_user
FROM ({_WITH_PROFILE})"""

RULE_SCORES = f"""
SELECT transaction_id, score, score / 100 AS probability, score >= 70 AS flagged, {STATUS} AS status,
       CASE WHEN score >= 70 THEN 'danger' WHEN score >= 40 THEN 'warning' ELSE 'success' END AS band
FROM ({_WITH_RULE_SCORE})"""

FALLBACK_SCORES = f"""
SELECT transaction_id, {FALLBACK_POINTS} AS score, score / 100 AS probability, score >= 70 AS flagged,
       {STATUS} AS status
FROM ({_WITH_PROFILE})"""

CARRIED_RISK_SCORES = f"""
WITH RECURSIVE points AS (
    SELECT transaction_id AS id, user_id, created_at, {FALLBACK_POINTS} AS rule_points
    FROM ({_WITH_PROFILE}) WHERE created_at IS NOT NULL),
{build_counter_ctes("points")}
SELECT id AS transaction_id, user_id, rule_points, base_risk, base_risk + rule_points AS score, score >= 70 AS flagged
FROM walked"""

REVIEW_QUEUE = f"""
SELECT transaction_id, user_id, amount, created_at, score,
       score BETWEEN 70 AND 89 AS by_score, amount > 5000 AS by_amount,
       [name FOR name IN [
           if(amount > 500, 'high_amount', NULL), if(amount > 1000, 'very_high_amount', NULL),
           if(avg_amount > 0 AND amount > 3 * avg_amount, 'unusual_amount', NULL),
           if(velocity_1h >= 3, 'velocity', NULL), if(hour BETWEEN 3 AND 6, 'unusual_hour', NULL),
           if(user_total_tx < 5 AND amount > 300, 'new_user_amount', NULL)
       ] IF name IS NOT NULL] AS rules
FROM ({_WITH_RULE_SCORE}) WHERE by_score OR by_amount"""

_OUTCOMES = """
       count(*) FILTER (is_fraud AND hit) AS tp, count(*) FILTER (NOT is_fraud AND hit) AS fp,
       count(*) FILTER (is_fraud AND NOT hit) AS fn, count(*) FILTER (NOT is_fraud AND NOT hit) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       coalesce(sum(amount) FILTER (is_fraud AND NOT hit), 0) AS missed_amount"""

SCORER_OUTCOMES = f"""
WITH verdicts AS (
    SELECT is_fraud, amount, unnest(['stored', 'rules', 'carried']) AS scorer,
           unnest([coalesce(fraud_score >= 70, false), r.score >= 70, c.flagged]) AS hit
    FROM ({_WITH_RULE_SCORE}) r JOIN ({CARRIED_RISK_SCORES}) c USING (transaction_id))
SELECT scorer, {_OUTCOMES}
FROM (SELECT unnest(['stored', 'rules', 'carried']) AS scorer) LEFT JOIN verdicts USING (scorer) GROUP BY scorer"""

RULE_OUTCOMES = f"""
WITH verdicts AS (
    SELECT is_fraud, amount,
           unnest(['high_amount', 'very_high_amount', 'unusual_amount', 'velocity', 'unusual_hour',
                   'new_user_amount']) AS rule,
           unnest([amount > 500, amount > 1000, avg_amount > 0 AND amount > 3 * avg_amount, velocity_1h >= 3,
                   coalesce(hour BETWEEN 3 AND 6, false), user_total_tx < 5 AND amount > 300]) AS hit
    FROM ({_WITH_PROFILE}))
SELECT rule, {_OUTCOMES} FROM verdicts GROUP BY rule"""

FRAUD_EVENTS = f"""
WITH frauds AS (SELECT * FROM ({_WITH_VELOCITY}) WHERE is_fraud)
SELECT transaction_id, 'amount_threshold_exceeded' AS rule_triggered, 'high' AS severity,
       30 AS score_contribution, '{{"amount": ' || amount || '}}' AS details, created_at
FROM frauds WHERE amount > 500
UNION ALL
SELECT transaction_id, 'velocity_check_failed', 'critical', 35, '{{"velocity": ' || velocity_1h || '}}', created_at
FROM frauds WHERE velocity_1h >= 5"""

AUDIT_RECORDS = """
SELECT transaction_id, 'transaction_created' AS event_type, fraud_score,
       CASE WHEN status = 'failed' AND fraud_score >= 90 OR status = 'pending' AND fraud_score BETWEEN 70 AND 89
                 OR status = 'succeeded' AND fraud_score < 70 THEN status END AS status,
       created_at::TIMESTAMP AS created_at, status AS current_status
FROM payments"""

LIVE_CACHE_ENTRIES = """
WITH known AS (
    SELECT * REPLACE (created_at::TIMESTAMP AS created_at) FROM payments
    WHERE created_at::TIMESTAMP <= TIMESTAMP '2024-03-01'),
frauds AS (
    SELECT user_id, created_at, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) AS previous
    FROM known WHERE is_fraud),
last_runs AS (
    SELECT user_id, max(created_at) AS started FROM frauds
    WHERE previous IS NULL OR created_at >= previous + INTERVAL 24 HOUR GROUP BY user_id)
SELECT * FROM (
    SELECT 'fraud_score' AS kind, transaction_id AS id, CAST(fraud_score AS BIGINT) AS value,
           created_at + INTERVAL 1 HOUR AS expires_at
    FROM known WHERE fraud_score IS NOT NULL
    UNION ALL
    SELECT 'user_fraud', user_id, count(*), max(created_at) + INTERVAL 24 HOUR
    FROM frauds JOIN last_runs USING (user_id) WHERE created_at >= started GROUP BY user_id)
WHERE expires_at > TIMESTAMP '2024-03-01'"""

NOVELTY_FLAGS = f"""
WITH timed AS (
    SELECT p.*, m.category FROM payments p LEFT JOIN merchants m USING (merchant_id) WHERE p.created_at IS NOT NULL),
usual AS (
    SELECT p.transaction_id, e.device_type AS usual_device
    FROM timed p JOIN timed e ON {_EARLIER_PAYMENT_CONDITION} AND e.device_type IS NOT NULL
    GROUP BY p.transaction_id, e.device_type
    QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY count(*) DESC, e.device_type) = 1)
SELECT transaction_id,
       card_last4 IS NOT NULL
           AND NOT EXISTS (FROM timed e WHERE {_EARLIER_PAYMENT_CONDITION} AND e.card_last4 = p.card_last4) AS new_card,
       category IS NOT NULL AND NOT EXISTS (FROM timed e WHERE {_EARLIER_PAYMENT_CONDITION} AND e.category = p.category) AS new_category,
       coalesce(ip_address <> lag(ip_address) OVER (PARTITION BY user_id ORDER BY created_at, transaction_id), false)
           AS ip_changed,
       usual_device, coalesce(device_type <> usual_device, false) AS unusual_device
FROM timed p LEFT JOIN usual USING (transaction_id)"""

TIMING_FLAGS = f"""
SELECT p.transaction_id, min({_MICROS_SINCE}) AS gap_micros,
       coalesce(gap_micros <= 900000000, false) AS rapid_succession,
       count(*) FILTER (e.status = 'failed' AND {_MICROS_SINCE} <= 1200000000) AS recent_failures,
       p.status = 'failed' AND recent_failures > 0 AS repeated_failure,
       p.amount > 500 AND isodow(p.created_at::TIMESTAMP) >= 6 AS weekend_large
FROM payments p LEFT JOIN (SELECT p.transaction_id AS later, e.* FROM payments p JOIN payments e ON {_EARLIER_PAYMENT_CONDITION}) e
     ON e.later = p.transaction_id
WHERE p.created_at IS NOT NULL
GROUP BY p.transaction_id, p.status, p.amount, p.created_at"""

IP_RISK_FLAGS = """
WITH events AS (SELECT event_id, rule_triggered, if(json_valid(details), details, NULL) AS details FROM fraud_events),
addresses AS (
    SELECT details ->> '$.ip' AS ip_address, bool_or(rule_triggered = 'exit_node') AS exit_node,
           bool_or(rule_triggered = 'risky_address') AS high_risk,
           arg_max(details ->> '$.ip_country', event_id) FILTER (json_type(details, '$.ip_country') = 'VARCHAR')
               AS ip_country
    FROM events WHERE json_type(details, '$.ip') = 'VARCHAR' GROUP BY ALL)
SELECT transaction_id, coalesce(exit_node, false) AS exit_node, coalesce(high_risk, false) AS high_risk, ip_country,
       coalesce(upper(ip_country) <> upper(country), false) AS country_mismatch
FROM payments LEFT JOIN addresses USING (ip_address) LEFT JOIN user_profiles USING (user_id)"""
