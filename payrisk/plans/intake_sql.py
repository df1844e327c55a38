"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.intake`."""

from payrisk.plans.shared_sql import FALLBACK_POINTS, STATUS, build_counter_ctes

VALIDATED_REQUESTS = """
SELECT *, [error FOR error IN [
           if(user_id IS NULL, 'missing_user', NULL),
           if(merchant_id IS NULL, 'missing_merchant', NULL),
           if(amount IS NULL, 'missing_amount', NULL),
           if(payment_method IS NULL, 'missing_method', NULL),
           if(amount <= 0, 'bad_amount', NULL),
           if(currency NOT IN ('EUR', 'USD', 'GBP', 'CAD', 'AUD'), 'bad_currency', NULL),
           if(user_id IS NOT NULL AND NOT known_user, 'unknown_user', NULL),
           if(merchant_id IS NOT NULL AND NOT known_merchant, 'unknown_merchant', NULL)
       ] IF error IS NOT NULL] AS errors, len(errors) = 0 AS accepted
FROM (SELECT DISTINCT
             * REPLACE (coalesce(currency, 'EUR') AS currency, coalesce(device_type, 'mobile') AS device_type),
             user_id IN (SELECT user_id FROM user_profiles) AS known_user,
             merchant_id IN (SELECT merchant_id FROM merchants) AS known_merchant
      FROM payment_requests)"""

REQUEST_ERRORS = f"SELECT request_id, currency, device_type, errors, accepted FROM ({VALIDATED_REQUESTS})"

PAYMENT_IDS = """
SELECT request_id, base || if(ordinal > 1, '_' || ordinal, '') AS transaction_id, ordinal
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY base ORDER BY created_at, request_id) AS INT) AS ordinal
      FROM (SELECT DISTINCT request_id, created_at,
                   'txn_' || strftime(created_at::TIMESTAMP, '%Y%m%d%H%M%S') || '_' || right(user_id, 4) AS base
            FROM payment_requests WHERE user_id IS NOT NULL))"""

PROCESSED_PAYMENTS = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT * FROM ({VALIDATED_REQUESTS}) JOIN ({PAYMENT_IDS}) USING (request_id) WHERE accepted),
paced AS (
    SELECT r.*, u.avg_amount,
           (SELECT count(*) FROM requests e
            WHERE e.user_id = r.user_id AND (e.created_at, e.request_id) < (r.created_at, r.request_id)
              AND epoch_us(r.created_at) - epoch_us(e.created_at) <= 3600000000)
           + (SELECT count(*) FROM payments p
              WHERE p.user_id = r.user_id
                AND epoch_us(r.created_at) - epoch_us(p.created_at) BETWEEN 0 AND 3600000000) AS velocity_1h
    FROM requests r JOIN user_profiles u USING (user_id)),
points AS (SELECT request_id AS id, user_id, created_at, {FALLBACK_POINTS} AS rule_points FROM paced),
{build_counter_ctes("points")}
SELECT request_id, transaction_id, user_id, merchant_id, amount, currency, {STATUS} AS status, payment_method,
       card_last4, score >= 70 AS is_fraud, score AS fraud_score, score / 100 AS ml_fraud_probability,
       ip_address, device_type, created_at::TIMESTAMP AS created_at
FROM requests JOIN (SELECT id AS request_id, base_risk + rule_points AS score FROM walked) USING (request_id)"""
