"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.graph`."""

_FRAUD = "SELECT * FROM payments WHERE is_fraud"

FRAUD_GRAPH = f"""
WITH fraud AS ({_FRAUD})
SELECT 'edge' AS kind, transaction_id AS id, user_id AS src, merchant_id AS dst, created_at::TIMESTAMP AS created_at
FROM fraud
UNION SELECT 'user', user_id, NULL, NULL, NULL FROM fraud
UNION SELECT 'merchant', merchant_id, NULL, NULL, NULL FROM fraud"""

TRANSACTED_EDGES = """
SELECT user_id, merchant_id, count(*) AS payment_count, sum(amount) AS total_amount
FROM payments WHERE is_fraud IS NOT TRUE GROUP BY ALL"""

FRAUD_NETWORK = f"""
WITH edges AS ({TRANSACTED_EDGES}),
pairs AS (SELECT DISTINCT user_id, merchant_id FROM ({_FRAUD})),
peers AS (
    SELECT DISTINCT a.user_id, b.user_id AS peer FROM edges a JOIN edges b USING (merchant_id)
    WHERE a.user_id IN (SELECT user_id FROM pairs)),
paths AS (
    SELECT user_id, merchant_id, 1 AS hops FROM pairs SEMI JOIN edges USING (user_id, merchant_id)
    UNION
    SELECT p.user_id, p.merchant_id, 3
    FROM pairs p JOIN peers USING (user_id) JOIN edges e ON e.user_id = peer AND e.merchant_id = p.merchant_id)
SELECT user_id, merchant_id, name AS merchant_name, min(hops) AS hops
FROM paths LEFT JOIN merchants USING (merchant_id) GROUP BY ALL"""

FRAUD_USER_RANKING = f"""
SELECT user_id, name, count(*) AS fraud_count, row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
FROM ({_FRAUD}) LEFT JOIN user_profiles USING (user_id) GROUP BY user_id, name"""

FRAUD_RINGS = f"""
WITH RECURSIVE fraud AS ({_FRAUD}),
links AS (
    SELECT 'user' AS kind, user_id AS id, 'merchant' AS next_kind, merchant_id AS next_id FROM fraud
    UNION SELECT 'merchant', merchant_id, 'user', user_id FROM fraud),
reached(origin, kind, id) AS (
    SELECT DISTINCT user_id, 'user', user_id FROM fraud
    UNION SELECT origin, next_kind, next_id FROM reached JOIN links USING (kind, id)),
members AS (SELECT kind, id, min(origin) AS ring_id FROM reached GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT merchant_id) AS ring_merchants,
           count(*) AS ring_payments, sum(amount) AS ring_amount
    FROM fraud JOIN members ON kind = 'user' AND id = user_id GROUP BY ALL)
SELECT * FROM members JOIN rings USING (ring_id)"""

CASE_FILES = f"""
WITH found AS (
    SELECT user_id, u.name AS user_name, count(*) AS found_payments, sum(amount) AS found_amount
    FROM payments JOIN user_profiles u USING (user_id) JOIN merchants USING (merchant_id)
    WHERE transaction_id IN (SELECT transaction_id FROM disputes) GROUP BY ALL)
SELECT found.*, count(hops) AS network_merchants, count(*) FILTER (hops = 1) AS direct_merchants,
       coalesce(list(merchant_id ORDER BY hops, merchant_id) FILTER (hops > 0), [])[:50] AS nearest_merchants
FROM found LEFT JOIN ({FRAUD_NETWORK}) USING (user_id) GROUP BY ALL"""
