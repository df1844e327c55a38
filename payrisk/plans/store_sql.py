"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.store`."""

from payrisk.plans.shared_sql import divide_half_up

TABLE_COUNTS = f"""
SELECT *, {divide_half_up("100 * fraud_rows", "row_count", 5)} AS fraud_rate FROM (
    SELECT 'payments' AS table_name, count(*) AS row_count, count(*) FILTER (is_fraud) AS fraud_rows FROM payments
    UNION ALL SELECT 'card_history', count(*), count(*) FILTER (is_fraud = 1) FROM card_history
    UNION ALL SELECT 'user_profiles', count(*), NULL FROM user_profiles
    UNION ALL SELECT 'merchants', count(*), NULL FROM merchants
    UNION ALL SELECT 'fraud_events', count(*), NULL FROM fraud_events
    UNION ALL SELECT 'refunds', count(*), NULL FROM refunds
    UNION ALL SELECT 'disputes', count(*), NULL FROM disputes
    UNION ALL SELECT 'product_catalog', count(*), NULL FROM product_catalog)"""

MERCHANT_FRAUD_STATS = f"""
SELECT merchant_id, name AS merchant_name, category, count(transaction_id) AS total_transactions,
       count(*) FILTER (is_fraud) AS fraud_transactions,
       {divide_half_up("100 * count(*) FILTER (is_fraud)", "count(transaction_id)", 5)} AS fraud_rate,
       sum(amount) AS total_amount, {divide_half_up("sum(amount)", "count(transaction_id)", 15)} AS avg_amount
FROM merchants LEFT JOIN payments USING (merchant_id) GROUP BY merchant_id, name, category"""

TOP_MERCHANTS = f"""
SELECT merchant_id, CAST(row_number() OVER (ORDER BY s.total_amount DESC NULLS LAST, merchant_id) AS INT) AS rank,
       merchant_name AS name, category, total_transactions, coalesce(total_amount, 0) AS total_amount,
       fraud_transactions, CAST(coalesce(fraud_rate, 0) AS DECIMAL(5, 2)) AS fraud_rate
FROM ({MERCHANT_FRAUD_STATS}) s QUALIFY rank <= 10"""

CURRENT_PROFILES = f"""
SELECT *, (total_transactions IS DISTINCT FROM stored_total_transactions)
          OR (avg_amount IS DISTINCT FROM stored_avg_amount) AS is_stale
FROM (
    SELECT user_id, count(amount) AS total_transactions, {divide_half_up("sum(amount)", "count(amount)", 15)} AS avg_amount,
           u.total_transactions AS stored_total_transactions, u.avg_amount AS stored_avg_amount
    FROM user_profiles u LEFT JOIN (FROM payments WHERE status = 'succeeded' AND is_fraud IS NOT TRUE) USING (user_id)
    GROUP BY user_id, u.total_transactions, u.avg_amount)"""

MERCHANT_LOSSES = """
WITH volumes AS (
    SELECT merchant_id, count(*) AS payments, sum(amount) AS paid, sum(amount) FILTER (is_fraud) AS lost
    FROM payments GROUP BY ALL),
events AS (
    SELECT merchant_id, count(*) AS events FROM fraud_events JOIN payments USING (transaction_id)
    WHERE severity = 'critical' GROUP BY ALL),
repaid AS (
    SELECT merchant_id, count(*) AS refunds, sum(r.amount) AS refunded
    FROM refunds r JOIN payments USING (transaction_id) WHERE r.status = 'succeeded' GROUP BY ALL),
contested AS (
    SELECT merchant_id, count(*) AS disputes, sum(amount) AS disputed FROM payments
    WHERE transaction_id IN (SELECT transaction_id FROM disputes) GROUP BY ALL)
SELECT merchant_id, coalesce(v.payments, 0) AS total_transactions, coalesce(paid, 0) AS total_amount,
       coalesce(lost, 0) AS fraud_amount, coalesce(e.events, 0) AS critical_events,
       coalesce(r.refunds, 0) AS refund_count, coalesce(refunded, 0) AS refund_amount,
       coalesce(c.disputes, 0) AS disputed_transactions, coalesce(disputed, 0) AS disputed_amount
FROM merchants LEFT JOIN volumes v USING (merchant_id) LEFT JOIN events e USING (merchant_id)
     LEFT JOIN repaid r USING (merchant_id) LEFT JOIN contested c USING (merchant_id)"""

DETAILED_PAYMENTS = """
SELECT transaction_id, amount, currency, status, p.created_at::TIMESTAMP AS created_at, is_fraud, fraud_score,
       ml_fraud_probability, user_id, email, u.name AS user_name, u.country AS user_country, merchant_id,
       m.name AS merchant_name, category AS merchant_category, risk_score AS merchant_risk_score,
       (SELECT count(*) FROM fraud_events e WHERE e.transaction_id = p.transaction_id) AS fraud_events_count
FROM payments p JOIN user_profiles u USING (user_id) JOIN merchants m USING (merchant_id)"""

DISPUTED_PAYMENTS = """
SELECT transaction_id, user_id, merchant_id, amount, currency, status, payment_method, card_last4, is_fraud,
       fraud_score, nullif(ml_fraud_probability, 0) AS ml_fraud_probability, p.created_at::TIMESTAMP AS created_at,
       ip_address, device_type, email AS user_email, u.name AS user_name, m.name AS merchant_name,
       category AS merchant_category
FROM payments p JOIN user_profiles u USING (user_id) JOIN merchants m USING (merchant_id)
WHERE transaction_id IN (SELECT transaction_id FROM disputes)"""

PAYMENT_PAGES = """
SELECT page,
       CAST(row_number() OVER (PARTITION BY page ORDER BY created_at DESC NULLS LAST, transaction_id) AS INT)
           AS position,
       transaction_id, user_id, merchant_id, amount, currency, status, is_fraud, fraud_score,
       created_at::TIMESTAMP AS created_at
FROM (SELECT 'all' AS page, 0 AS skipped, * FROM payments UNION ALL SELECT 'fraud', 20, * FROM payments WHERE is_fraud)
QUALIFY position - skipped BETWEEN 1 AND 20"""

CATALOG_PRODUCTS = """
SELECT catalog_id, CAST(place - 1 AS INT) AS position, merchant_id, product.sku, product.name, product.price,
       product.category
FROM product_catalog LEFT JOIN (
    SELECT catalog_id, unnest(products) AS product, generate_subscripts(products, 1) AS place FROM product_catalog
) USING (catalog_id)"""

REPLY_DESCRIPTORS = r"""
WITH replies AS (
    SELECT dispute_id, arg_max(member.value, member.id) AS reply
    FROM disputes, json_each(if(json_valid(evidence), evidence, NULL)) member
    WHERE member.key = 'merchant_reply' GROUP BY dispute_id),
worded AS (
    SELECT dispute_id, length(reply ->> '$') AS letters,
           [lower(word) FOR word IN regexp_extract_all(reply ->> '$', '\pL+')] AS words
    FROM replies WHERE json_type(reply) = 'VARCHAR')
SELECT dispute_id, CAST(letters AS INT) AS text_length,
       CAST(len([w FOR w IN words IF w IN ('thanks', 'glad', 'resolved', 'happy')]) AS INT) AS positive_words,
       CAST(len([w FOR w IN words IF w IN ('wrong', 'stolen', 'broken', 'late')]) AS INT) AS negative_words,
       (positive_words - negative_words) / greatest(positive_words + negative_words, 1) AS sentiment,
       list_has_any(words, ['sorry', 'apologize']) AS refusal
FROM worded"""
