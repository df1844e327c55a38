"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.quality`."""

QUALITY_REPORT = """
WITH errors(check_name, violations) AS (
    SELECT 'null_payments_user_id', count(*) FROM payments WHERE user_id IS NULL
    UNION ALL SELECT 'null_payments_merchant_id', count(*) FROM payments WHERE merchant_id IS NULL
    UNION ALL SELECT 'null_payments_amount', count(*) FROM payments WHERE amount IS NULL
    UNION ALL SELECT 'null_payments_created_at', count(*) FROM payments WHERE created_at IS NULL
    UNION ALL SELECT 'null_user_profiles_user_id', count(*) FROM user_profiles WHERE user_id IS NULL
    UNION ALL SELECT 'null_user_profiles_email', count(*) FROM user_profiles WHERE email IS NULL
    UNION ALL SELECT 'null_merchants_merchant_id', count(*) FROM merchants WHERE merchant_id IS NULL
    UNION ALL SELECT 'bad_amount', count(*) FROM payments WHERE amount <= 0
    UNION ALL SELECT 'bad_score', count(*) FROM payments WHERE fraud_score NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'bad_currency', count(*) FROM payments WHERE currency NOT IN ('EUR', 'USD', 'GBP', 'CAD', 'AUD')
    UNION ALL SELECT 'bad_status', count(*) FROM payments
              WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded', 'disputed')
    UNION ALL SELECT 'orphan_user', count(*) FROM payments ANTI JOIN user_profiles USING (user_id)
    UNION ALL SELECT 'orphan_merchant', count(*) FROM payments ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'orphan_event', count(*) FROM fraud_events ANTI JOIN payments USING (transaction_id)),
warnings(check_name, violations) AS (
    SELECT 'fraud_low_score', count(*) FROM payments WHERE is_fraud AND fraud_score < 70
    UNION ALL SELECT 'fraud_succeeded', count(*) FROM payments WHERE is_fraud AND status = 'succeeded'
    UNION ALL SELECT 'high_fraud_rate', if(5 * count(*) FILTER (is_fraud) > count(*), 1, 0) FROM payments
              WHERE created_at::TIMESTAMP >= TIMESTAMP '2024-01-31')
SELECT *, violations = 0 AS passed FROM (
    SELECT check_name, 'error' AS severity, violations FROM errors
    UNION ALL SELECT check_name, 'warning', violations FROM warnings
    UNION ALL SELECT 'overall', 'error', CAST(sum(violations) AS BIGINT) FROM errors)"""

CONSTRAINT_VIOLATIONS = """
WITH checks(check_name, violations) AS (
    SELECT 'unique_user_profiles_user_id', count(user_id) - count(DISTINCT user_id) FROM user_profiles
    UNION ALL SELECT 'unique_user_profiles_email', count(email) - count(DISTINCT email) FROM user_profiles
    UNION ALL SELECT 'unique_merchants_merchant_id', count(merchant_id) - count(DISTINCT merchant_id) FROM merchants
    UNION ALL SELECT 'unique_payments_transaction_id', count(transaction_id) - count(DISTINCT transaction_id)
              FROM payments
    UNION ALL SELECT 'unique_fraud_events_event_id', count(event_id) - count(DISTINCT event_id) FROM fraud_events
    UNION ALL SELECT 'unique_refunds_refund_id', count(refund_id) - count(DISTINCT refund_id) FROM refunds
    UNION ALL SELECT 'unique_disputes_transaction_id', count(transaction_id) - count(DISTINCT transaction_id)
              FROM disputes
    UNION ALL SELECT 'negative_payment', count(*) FROM payments WHERE amount < 0
    UNION ALL SELECT 'bad_severity', count(*) FROM fraud_events
              WHERE severity NOT IN ('low', 'medium', 'high', 'critical')
    UNION ALL SELECT 'bad_refund_status', count(*) FROM refunds
              WHERE status NOT IN ('pending', 'succeeded', 'failed', 'cancelled')
    UNION ALL SELECT 'negative_refund', count(*) FROM refunds WHERE amount < 0
    UNION ALL SELECT 'orphan_refund', count(*) FROM refunds ANTI JOIN payments USING (transaction_id))
SELECT *, violations = 0 AS passed FROM checks"""
