"""DuckDB reference queries for the pseudonymisation jobs in :mod:`payrisk.plans.privacy`."""

PSEUDONYMIZED_CARDS = """
SELECT row_id, sha256('demo-salt:' || number) AS card_hash,
       lpad(right(number, 4), CAST(length(number) AS INT), '*') AS card_masked,
       trans_date_trans_time::TIMESTAMP AS trans_date_trans_time, merchant, category, amt, is_fraud
FROM (SELECT *, CAST(cc_num AS VARCHAR) AS number FROM card_history)"""

PSEUDONYMIZED_PAYMENTS = """
SELECT transaction_id, sha256('demo-salt:' || user_id) AS user_hash, merchant_id, amount, currency, status,
       card_last4, is_fraud, created_at::TIMESTAMP AS created_at
FROM payments"""
