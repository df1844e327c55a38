"""DuckDB reference query for :func:`payrisk.plans.end_to_end.requests_to_warehouse`."""

from payrisk.plans.intake_sql import PROCESSED_PAYMENTS
from payrisk.plans.rollups_sql import DAILY_STATS

UPDATED_DAILY_STATS = f"""
WITH store AS MATERIALIZED (
    SELECT * REPLACE (created_at::TIMESTAMP AS created_at) FROM payments
    UNION ALL BY NAME FROM ({PROCESSED_PAYMENTS}) ANTI JOIN payments USING (transaction_id)),
counts AS (
    SELECT created_at::DATE AS date, count(request_id) AS added_transactions, count(*) AS source_rows,
           count(*) FILTER (is_fraud) AS fraud_edges
    FROM store GROUP BY ALL)
SELECT daily.*, added_transactions, source_rows, source_rows = total_transactions AS reconciled, fraud_edges
FROM ({DAILY_STATS.replace("FROM payments", "FROM store")}) daily JOIN counts USING (date)"""
