"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.rollups` and the stored rollups."""

from payrisk.plans.shared_sql import FACT_ROWS, FRAUD_RATE, MEAN_AMOUNT

_FACT_WITH_DATE = f"(SELECT *, CAST(created_at AS DATE) AS date FROM ({FACT_ROWS}))"
_COUNT = "count(*) AS total_transactions"
_AMOUNT = "sum(amount) AS total_amount"
_FRAUDS = "count(*) FILTER (is_fraud = 1) AS fraud_transactions"

DAILY_STATS = f"""
SELECT date, {_COUNT}, {_AMOUNT}, {MEAN_AMOUNT} AS avg_amount, {_FRAUDS},
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount, {FRAUD_RATE} AS fraud_rate,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT merchant_id) AS unique_merchants
FROM {_FACT_WITH_DATE} GROUP BY date"""

MERCHANT_DAILY_STATS = f"""
SELECT date, merchant_id, merchant_category, {_COUNT}, {_AMOUNT}, {_FRAUDS}, {FRAUD_RATE} AS fraud_rate
FROM {_FACT_WITH_DATE} GROUP BY ALL"""

USER_DAILY_STATS = f"""
SELECT date, user_id, country, {_COUNT}, {_AMOUNT}, {MEAN_AMOUNT} AS avg_amount, {_FRAUDS}
FROM {_FACT_WITH_DATE} GROUP BY ALL"""

CATEGORY_DAILY_STATS = f"""
SELECT date, merchant_category, {_COUNT}, {_FRAUDS}, {_AMOUNT}, {MEAN_AMOUNT} AS avg_amount
FROM {_FACT_WITH_DATE} GROUP BY ALL"""

HOURLY_PATTERNS = f"""
SELECT *, fraud_rate > 30 AS suspicious,
       if(fraud_rate > 30, lpad(CAST(hour AS VARCHAR), 2, '0') || 'h: ' || round(fraud_rate, 1) || '% fraud', NULL)
           AS label
FROM (SELECT date, CAST(hour(created_at) AS INT) AS hour, {_COUNT}, {_FRAUDS}, {FRAUD_RATE} AS fraud_rate,
             {MEAN_AMOUNT} AS avg_amount
      FROM {_FACT_WITH_DATE} GROUP BY ALL)"""

FRAUD_RATE_TREND = f"""
SELECT date, CAST(row_number() OVER (ORDER BY date DESC) AS INT) AS position, {_COUNT}, {_FRAUDS},
       {FRAUD_RATE} AS fraud_rate
FROM {_FACT_WITH_DATE} WHERE created_at >= TIMESTAMP '2024-02-23 09:30:00' GROUP BY date"""

EXACT_ACTIVE_COUNTS = f"""
SELECT d.date, count(*) FILTER (f.date = d.date) AS total_transactions,
       count(DISTINCT user_id) FILTER (f.date = d.date) AS users_day,
       count(DISTINCT merchant_id) FILTER (f.date = d.date) AS merchants_day,
       count(DISTINCT user_id) AS users_week, count(DISTINCT merchant_id) AS merchants_week
FROM (SELECT DISTINCT date FROM {_FACT_WITH_DATE}) d JOIN {_FACT_WITH_DATE} f ON f.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date"""
