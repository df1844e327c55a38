"""DuckDB reference queries for the jobs in :mod:`payrisk.plans.ci_logs`."""

from payrisk.plans.shared_sql import finite

_RESULTS = (
    "SELECT DISTINCT * REPLACE (created_at::TIMESTAMP AS created_at) FROM test_results"
)

CLASSIFIED_LOGS = f"""
SELECT log_id, run_id, test_name, test_file,
       CASE WHEN contains(test_file, 'unit') THEN 'unit' WHEN contains(test_file, 'integration') THEN 'integration'
            ELSE 'other' END AS test_category,
       CASE test_category WHEN 'unit' THEN 1 WHEN 'integration' THEN 2 END AS test_gate, status,
       TRY_CAST(trunc(duration_s * 1000) AS BIGINT) AS duration_ms,
       if(status = 'failed', left(failure_text, 500), NULL) AS error_message, created_at
FROM ({_RESULTS})"""

CLOSED_RUNS = f"""
SELECT run_id, r.git_commit_hash, git_branch, environment, started_at::TIMESTAMP AS started_at,
       TIMESTAMP '2024-03-01' AS completed_at, count(log_id) AS total_tests,
       count(*) FILTER (status = 'passed') AS passed_tests, count(*) FILTER (status = 'failed') AS failed_tests,
       count(*) FILTER (status = 'skipped') AS skipped_tests
FROM test_runs r LEFT JOIN ({_RESULTS}) USING (run_id) GROUP BY ALL"""

RECENT_KPIS = f"""
SELECT count(*) AS total_tests, count(*) FILTER (status = 'passed') AS passed_tests,
       100 * passed_tests / greatest(total_tests, 1) AS pass_pct, coalesce(avg(duration_ms), 0) AS avg_duration_ms
FROM ({CLASSIFIED_LOGS}) WHERE created_at >= TIMESTAMP '2024-02-29'"""

ACCURACY_TREND = f"""
SELECT CAST(created_at AS DATE) AS date, count({finite("model_accuracy")}) AS measurements,
       avg({finite("model_accuracy")}) AS accuracy, round(accuracy, 9) < 0.92 AS below_floor
FROM ({_RESULTS}) WHERE test_name = 'test_model_accuracy_threshold' AND created_at >= TIMESTAMP '2024-01-31'
GROUP BY date"""

LATEST_FAILURES = f"""
SELECT log_id, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, log_id) AS INT) AS rank, test_name,
       left(failure_text, 500) AS error_message, created_at, git_commit_hash
FROM ({_RESULTS}) WHERE status = 'failed' QUALIFY rank <= 10"""
