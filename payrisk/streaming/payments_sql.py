"""DuckDB reference queries for the output of :mod:`payrisk.streaming.payments` after all rows are processed."""

from payrisk.plans.intake_sql import VALIDATED_REQUESTS
from payrisk.plans.rollups_sql import HOURLY_PATTERNS
from payrisk.plans.shared_sql import FALLBACK_POINTS, STATUS, build_counter_ctes

REQUEST_DECISIONS = f"""
WITH RECURSIVE requests AS MATERIALIZED (SELECT * FROM ({VALIDATED_REQUESTS}) WHERE accepted),
paced AS (
    SELECT r.*, u.avg_amount,
           (SELECT count(*) FROM requests e
            WHERE e.user_id = r.user_id AND (e.created_at, e.request_id) < (r.created_at, r.request_id)
              AND epoch_us(r.created_at) - epoch_us(e.created_at) <= 3600000000) AS velocity_1h
    FROM requests r JOIN user_profiles u USING (user_id)),
points AS (SELECT request_id AS id, user_id, created_at, velocity_1h, {FALLBACK_POINTS} AS rule_points FROM paced),
{build_counter_ctes("points")}
SELECT id AS request_id, w.user_id, velocity_1h, base_risk, base_risk + w.rule_points AS score,
       score >= 70 AS flagged, {STATUS} AS status
FROM walked w JOIN points USING (id)"""

SUSPICIOUS_HOURS = f"""
SELECT date, hour, total_transactions, fraud_transactions, fraud_rate FROM ({HOURLY_PATTERNS}) WHERE suspicious"""
