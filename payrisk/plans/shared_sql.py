"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The reference queries define each job's expected output with default parameters, and the tests compare job
results against them. They assume a UTC session with the input tables registered as views.
"""

from payrisk.sources.card_feed import RECORD_FIELDS


def divide_half_up(dividend: str, divisor: str, precision: int) -> str:
    """Build SQL that divides in integer cents and rounds half up to two decimal places."""
    cents = f"CAST(({dividend}) * 100 AS HUGEINT)"
    rounded = (
        f"sign({cents}) * ((2 * abs({cents}) + {divisor}) // nullif(2 * {divisor}, 0))"
    )
    return f"CAST(CAST({rounded} AS DECIMAL(18, 0)) * 0.01 AS DECIMAL({precision}, 2))"


def finite(value: str) -> str:
    """Build SQL that casts a value to double, returning null for NaN or infinity."""
    return (
        f"CASE WHEN isfinite(CAST({value} AS DOUBLE)) THEN CAST({value} AS DOUBLE) END"
    )


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd date, returning null if it is invalid."""
    well_formed = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} NOT LIKE '0000%'"
    return f"CASE WHEN {well_formed} THEN TRY_CAST({text} AS DATE) END"


def strip_field(field: str) -> str:
    """Build SQL that trims leading and trailing whitespace from a raw feed field."""
    return f"""trim("{field}", ' ' || chr(9) || chr(10) || chr(13))"""


def cast_field(field: str) -> str:
    """Build SQL that trims a raw feed field and casts it to its declared type, returning null if it is malformed."""
    text = strip_field(field)
    data_type = RECORD_FIELDS[field]
    if data_type == "string":
        return text
    if data_type == "double":
        is_numeric = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        return (
            f"CASE WHEN {is_numeric} THEN {finite(f'TRY_CAST({text} AS DOUBLE)')} END"
        )
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {data_type}) END"


def with_card_features(source: str) -> str:
    """Build a query that adds all derived card features to ``source``."""
    lat, long, merch_lat, merch_long = (
        finite(f'"{name}"') for name in ("lat", "long", "merch_lat", "merch_long")
    )
    return f"""
    SELECT * EXCLUDE (y1, x1, y2, x2, born, digits),
           CAST(length(digits) AS INT) AS ccn_len, CAST(left(digits, 6) AS INT) AS bin,
           CASE WHEN y1 + x1 + y2 + x2 IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(abs(
               pow(sin((radians(y2) - radians(y1)) / 2), 2)
               + cos(radians(y1)) * cos(radians(y2)) * pow(sin((radians(x2) - radians(x1)) / 2), 2)
           )))) END AS distance_km,
           111.12 * sqrt(pow(y1 - y2, 2) + pow((x1 - x2) * cos(radians((y1 + y2) / 2)), 2)) AS planar_km,
           CAST(floor((DATE '2024-03-01' - born) / 365) AS INT) AS age,
           CAST(2024 - year(born) AS INT) AS age_years,
           CAST(hour(trans_date_trans_time::TIMESTAMP) AS INT) AS trans_hour
    FROM (SELECT *, {lat} AS y1, {long} AS x1, {merch_lat} AS y2, {merch_long} AS x2,
                 {parse_iso_date("dob")} AS born, ltrim(CAST(cc_num AS VARCHAR), '-') AS digits
          FROM {source})"""


def build_counter_ctes(points_table: str) -> str:
    """Build the ``ordered`` and ``walked`` CTEs, which compute ``base_risk`` recursively, row by row.

    ``points_table`` must have the columns ``id``, ``user_id``, ``created_at`` and ``rule_points``.
    """
    return f"""
ordered AS MATERIALIZED (
    SELECT id, user_id, epoch_us(created_at) AS micros, rule_points,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS step
    FROM {points_table}),
walked(id, user_id, step, micros, rule_points, base_risk, last_flag) AS (
    SELECT id, user_id, step, micros, rule_points, 0, micros FROM ordered WHERE step = 1
    UNION ALL
    SELECT o.id, o.user_id, o.step, o.micros, o.rule_points,
           CASE WHEN o.micros - w.flagged_at < 86400000000 THEN w.counter ELSE 0 END, w.flagged_at
    FROM (SELECT user_id, step, base_risk + CAST(base_risk + rule_points >= 70 AS INT) AS counter,
                 CASE WHEN base_risk + rule_points >= 70 THEN micros ELSE last_flag END AS flagged_at
          FROM walked) w
    JOIN ordered o ON o.user_id = w.user_id AND o.step = w.step + 1)"""


FRAUD_RATE = divide_half_up("100 * sum(is_fraud)", "count(*)", 5)
MEAN_AMOUNT = divide_half_up("sum(amount)", "count(*)", 15)
STATUS = "CASE WHEN score >= 90 THEN 'failed' WHEN score >= 70 THEN 'pending' ELSE 'succeeded' END"
FALLBACK_POINTS = """
    if(amount > 500, 30, 0) + if(avg_amount <> 0 AND amount > 3 * avg_amount, 25, 0)
    + if(velocity_1h >= 5, 35, 0) + if(hour(created_at::TIMESTAMP) BETWEEN 3 AND 6, 20, 0)"""

FACT_ROWS = """
SELECT p.transaction_id, p.user_id, p.merchant_id, p.amount, p.currency, p.status, p.payment_method,
       if(p.is_fraud, 1, 0) AS is_fraud, coalesce(p.fraud_score, 0) AS fraud_score,
       date_trunc('second', p.created_at::TIMESTAMP) AS created_at, u.country, m.category AS merchant_category
FROM payments p JOIN user_profiles u USING (user_id) JOIN merchants m USING (merchant_id)
WHERE p.created_at IS NOT NULL"""

CARD_FEATURES = with_card_features("card_history")

_NAMED_VALUES = ", ".join(
    f"""record[len(names) + 1 - list_position(list_reverse(names), '{field}')] AS "{field}" """
    for field in RECORD_FIELDS
)
RAW_RECORDS = f"""
WITH contents AS (
    SELECT message_id, received_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'VARCHAR' THEN body ->> '$' END END AS text
    FROM card_feed),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
    FROM contents),
layouts AS (
    SELECT message_id, received_at, list_has_all(json_keys(object), ['columns', 'data']) AS is_table,
           if(is_table, object ->> '$.columns[*]', json_keys(object)) AS names,
           if(is_table, [item ->> '$[*]' FOR item IN json_extract(object, '$.data[*]') IF json_type(item) = 'ARRAY'],
              [object ->> '$.*']) AS records
    FROM objects WHERE object IS NOT NULL)
SELECT message_id, CAST(place - 1 AS INT) AS position, received_at::TIMESTAMP AS received_at, {_NAMED_VALUES}
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM layouts)"""

_TYPED_FIELDS = ", ".join(
    f'{cast_field(field)} AS "{field}"' for field in RECORD_FIELDS
)
_FIELD_ERRORS = ", ".join(
    f"""if(r."{field}" IS NULL, '{field}', NULL)""" for field in sorted(RECORD_FIELDS)
)
VALIDATED_RECORDS = f"""
SELECT *, [name FOR name IN [{_FIELD_ERRORS}] IF name IS NOT NULL] AS bad_fields, len(bad_fields) = 0 AS valid
FROM (SELECT * REPLACE (if(t."current_time" BETWEEN 0 AND 100000000000000, t."current_time", NULL) AS "current_time")
      FROM (SELECT message_id, position, received_at, {_TYPED_FIELDS} FROM ({RAW_RECORDS})) t) r"""

VALID_PURCHASES = f"""
SELECT *, make_timestamp(c."current_time" * 1000) AS trans_date_trans_time FROM ({VALIDATED_RECORDS}) c WHERE valid"""
