"""DuckDB reference queries for the feed jobs in :mod:`payrisk.plans.card_intake`."""

from payrisk.plans.shared_sql import (
    VALIDATED_RECORDS,
    RAW_RECORDS,
    VALID_PURCHASES,
    divide_half_up,
    parse_iso_date,
    strip_field,
    cast_field,
)
from payrisk.sources.card_feed import RECORD_FIELDS

DECODED_RECORDS = f"""
SELECT message_id, position, coalesce({cast_field("cc_num")}, 0) AS cc_num, merchant, category, {cast_field("amt")} AS amt,
       "first", "last", gender, street, city, state, coalesce({cast_field("zip")}, 0) AS zip, {cast_field("lat")} AS lat,
       {cast_field("long")} AS "long", coalesce({cast_field("city_pop")}, 0) AS city_pop, job,
       {parse_iso_date(strip_field("dob"))} AS dob, trans_num, {cast_field("merch_lat")} AS merch_lat,
       {cast_field("merch_long")} AS merch_long, coalesce({cast_field("is_fraud")}, 0) AS is_fraud,
       coalesce({cast_field("current_time")}, 0) AS event_ms
FROM ({RAW_RECORDS})"""

RECORD_ERRORS = f"""
SELECT message_id, position, trans_num, merchant, category, bad_fields, valid FROM ({VALIDATED_RECORDS})"""

FIELD_QUALITY = f"""
SELECT CAST(received_at AS DATE) AS date, field, count(*) AS records,
       count(*) FILTER (list_contains(bad_fields, field)) AS bad_records,
       {divide_half_up("100 * bad_records", "count(*)", 5)} AS bad_pct
FROM (SELECT *, unnest({list(RECORD_FIELDS)}) AS field FROM ({VALIDATED_RECORDS})) GROUP BY date, field"""

NEW_PURCHASES = f"""
SELECT trans_num, trans_date_trans_time, cc_num, merchant, category, amt, "first", "last", gender, street, city,
       state, zip, lat, "long", city_pop, job, {parse_iso_date("dob")} AS dob, merch_lat, merch_long, is_fraud,
       TIMESTAMP '2024-03-01' AS created_at
FROM ({VALID_PURCHASES}) ANTI JOIN card_history USING (trans_num)
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY message_id, position) = 1"""
