"""Pseudonymisation, data retention and the right to erasure."""

import calendar
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.masking import mask_all_but_last, salted_hash
from payrisk.functions.times import as_utc, timestamp_literal
from payrisk.operators.skew import HotKeys, lookup_join

# Retention period in years for each record type.
RETENTION_YEARS = {"predictions": 2, "aggregates": 5, "audit": 7}

# The join keys that link each table's rows to a user, directly or through a payment.
ERASURE_KEYS = {
    "fraud_events": ("transaction_id",),
    "refunds": ("transaction_id",),
    "disputes": ("transaction_id", "user_id"),
    "payment_requests": ("user_id",),
    "payments": ("user_id",),
    "user_profiles": ("user_id",),
}
# These tables are used to look up the rows to erase from the others. Erasing them last, in this order,
# lets an interrupted erasure resume and find the remaining rows.
ERASED_LAST = ("payments", "user_profiles")


def pseudonymize(df: DataFrame, column_map: Mapping[str, str], salt: str) -> DataFrame:
    """Replace each column in ``column_map`` with its salted hash and rename it to the mapped name."""
    return df.withColumns(
        {name: salted_hash(name, salt) for name in column_map}
    ).withColumnsRenamed(dict(column_map))


def pseudonymize_cards(cards: DataFrame, salt: str) -> DataFrame:
    """Hash and mask the card number of each purchase, keeping only allowlisted columns."""
    masked = mask_all_but_last("cc_num").alias("card_masked")
    projected = cards.select(
        "row_id",
        "cc_num",
        masked,
        "trans_date_trans_time",
        "merchant",
        "category",
        "amt",
        "is_fraud",
    )
    return pseudonymize(projected, {"cc_num": "card_hash"}, salt)


def pseudonymize_payments(payments: DataFrame, salt: str) -> DataFrame:
    """Hash the user id of each payment, keeping only allowlisted columns."""
    projected = payments.select(
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "currency",
        "status",
        "card_last4",
        "is_fraud",
        "created_at",
    )
    return pseudonymize(projected, {"user_id": "user_hash"}, salt)


def is_expired(
    record_type: str, as_of: datetime, time_column: str = "created_at"
) -> Column:
    """Whether a row is older than its record type's ``RETENTION_YEARS``. Rows with a null timestamp never expire."""
    now = as_utc(as_of)
    year = now.year - RETENTION_YEARS[record_type]
    day = min(now.day, calendar.monthrange(year, now.month)[1])
    return F.isnotnull(time_column) & (
        F.col(time_column) < timestamp_literal(now.replace(year=year, day=day))
    )


def apply_retention(
    df: DataFrame, record_type: str, as_of: datetime, time_column: str = "created_at"
) -> DataFrame:
    """Drop rows that are past their retention period at ``as_of``."""
    return df.filter(~is_expired(record_type, as_of, time_column))


def get_closed_user_ids(users: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every closed account. A null ``is_active`` does not count as closed."""
    return users.filter(~F.col("is_active")).select("user_id")


def get_user_transaction_ids(payments: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Return the ``transaction_id`` of every payment made by the given users."""
    return lookup_join(
        payments, user_ids, "user_id", "left_semi", spread_by="transaction_id"
    ).select("transaction_id")


def erase_users(
    tables: Mapping[str, DataFrame], user_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the ``ERASURE_KEYS`` tables without rows linked to the given distinct users or their payments."""
    erased_ids = {
        "user_id": user_ids,
        "transaction_id": get_user_transaction_ids(tables["payments"], user_ids),
    }
    return {
        name: exclude_erased_rows(tables[name], name, erased_ids)
        for name in ERASURE_KEYS
    }


def exclude_erased_rows(
    df: DataFrame, table: str, erased_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop rows of the named table that reference a ``user_id`` or ``transaction_id`` in ``erased_ids``."""
    retained = df
    hot_keys = HotKeys.of_columns(df, ERASURE_KEYS[table])
    for key in ERASURE_KEYS[table]:
        retained = lookup_join(
            retained,
            erased_ids[key],
            key,
            "left_anti",
            spread_by=df.columns[0],
            hot=hot_keys[key],
        )
    return retained.select(*df.columns)
