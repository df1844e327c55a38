"""Validation of raw payment requests and payment id assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.text import matching_condition_names
from payrisk.functions.times import utc_digits
from payrisk.operators.ordering import find_slices, with_rank
from payrisk.operators.skew import HotKeys, lookup_join

# Supported payment currencies.
CURRENCIES = ("EUR", "USD", "GBP", "CAD", "AUD")
REQUEST_DEFAULTS = {"currency": "EUR", "device_type": "mobile"}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Rows with the same id are assumed to be identical."""
    return requests.dropDuplicates(["request_id"])


def validate_payments(
    requests: DataFrame, users: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Deduplicate requests, fill in defaults, and add all validation ``errors`` and an ``accepted`` flag."""
    enriched = deduplicate_requests(requests).fillna(REQUEST_DEFAULTS)
    hot_keys = HotKeys.of_columns(requests, ["user_id", "merchant_id"])
    for accounts, key in ((users, "user_id"), (merchants, "merchant_id")):
        known_ids = accounts.select(key, F.lit(True).alias(f"_known_{key}"))
        enriched = lookup_join(
            enriched, known_ids, key, "left", spread_by="request_id", hot=hot_keys[key]
        )

    def is_unknown(key: str) -> Column:
        return F.isnotnull(key) & F.isnull(f"_known_{key}")

    errors = matching_condition_names(
        {
            "missing_user": F.isnull("user_id"),
            "missing_merchant": F.isnull("merchant_id"),
            "missing_amount": F.isnull("amount"),
            "missing_method": F.isnull("payment_method"),
            "bad_amount": F.col("amount") <= 0,
            "bad_currency": ~F.col("currency").isin(*CURRENCIES),
            "unknown_user": is_unknown("user_id"),
            "unknown_merchant": is_unknown("merchant_id"),
        }
    )
    return enriched.select(*requests.columns, errors.alias("errors")).withColumn(
        "accepted", F.size("errors") == 0
    )


def assign_payment_ids(
    requests: DataFrame,
    issued_ids: DataFrame | None = None,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``transaction_id`` and ``ordinal`` to distinct requests, valid or not; both are null without a user.

    An id combines the timestamp, to the second, with the user id's suffix, so ids can collide. Colliding
    requests are ranked by time and all but the first get their ordinal appended. ``issued_ids`` holds the
    ``created_at``, ``user_id`` and ``ordinal`` of earlier requests, whose ordinals are not reused. Pass
    ``skewed_like`` to detect skew from a DataFrame that is cheaper to sample than the requests.
    """
    base_id = F.concat(
        F.lit("txn_"),
        utc_digits("created_at"),
        F.lit("_"),
        F.right("user_id", F.lit(4)),
    )
    order_by = [F.unix_micros("created_at"), "request_id"]
    slices = find_slices(
        (skewed_like or requests).withColumn("_base_id", base_id),
        ["_base_id"],
        order_by,
    )
    ranked = with_rank(
        requests.withColumn("_base_id", base_id),
        ["_base_id"],
        order_by,
        "_number",
        slices,
    )
    ordinal = F.col("_number")
    if issued_ids is not None:
        max_ordinals = issued_ids.groupBy(base_id.alias("_base_id")).agg(
            F.max("ordinal").alias("_taken")
        )
        ranked = slices.join(ranked, max_ordinals, "_base_id", "left")
        ordinal += F.coalesce("_taken", F.lit(0))
    suffix = F.when(ordinal > 1, F.concat(F.lit("_"), ordinal)).otherwise("")
    return ranked.select(
        *requests.columns,
        F.concat("_base_id", suffix).alias("transaction_id"),
        F.when(F.isnotnull("_base_id"), ordinal.cast("int")).alias("ordinal"),
    )
