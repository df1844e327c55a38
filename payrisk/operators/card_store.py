"""Validate and deduplicate incoming purchases so that ``trans_num`` stays unique in the card table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.frames import union_by_name
from payrisk.operators.ordering import first_per_key
from payrisk.operators.skew import lookup_join
from payrisk.sources.card_feed import FEED_ORDER
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import fits_broadcast

# Sentinel for purchases from the feed, which have no row id.
_FEED_ROW_ID = -(2**63)


def validate_bulk_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to each row of a bulk export; it is null for valid rows.

    For a duplicate ``trans_num``, the existing row takes precedence, then the lowest ``row_id``. Only the
    duplicate keys are joined back, so the wide rows are not shuffled as long as those keys can be broadcast.
    """
    validation_error = (
        F.when(F.isnotnull("unreadable_line"), "unreadable_line")
        .when(F.isnull("trans_date_trans_time"), "missing_time")
        .when(F.isnull("row_id"), "missing_row_id")
    )
    existing_keys_df = existing_df.select(
        "trans_num", F.coalesce("row_id", F.lit(_FEED_ROW_ID)).alias("row_id")
    )
    candidate_dfs = [
        incoming_df.filter(validation_error.isNull()),
        existing_keys_df.withColumn("_stored_id", F.col("row_id")),
    ]
    duplicate_keys_df = materialize(
        union_by_name(candidate_dfs)
        .filter(F.isnotnull("trans_num"))
        .groupBy("trans_num")
        .agg(
            F.coalesce(F.min("_stored_id"), F.min("row_id")).alias("_owner"),
            (F.min("row_id") < F.max("row_id")).alias("_is_contested"),
        )
        .filter("_is_contested")
    )
    reason = F.coalesce(
        validation_error,
        F.when(F.col("row_id") != F.col("_owner"), "duplicate_trans_num"),
    )
    joined_df = lookup_join(
        incoming_df, duplicate_keys_df, "trans_num", "left", spread_by="row_id"
    )
    validated_df = joined_df.select(*incoming_df.columns, reason.alias("reject_reason"))
    return (
        validated_df if fits_broadcast(duplicate_keys_df) else materialize(validated_df)
    )


def find_new_purchases(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first feed record for each ``trans_num`` that is not already in ``existing_df``.

    For a small batch, a broadcast semi join filters the existing keys first to avoid shuffling the existing table.
    """
    existing_keys_df = existing_df.filter(F.isnotnull("trans_num")).select(
        "trans_num", F.lit(True).alias("_known")
    )
    incoming_keys_df = incoming_df.select("trans_num")
    if fits_broadcast(incoming_keys_df):
        existing_keys_df = existing_keys_df.join(
            incoming_keys_df, "trans_num", "left_semi"
        )
    # One aggregation deduplicates the batch and detects existing keys, reducing hot keys in either input map-side.
    candidates_df = incoming_df.withColumn("_known", F.lit(False)).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    return (
        first_per_key(candidates_df, ["trans_num"], FEED_ORDER)
        .filter(~F.col("_known"))
        .drop("_known")
    )
