"""Build the tables for the card fraud reports, charts and map."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import finite_or_null
from payrisk.functions.times import DayRange, as_utc, utc_hour
from payrisk.operators.card_features import add_distance
from payrisk.operators.frames import with_totals
from payrisk.operators.ordering import add_preceding_aggregates, with_rank
from payrisk.operators.skew import HotKeys, lookup_join
from payrisk.sources.scratch import materialize
from payrisk.sources.sizes import materialize_for_broadcast


def filter_previous_day(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Return the purchases made on the UTC day before ``as_of``."""
    yesterday = as_utc(as_of).date() - timedelta(days=1)
    return cards.filter(DayRange(yesterday, yesterday).covers("trans_date_trans_time"))


def daily_card_report(
    cards: DataFrame, as_of: datetime, id_column: str = "row_id"
) -> DataFrame:
    """Return the previous day's purchases, ranked newest first, with the daily totals on each row.

    Frauds are counted using ``prediction`` if that column exists, otherwise the ``is_fraud`` label.
    """
    daily_df = filter_previous_day(cards, as_of)
    fraud_cols = [name for name in ("is_fraud", "prediction") if name in cards.columns]
    is_fraud = F.col(fraud_cols[-1]) == 1
    totals_df = daily_df.agg(
        F.count("*").alias("day_transactions"),
        F.coalesce(F.sum(finite_or_null("amt")), F.lit(0.0)).alias("day_amount"),
        F.count_if(is_fraud).alias("day_frauds"),
        F.coalesce(F.sum(F.when(is_fraud, finite_or_null("amt"))), F.lit(0.0)).alias(
            "day_fraud_amount"
        ),
    )
    order_by = [
        -F.unix_micros("trans_date_trans_time"),
        F.isnull(id_column),
        id_column,
        "trans_num",
    ]
    ranked_df = with_rank(daily_df, [], order_by, "position").select(
        id_column,
        "position",
        "trans_date_trans_time",
        "trans_num",
        "merchant",
        "category",
        "amt",
        *fraud_cols
    )
    return with_totals(ranked_df, totals_df)


def fraud_by_hour(cards: DataFrame) -> DataFrame:
    """Count frauds by UTC hour of day."""
    fraud_df = cards.filter(
        (F.col("is_fraud") == 1) & F.isnotnull("trans_date_trans_time")
    )
    return fraud_df.groupBy(utc_hour("trans_date_trans_time").alias("trans_hour")).agg(
        F.count("*").alias("fraud_count")
    )


def fraud_pareto(cards: DataFrame, group_col: str = "category") -> DataFrame:
    """Rank the values of ``group_col`` by fraud count, with the cumulative count and percentage."""
    fraud_df = cards.filter((F.col("is_fraud") == 1) & F.isnotnull(group_col))
    counts_df = materialize(
        fraud_df.groupBy(group_col).agg(F.count("*").alias("fraud_count"))
    )
    aggs = {"values_ahead": (F.sum, F.lit(1)), "frauds_ahead": (F.sum, "fraud_count")}
    running_df = add_preceding_aggregates(
        counts_df, [], [-F.col("fraud_count"), group_col], aggs
    ).fillna(0, list(aggs))
    cumulative_count = F.col("frauds_ahead") + F.col("fraud_count")
    return running_df.select(
        group_col,
        (F.col("values_ahead") + 1).cast("int").alias("rank"),
        "fraud_count",
        cumulative_count.alias("cumulative_count"),
        (cumulative_count * 100 / counts_df.agg(F.sum("fraud_count")).scalar()).alias(
            "cumulative_pct"
        ),
    )


def distance_summary(cards: DataFrame) -> DataFrame:
    """Count purchases with and without a home-to-merchant distance, and compute its min, mean and max."""
    return add_distance(cards).agg(
        F.count("distance_km").alias("measured_rows"),
        F.count_if(F.isnull("distance_km")).alias("skipped_rows"),
        F.min("distance_km").alias("min_km"),
        F.avg("distance_km").alias("mean_km"),
        F.max("distance_km").alias("max_km"),
    )


def merchant_map_points(cards: DataFrame) -> DataFrame:
    """Return purchases that have merchant coordinates, with their map layer, merchant totals and the map centre."""
    is_fraud = F.col("is_fraud") == 1
    lat = finite_or_null("merch_lat")
    long = finite_or_null("merch_long")
    merchants_df = cards.groupBy("merchant").agg(
        F.count("*").alias("merchant_transactions"),
        F.count_if(is_fraud).alias("merchant_frauds"),
    )
    layer = F.when(is_fraud, "fraud").otherwise("legitimate").alias("layer")
    points_df = cards.filter(lat.isNotNull() & long.isNotNull()).select(
        "row_id", "merchant", "merch_lat", "merch_long", "amt", "is_fraud", layer
    )
    hot_keys = HotKeys(cards, "merchant")
    enriched_df = lookup_join(
        points_df,
        materialize_for_broadcast(merchants_df),
        "merchant",
        "left",
        spread_by="row_id",
        hot=hot_keys,
    )
    centre_df = cards.agg(
        F.avg(lat).alias("center_lat"), F.avg(long).alias("center_long")
    )
    return with_totals(
        enriched_df.select(
            *points_df.columns, "merchant_transactions", "merchant_frauds"
        ),
        centre_df,
    )
