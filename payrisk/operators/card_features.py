"""Features derived from a card purchase. A feature is null if any of its inputs is missing or cannot be parsed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.geo import haversine_km, planar_km
from payrisk.functions.text import read_date
from payrisk.functions.times import as_utc, utc_date, utc_hour

# Input features for the production models.
MODEL_CATEGORICAL_FEATURES = ("category",)
MODEL_NUMERIC_FEATURES = ("cc_num", "amt", "ccn_len", "distance_km", "age")

# Input features for the exploratory models.
EXPLORATION_CATEGORICAL_FEATURES = (
    "category",
    "gender",
    "state",
    "day_name",
    "month_name",
)
EXPLORATION_NUMERIC_FEATURES = (
    "cc_num",
    "amt",
    "zip",
    "city_pop",
    "planar_km",
    "age_years",
)

PII_COLUMNS = (
    "first",
    "last",
    "gender",
    "street",
    "city",
    "state",
    "zip",
    "lat",
    "long",
    "job",
    "dob",
)

_COORDINATE_COLUMNS = ("lat", "long", "merch_lat", "merch_long")
_ISSUER_DIGITS = 6


def add_distance(cards: DataFrame) -> DataFrame:
    """Add ``distance_km``, the great-circle distance from the cardholder's home to the merchant."""
    return cards.withColumn("distance_km", haversine_km(*_COORDINATE_COLUMNS))


def add_planar_distance(cards: DataFrame) -> DataFrame:
    """Add ``planar_km``, a planar approximation of the home-to-merchant distance."""
    return cards.withColumn("planar_km", planar_km(*_COORDINATE_COLUMNS))


def add_age(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``age`` in completed 365-day years and ``age_years`` as the difference in calendar years."""
    today = as_utc(as_of).date()
    dob = read_date("dob")
    return cards.withColumns(
        {
            "age": F.floor(F.datediff(F.lit(today), dob) / 365).cast("int"),
            "age_years": today.year - F.year(dob),
        }
    )


def add_time_features(cards: DataFrame) -> DataFrame:
    """Add the purchase's UTC hour, weekday (Monday is 0) and month, plus the English day and month names."""
    trans_date = utc_date("trans_date_trans_time")
    return cards.withColumns(
        {
            "trans_hour": utc_hour("trans_date_trans_time"),
            "weekday": F.weekday(trans_date),
            "month": F.month(trans_date),
            "day_name": F.date_format(trans_date, "EEEE"),
            "month_name": F.date_format(trans_date, "MMMM"),
        }
    )


def add_card_features(cards: DataFrame) -> DataFrame:
    """Add the card number length ``ccn_len`` and issuer prefix ``bin``, with no precision loss at 19 digits."""
    digits = F.btrim(F.col("cc_num").cast("string"), F.lit("-"))
    return cards.withColumns(
        {
            "ccn_len": F.length(digits),
            "bin": F.left(digits, F.lit(_ISSUER_DIGITS)).cast("int"),
        }
    )


def with_features(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Add all feature columns. Spark prunes those that are not used downstream."""
    transforms = (
        add_card_features,
        add_distance,
        add_planar_distance,
        add_time_features,
    )
    for transform in transforms:
        cards = transform(cards)
    return add_age(cards, as_of)


def build_card_model_input(
    cards: DataFrame, as_of: datetime, drop_cols: Sequence[str] = PII_COLUMNS
) -> DataFrame:
    """Add all features to the purchases and remove ``drop_cols``, by default the PII columns."""
    return with_features(cards, as_of).drop(*drop_cols)
