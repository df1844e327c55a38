"""Flatten dispute and catalogue documents and extract features from their free text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.json_text import string_members, typed_members
from payrisk.functions.numeric import safe_divide
from payrisk.sources.sizes import repartition_for_parallelism

# Default lexicons for sentiment scoring and refusal detection.
POSITIVE_WORDS = ("thanks", "glad", "resolved", "happy")
NEGATIVE_WORDS = ("wrong", "stolen", "broken", "late")
REFUSAL_WORDS = ("sorry", "apologize")


def flatten_disputes(disputes: DataFrame) -> DataFrame:
    """Return one row per dispute and top-level evidence key, with the value in the column for its JSON type.

    A dispute without parsable evidence produces one row with a null key and null values.
    """
    passthrough_cols = [
        name for name in disputes.columns if name not in ("dispute_id", "evidence")
    ]
    json_type = F.col("_piece.type")
    value = F.col("_piece.value")
    exploded_df = repartition_for_parallelism(disputes).withColumn(
        "_piece", F.explode_outer(typed_members("evidence"))
    )
    return exploded_df.select(
        "dispute_id",
        F.col("_piece.key").alias("evidence_key"),
        *passthrough_cols,
        json_type.alias("value_type"),
        F.when(json_type.isin("string", "boolean"), value).alias("value_text"),
        # A number that overflows a double is serialised as a quoted string, so strip the quotes before casting.
        F.when(
            json_type == "number", F.btrim(value, F.lit('"')).try_cast("double")
        ).alias("value_number"),
        F.when(json_type.isin("array", "object"), value).alias("value_json"),
    )


def flatten_catalog(catalogs: DataFrame) -> DataFrame:
    """Return one row per catalogue and product, in array order. A catalogue without products produces one row."""
    exploded_df = catalogs.select(
        "catalog_id",
        "merchant_id",
        F.posexplode_outer("products").alias("position", "product"),
    )
    return exploded_df.select("catalog_id", "position", "merchant_id", "product.*")


def extract_merchant_replies(disputes: DataFrame) -> DataFrame:
    """Return the ``merchant_reply`` of each dispute whose evidence contains it as a string."""
    reply = F.inline(F.array(string_members("evidence", "merchant_reply")))
    return (
        repartition_for_parallelism(disputes)
        .select("dispute_id", reply)
        .filter(F.isnotnull("merchant_reply"))
    )


def add_text_descriptors(
    df: DataFrame,
    column: str,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
    refusal: Sequence[str] = REFUSAL_WORDS,
) -> DataFrame:
    """Add the text length, positive and negative word counts, a sentiment score from -1 to 1 and a refusal flag.

    Text is tokenised into runs of Unicode letters, which are matched case-insensitively.
    """

    def count_matches(lexicon: Sequence[str]) -> Column:
        return F.size(
            F.filter(
                "_words", lambda word: word.isin([term.lower() for term in lexicon])
            )
        )

    positive_count = F.col("positive_words")
    negative_count = F.col("negative_words")
    words = F.transform(
        F.regexp_extract_all(column, F.lit(r"\p{L}+"), 0), lambda word: F.lower(word)
    )
    return (
        df.withColumns({"_words": words, "text_length": F.length(column)})
        .withColumns(
            {
                "positive_words": count_matches(positive),
                "negative_words": count_matches(negative),
            }
        )
        .withColumns(
            {
                "sentiment": safe_divide(
                    positive_count - negative_count, positive_count + negative_count
                ),
                "refusal": count_matches(refusal) > 0,
            }
        )
        .drop("_words")
    )
