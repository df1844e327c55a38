"""Near-duplicate detection using SimHash fingerprints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.documents import (
    lower_ascii,
    deduplicate_by_group,
    text_key,
    null_to_empty,
    words,
)
from payrisk.llm.pigeonring import find_near_duplicate_edges
from payrisk.operators.components import connected_components
from payrisk.operators.skew import lookup_join
from payrisk.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_key``, row count (``copies``) and 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in the XXH64 of more than half the shingles, after lowercasing A-Z; a tie gives 0.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    tokenized = docs.select(
        "doc_id", text_key(), words(lower_ascii(null_to_empty())).alias("words")
    )
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    zipped = F.arrays_zip(
        *[F.slice("words", i + 1, num_shingles) for i in range(shingle_words)]
    )
    shingle_text = F.concat_ws(
        " ", *[F.col("shingle")[str(i)] for i in range(shingle_words)]
    )
    shingles = tokenized.select(
        "doc_id", "text_key", F.posexplode_outer(zipped).alias("place", "shingle")
    ).withColumn("hash", F.when(F.isnotnull("place"), F.xxhash64(shingle_text)))
    # Each sum packs two bit counters, one per 32-bit half. Partial aggregation completes it before the shuffle.
    sums = [F.expr(f"sum(shiftright(hash, {bit}) & {2**32 + 1})") for bit in range(32)]
    copies = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    bit_counts = shingles.groupBy("doc_id", "text_key").agg(
        copies.alias("copies"),
        F.count("hash").alias("shingles"),
        F.array(*sums).alias("sums"),
    )

    def majority_bits(packed: Column, bit: Column) -> Column:
        low, high = (
            (2 * count > F.col("shingles")).cast("bigint")
            for count in (packed % 2**32, F.shiftright(packed, 32))
        )
        return F.call_function("shiftleft", low + F.shiftleft(high, 32), bit)

    fingerprint = F.aggregate(
        F.transform("sums", majority_bits),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(x),
    )
    return bit_counts.select(
        "doc_id",
        "text_key",
        "copies",
        F.coalesce(fingerprint, F.lit(0)).alias("fingerprint"),
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns the columns of :func:`compute_fingerprints`, a ``group`` label and ``component_id``, the group's smallest
    id. Only distinct fingerprints are searched, so identical texts add no search cost.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are linked like any other. Rows with the
    same id and text count as one document. ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "group")
    members = materialize(distinct.join(components, "fingerprint"))
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup_join(
        members.drop("first_id"), component_ids, "group", spread_by="fingerprint"
    )
    groups = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("group", "fingerprint").alias("group"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    return lookup_join(fingerprints, groups, "fingerprint", spread_by="doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`find_near_duplicates` group, preserving all columns."""
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return deduplicate_by_group(
        docs,
        materialize(
            groups.select("doc_id", "text_key", "group", is_canonical, "copies")
        ),
    )
