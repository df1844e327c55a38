"""Exact-size random samples, train/test splits and cross-validation folds.

Each row's unique key is hashed with the seed, so results are independent of input order and partitioning and
stable across task retries. Each class's quota is filled by the rows with the lowest hashes. The cutoff hash
is found from histograms, which makes a split a plain filter without a shuffle.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ordering import add_preceding_aggregates, with_rank
from payrisk.sources.scratch import materialize

SEED = 42
TEST_FRACTION = Fraction(1, 5)

_BITS_PER_PASS = 10
_MAX_CANDIDATES = 2_000


def class_sizes(rows: DataFrame, label: str = "is_fraud") -> dict[int | None, int]:
    """Count the rows labelled 0 and 1. All other rows are counted under ``None``."""
    binary_label = F.when(F.col(label).isin(0, 1), F.col(label))
    return {0: 0, 1: 0, None: 0} | dict(rows.groupBy(binary_label).count().collect())


def stratified_split(
    rows: DataFrame,
    key: str,
    label: str = "is_fraud",
    test_share: Fraction = TEST_FRACTION,
    seed: int = SEED,
    sizes: dict[int | None, int] | None = None,
) -> DataFrame:
    """Return the rows labelled 0 or 1 with ``split`` (train or test) and ``class_test_rows`` (test size per class).

    The test size is rounded up and allocated by largest remainder, with ties going to the fraud class.
    Pass precomputed :func:`class_sizes` as ``sizes`` to avoid recounting.
    """
    sizes = sizes or class_sizes(rows, label)
    total = sizes[0] + sizes[1]
    test_size = math.ceil(total * test_share)
    test_fraud_count = math.floor(
        Fraction(test_size * sizes[1], total or 1) + Fraction(1, 2)
    )
    quotas = {0: test_size - test_fraud_count, 1: test_fraud_count}
    labelled_df = rows.filter(F.col(label).isin(0, 1))
    is_test = _within_quota(labelled_df, key, F.col(label), quotas, seed)
    return labelled_df.withColumns(
        {
            "class_test_rows": F.when(F.col(label) == 1, quotas[1])
            .otherwise(quotas[0])
            .cast("bigint"),
            "split": F.when(is_test, "test").otherwise("train"),
        }
    )


def random_split(
    rows: DataFrame, key: str, test_share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column without stratification. The test size is rounded up."""
    is_test = _within_quota(
        rows, key, F.lit(0), {0: math.ceil(rows.count() * test_share)}, seed
    )
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def stratified_sample(
    rows: DataFrame,
    key: str,
    label: str = "is_fraud",
    size: int = 20_000,
    seed: int = SEED,
) -> DataFrame:
    """Sample at the overall fraud rate, with at least one fraud. A class smaller than its quota is included in full.

    ``draw`` is the row number within the class and ``position`` within the sample, both 1-based in random order.
    """
    sizes = class_sizes(rows, label)
    fraud_count = max(1, size * sizes[1] // max(sum(sizes.values()), 1))
    quotas = {0: min(size - fraud_count, sizes[0]), 1: min(fraud_count, sizes[1])}
    # Derive separate seeds so that the sample is independent of a later split with the same seed.
    sample_seed = f"draw-{seed}"
    shuffle_seed = f"shuffle-{seed}"
    sample_df = materialize(
        rows.filter(_within_quota(rows, key, F.col(label), quotas, sample_seed))
    )
    aggs = {"position": (F.sum, F.lit(1)), "draw": (F.sum, label)}
    shuffled_df = add_preceding_aggregates(
        sample_df, [], [_seeded_hash(key, shuffle_seed), key], aggs
    ).fillna(0, list(aggs))
    prior_rows = F.col("position")
    prior_frauds = F.col("draw")
    prior_in_class = F.when(F.col(label) == 1, prior_frauds).otherwise(
        prior_rows - prior_frauds
    )
    return shuffled_df.withColumns(
        {
            "draw": (prior_in_class + 1).cast("int"),
            "position": (prior_rows + 1).cast("int"),
        }
    )


def assign_stratified_folds(
    rows: DataFrame, key: str, num_folds: int, label: str = "is_fraud", seed: int = SEED
) -> DataFrame:
    """Assign ``fold`` round-robin in class order, so fold sizes differ by at most 1, both overall and per class."""
    ranked_df = with_rank(
        rows, [], [label, _seeded_hash(key, f"fold-{seed}"), key], "fold"
    )
    return ranked_df.withColumn("fold", ((F.col("fold") - 1) % num_folds).cast("int"))


def _seeded_hash(key: str, seed: int | str) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _within_quota(
    rows: DataFrame,
    key: str,
    stratum: Column,
    quotas: Mapping[int, int],
    seed: int | str,
) -> Column:
    """Build a predicate that selects exactly each stratum's quota of rows. A quota must not exceed the stratum size."""
    key_hash = _seeded_hash(key, seed)
    cutoff_ranks = {
        stratum_id: quota for stratum_id, quota in quotas.items() if quota > 0
    }
    if not cutoff_ranks:
        return F.lit(False)
    candidates_df = rows.filter(stratum.isin(*cutoff_ranks)).select(
        stratum.alias("stratum"), key_hash.alias("lot"), key
    )

    # Radix select: each pass narrows every stratum to the hash bucket that contains its cutoff rank.
    for shift in range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket, cutoff_buckets = F.shiftright("lot", shift), {}
        for stratum_id, bucket_id, count in sorted(
            candidates_df.groupBy("stratum", bucket).count().collect()
        ):
            if stratum_id not in cutoff_buckets and cutoff_ranks[stratum_id] <= count:
                cutoff_buckets[stratum_id] = bucket_id, count
            elif stratum_id not in cutoff_buckets:
                cutoff_ranks[stratum_id] -= count
        candidates_df = candidates_df.filter(
            reduce(
                or_,
                [
                    (F.col("stratum") == stratum_id) & (bucket == bucket_id)
                    for stratum_id, (bucket_id, _) in cutoff_buckets.items()
                ],
            )
        )
        if sum(count for _, count in cutoff_buckets.values()) <= _MAX_CANDIDATES:
            break

    sorted_candidates = sorted(candidates_df.collect())
    conditions = []
    for stratum_id, rank in cutoff_ranks.items():
        _, cutoff_hash, cutoff_key = [
            row for row in sorted_candidates if row.stratum == stratum_id
        ][rank - 1]
        conditions.append(
            (stratum == stratum_id)
            & (
                (key_hash < cutoff_hash)
                | ((key_hash == cutoff_hash) & (F.col(key) <= cutoff_key))
            )
        )
    return reduce(or_, conditions)
