"""Hot key detection and salted joins for skewed data.

A key is hot when it would fill half a shuffle partition. Hot keys are detected from a sample whose size
depends only on ``spark.sql.shuffle.partitions``. Sampling affects partitioning but never the results.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike
from payrisk.sources.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

MIN_SLICE_ROWS_SETTING = "spark.payrisk.minSliceRows"
_MIN_SLICE_ROWS = 5_000
_SLICES_PER_PARTITION = 4
# Slices are hash-partitioned, so many are needed to balance even a small number of partitions.
_MIN_SLICES = 128
_SAMPLES_PER_SLICE = 32
_NARROW_ROW_BYTES = 32


@dataclass(frozen=True)
class Sample:
    """A sample in which ``per_slice`` rows represent one slice and a key with at least ``hot_from`` rows is hot."""

    rows: DataFrame
    per_slice: int
    hot_from: int


def max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per table, which bounds the size of hot key and slice boundary tables."""
    return max(_MIN_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(spark))


def sample_for_slicing(rows: DataFrame) -> Sample | None:
    """Return a sample of bounded size, or ``None`` if there are too few rows for any key to be hot."""
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    if estimate_size_bytes(rows) < 2 * min_slice_rows * _NARROW_ROW_BYTES:
        return None
    row_count = rows.count()
    slice_rows = max(min_slice_rows, math.ceil(row_count / max_slices(spark)))
    if row_count < 2 * slice_rows:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    fraction = samples_per_slice / slice_rows
    half_partition_rows = row_count / get_shuffle_partitions(spark) / 2
    hot_threshold = max(2 * samples_per_slice, round(fraction * half_partition_rows))
    return Sample(
        rows.sample(fraction=fraction, seed=0), samples_per_slice, hot_threshold
    )


class HotKeys:
    """Lazily detected hot keys for one column."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._key = key
        self._search = cache(partial(_estimate_slices_per_key, rows, [key]))

    @classmethod
    def of_columns(cls, rows: DataFrame, keys: Sequence[str]) -> dict[str, "HotKeys"]:
        """Create a ``HotKeys`` for each column, all sharing a single sample."""
        shared_search = cache(partial(_estimate_slices_per_key, rows, keys))
        by_column = {key: cls(rows, key) for key in keys}
        for hot in by_column.values():
            hot._search = shared_search
        return by_column

    @property
    def slices_filled(self) -> dict[int, int]:
        """Mapping from each hot key's hash to its estimated slice count."""
        return self._search()[self._key]


def _estimate_slices_per_key(
    rows: DataFrame, keys: Sequence[str]
) -> dict[str, dict[int, int]]:
    slice_counts = {key: {} for key in keys}
    if sample := sample_for_slicing(rows.select(*keys)):
        counts = (
            sample.rows.select(F.posexplode(F.array(*map(F.xxhash64, keys))))
            .groupBy("pos", "col")
            .count()
        )
        for key_index, key_hash, count in counts.filter(
            F.col("count") >= sample.hot_from
        ).collect():
            slice_counts[keys[key_index]][key_hash] = count // sample.per_slice
    return slice_counts


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: ColumnLike,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform ``rows.join(lookup, key, how)``, handling skew in the join key, including nulls.

    A small enough lookup is left for Spark to broadcast. Otherwise hot keys are salted with a hash of
    ``spread_by``, and only the lookup rows for those keys are replicated. Pass ``hot`` if ``rows`` is
    expensive to sample. ``how`` must be inner or one of the left join types.
    """
    slice_counts = (
        {} if fits_broadcast(lookup) else (hot or HotKeys(rows, key)).slices_filled
    )
    if not slice_counts:
        return rows.join(lookup, key, how)

    counts_json = json.dumps(
        [
            {"_key_hash": key_hash, "_ways": count}
            for key_hash, count in slice_counts.items()
        ]
    )
    entries = F.from_json(
        F.lit(counts_json), "array<struct<_key_hash: bigint, _ways: bigint>>"
    )
    salt_counts = F.broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(F.inline(entries))
    )

    def add_salt(df: DataFrame, salt_func: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(salt_counts, F.xxhash64(key) == F.col("_key_hash"), "left")
        return joined.withColumn(
            "_salt", salt_func(F.coalesce("_ways", F.lit(1)))
        ).drop("_key_hash", "_ways")

    salted_rows = add_salt(rows, lambda count: F.pmod(F.xxhash64(spread_by), count))
    replicated_lookup = add_salt(
        lookup, lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
