"""Skew-tolerant ranks and running totals.

A window processes each group in a single task, which fails when the group is a hot user, a class or the
whole table. Here a hot group is range-partitioned into slices. Each slice runs its own window, seeded with
the aggregates of the preceding slices, so the result is identical to that of a single window.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.functions import ColumnLike, as_column
from payrisk.operators.skew import sample_for_slicing
from payrisk.sources.sizes import fits_broadcast

UNSLICED = -1

AggregateFunction = Callable[[ColumnLike], Column]


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for hot groups; none by default. Reusable on any table with the same key and sort columns.

    An operator that is passed slices keeps the ``_slice`` column in its output, so later steps that use the
    same slices preserve the partitioning.

    ``place`` is a row's sort key and starts with ``group``, the hash of its grouping key. ``cut_groups`` lists that
    hash for each boundary in order. ``levels`` holds the boundaries as a binary search tree, one array per level.
    """

    group: Column | None = None
    place: Column | None = None
    cut_groups: Sequence[int] = ()
    levels: Sequence[Column] = ()

    @property
    def needed(self) -> bool:
        """Whether any group is sliced."""
        return bool(self.cut_groups)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row belongs to a sliced group."""
        return (
            self.group.isin(sorted(set(self.cut_groups)))
            if self.needed
            else F.lit(False)
        )

    def within(self, *keys: str) -> list[str]:
        """Return the partition columns that identify a slice, given the grouping keys."""
        return [*keys, "_slice"] if self.needed or not keys else [*keys]

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which is non-decreasing in sort order within a hot group and ``UNSLICED`` elsewhere."""
        if "_slice" in df.columns:
            return df
        if not self.needed:
            return df.withColumn("_slice", F.lit(UNSLICED))
        # One projection per level keeps the binary search inside generated code.
        node = F.col("_slice")
        df = df.withColumns(
            {"_place": F.when(self.is_hot, self.place), "_slice": F.lit(0)}
        )
        for bounds in self.levels:
            df = df.withColumn(
                "_slice",
                node * 2
                + F.when(F.get(bounds, node) < F.col("_place"), 1).otherwise(0),
            )
        return df.withColumn(
            "_slice", F.when(F.isnotnull("_place"), node).otherwise(UNSLICED)
        ).drop("_place")

    def join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join rows that have ``_slice`` to a lookup with one row per group, replicated per slice when needed."""
        if not self.needed or fits_broadcast(lookup):
            return df.join(lookup, key, how)
        groups = F.from_json(F.lit(json.dumps(self.cut_groups)), "array<bigint>")
        first = F.array_position(groups, self.group) - 1
        last = (
            len(self.cut_groups) + 1 - F.array_position(F.reverse(groups), self.group)
        )
        slice_ids = F.when(
            self.is_hot, F.sequence(first, last).cast("array<int>")
        ).otherwise(F.lit([UNSLICED]))
        return df.join(
            lookup.withColumn("_slice", F.explode(slice_ids)), [key, "_slice"], how
        )

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame, "Slices"], DataFrame]
    ) -> DataFrame:
        """Run ``transform(df, slices)`` on regular and hot groups separately, so only hot ones incur slicing costs."""
        if not self.needed:
            return transform(df, self)
        return transform(df.filter(~self.is_hot), Slices()).unionByName(
            transform(df.filter(self.is_hot), self)
        )


def find_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnLike]
) -> Slices:
    """Choose slice boundaries for the hot groups, up to roughly ``skew.max_slices`` in total."""
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_key = F.struct(
        group_hash.alias("group"),
        *[as_column(col).alias(f"by_{i}") for i, col in enumerate(order_by)],
    )
    sort_keys = df.select(sort_key.alias("place"))
    sample = sample_for_slicing(sort_keys)
    if sample is None:
        return Slices()

    window = Window.partitionBy("place.group")
    ranked = sample.rows.select(
        "place",
        F.row_number().over(window.orderBy("place")).alias("n"),
        F.count("*").over(window).alias("of"),
    )
    is_boundary = (F.col("n") % sample.per_slice == 0) & (
        F.col("n") + sample.per_slice <= F.col("of")
    )
    hot_rows = ranked.filter(F.col("of") >= sample.hot_from)
    sorted_bounds = hot_rows.filter(is_boundary).agg(
        F.sort_array(F.collect_list("place")).alias("cuts")
    )
    cut_groups, bounds = sorted_bounds.select(
        "cuts.group", F.transform("cuts", lambda bound: F.to_json(bound))
    ).first()

    # Rows and boundaries share one type with all fields nullable, which avoids a cast in each comparison.
    sort_key_type = sort_keys.schema["place"].dataType.simpleString()

    def build_level(stride: int) -> Column:
        bounds_json = ",".join(bounds[stride - 1 :: 2 * stride])
        return F.from_json(F.lit(f"[{bounds_json}]"), f"array<{sort_key_type}>")

    levels = [build_level(2**bit) for bit in reversed(range(len(bounds).bit_length()))]
    return Slices(group_hash, sort_key.cast(sort_key_type), cut_groups, levels)


def add_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    aggs: Mapping[str, tuple[AggregateFunction, ColumnLike]],
    slices: Slices | None = None,
) -> DataFrame:
    """For each ``name: (agg_fn, value)``, add a column aggregating ``value`` over the group's preceding rows.

    ``agg_fn`` is ``F.sum``, ``F.min`` or ``F.max`` and yields null on a group's first row. ``order_by`` sorts
    ascending, nulls first; pass timestamps as microseconds. ``slices`` may be computed from a subset of the keys.
    """
    if slices is None:
        return add_preceding_aggregates(
            df, keys, order_by, aggs, find_slices(df, keys, order_by)
        ).drop("_slice")

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }

    sliced = slices.numbered(df).withColumns(
        {name: as_column(value) for name, (_, value) in aggs.items()}
    )
    by_slice = Window.partitionBy(*slices.within(*keys))
    if not slices.needed:
        return sliced.withColumns(aggregate_over(by_slice.orderBy(*order_by)))
    seed_rows = (
        sliced.filter(slices.is_hot)
        .groupBy(*keys, "_slice")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()])
        .withColumns(aggregate_over(Window.partitionBy(*keys).orderBy("_slice")))
    )
    seeded = sliced.withColumn("_is_row", F.lit(True)).unionByName(
        seed_rows, allowMissingColumns=True
    )
    return (
        seeded.withColumns(aggregate_over(by_slice.orderBy("_is_row", *order_by)))
        .filter("_is_row")
        .drop("_is_row")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnLike],
    rank_col: str,
    slices: Slices | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group, sorted by ``order_by``. With no keys, rank the whole table."""
    with_counts = add_preceding_aggregates(
        df, keys, order_by, {rank_col: (F.sum, F.lit(1))}, slices
    )
    return with_counts.withColumn(rank_col, F.coalesce(rank_col, F.lit(0)) + 1)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Partial aggregation drops duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*df.columns)


def rank_top_n(
    df: DataFrame, order_by: Sequence[ColumnLike], limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, ranked from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
