"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payrisk.operators.ordering import (
    UNSLICED,
    find_slices,
    first_per_key,
    add_preceding_aggregates,
    with_rank,
)
from payrisk.operators.skew import lookup_join, max_slices
from payrisk.operators.velocity import velocity_1h
from tests.support import assert_same_rows, index_by_key, collect_records, settings

ROWS = 6_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return rows where a third share one key and timestamp and a sixth have a null key. All columns are nullable."""
    return spark.range(0, ROWS, 1, 4).selectExpr(
        "nullif(id, -1) AS id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('key', id % 500) END AS key",
        "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 50 <> 0 THEN pmod(hash(id), 100) END AS at",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_aggregates_match_plain_window(skewed, keys):
    aggregates = {
        "total": (F.sum, "at"),
        "previous": (F.max, F.struct("at", "id")),
        "lowest": (F.min, -F.col("id")),
    }
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            name: agg_fn(column).over(preceding_window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert_same_rows(
        add_preceding_aggregates(skewed, keys, ["at", "id"], aggregates), expected_df
    )


def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark, skewed):
    slices = find_slices(skewed, ["key"], ["at", "id"])
    groups = (
        slices.numbered(skewed)
        .groupBy("key", F.col("_slice").alias("slice"))
        .count()
        .collect()
    )
    sliced_groups = [group for group in groups if group.slice != UNSLICED]
    assert {group.key for group in sliced_groups} == {"hot", None}
    assert len(sliced_groups) <= max_slices(spark)
    assert max(group["count"] for group in groups) < 3 * ROWS / max_slices(spark)


def test_uniform_keys_are_not_sliced(spark):
    assert not find_slices(
        spark.range(ROWS).selectExpr("id", "id % 600 AS key"), ["key"], ["id"]
    ).needed


def test_ranks_have_no_gaps(skewed):
    ranks = index_by_key(with_rank(skewed, [], [-F.col("id")], "rank"), "id", "rank")
    assert ranks == {row_id: ROWS - row_id for row_id in range(ROWS)}


def test_first_per_key_sorts_nulls_first(skewed):
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("at", "id")) == 1
    expected_df = skewed.withColumn("first", is_first).filter("first").drop("first")
    assert_same_rows(first_per_key(skewed, ["key"], ["at", "id"]), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr(
        "if(id < 2, 'hot', concat('key', id)) AS key", "id AS found"
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how, spread_by="id"),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(300).selectExpr(
        "if(id = 0, 'hot', concat('key', id)) AS key", "id AS found"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, lookup_df, "key", "left", spread_by="id")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 4


def test_lookup_rows_join_to_every_slice_of_hot_key(spark, skewed):
    lookup_df = spark.range(300).selectExpr(
        "if(id = 0, 'hot', concat('key', id)) AS key", "id AS found"
    )
    slices = find_slices(skewed, ["key"], ["at", "id"])
    joined_df = slices.join(slices.numbered(skewed), lookup_df, "key", "left").drop(
        "_slice"
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_velocity_distributes_payment_burst_across_partitions(spark, skewed):
    payments_df = skewed.selectExpr(
        "id",
        "coalesce(key, string(id)) AS user_id",
        "timestamp_seconds(at) AS created_at",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        records = collect_records(
            velocity_1h(payments_df, "id").withColumn("task", F.spark_partition_id())
        )
    hot_key_velocities = {
        row["id"]: row["velocity_1h"] for row in records if row["user_id"] == "hot"
    }
    assert hot_key_velocities == {row_id: row_id // 3 for row_id in range(0, ROWS, 3)}
    assert max(Counter(row["task"] for row in records).values()) < ROWS / 4
