import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from payrisk.ml import encoding, neighbours, sampling
from payrisk.ml.classifiers import to_examples, train_logistic
from payrisk.ml.encoding import FeatureEncoder
from payrisk.ml.imputation import impute_knn, impute_mode, compute_knn_fill_values
from payrisk.ml.model import FraudModel
from payrisk.sources.tables import create_local_df
from tests.support import assert_same_rows, index_by_key, calls_of, collect_records


def create_labelled_df(
    spark, fraud_count: int, non_fraud_count: int, unlabelled: int = 0
):
    label_expr = f"CASE WHEN id < {fraud_count} THEN 1 WHEN id < {fraud_count + non_fraud_count} THEN 0 END AS is_fraud"
    return spark.range(0, fraud_count + non_fraud_count + unlabelled, 1, 3).selectExpr(
        "id", label_expr
    )


@pytest.mark.parametrize(
    ("frauds", "others", "test_frauds", "test_others"),
    [
        (100, 900, 20, 180),
        (2, 2, 1, 0),
        (1, 10, 0, 3),
        (7, 14, 2, 3),
        (0, 6, 0, 2),
        (0, 0, 0, 0),
    ],
)
def test_split_sizes_use_largest_remainder_method(
    spark, frauds, others, test_frauds, test_others
):
    rows = collect_records(
        sampling.stratified_split(
            create_labelled_df(spark, frauds, others, unlabelled=5), "id"
        )
    )
    test_counts = Counter(row["is_fraud"] for row in rows if row["split"] == "test")
    assert len(rows) == frauds + others
    assert (test_counts[1], test_counts[0]) == (test_frauds, test_others)
    assert all(row["class_test_rows"] == test_counts[row["is_fraud"]] for row in rows)


def test_multi_pass_split_is_exact_and_uniform(spark):
    test_df = sampling.stratified_split(
        create_labelled_df(spark, 200_000, 3_800_001), "id"
    ).filter("split = 'test'")
    assert index_by_key(test_df.groupBy("is_fraud").count(), "is_fraud", "count") == {
        1: 40_000,
        0: 760_001,
    }
    assert test_df.agg(F.avg("id")).first()[0] == pytest.approx(2_000_000, rel=0.01)


@pytest.mark.parametrize(
    "draw",
    [sampling.stratified_split, sampling.random_split, sampling.stratified_sample],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, draw):
    df = create_labelled_df(spark, 30, 300).withColumn("id", F.concat(F.lit("é"), "id"))
    baseline = index_by_key(draw(df, "id"), "id")
    assert (
        index_by_key(
            draw(df.repartition(7).sortWithinPartitions(F.desc("id")), "id"), "id"
        )
        == baseline
    )
    assert index_by_key(draw(df, "id", seed=1), "id") != baseline


@pytest.mark.parametrize(
    ("frauds", "others", "unlabelled", "drawn_frauds", "drawn_others"),
    [
        (500, 4000, 500, 100, 900),
        (1, 4999, 0, 1, 999),
        (20, 30, 0, 20, 30),
        (0, 2000, 0, 0, 999),
    ],
)
def test_sample_quotas(spark, frauds, others, unlabelled, drawn_frauds, drawn_others):
    sample = index_by_key(
        sampling.stratified_sample(
            create_labelled_df(spark, frauds, others, unlabelled), "id", size=1000
        ),
        "id",
    )
    for label, count in ((1, drawn_frauds), (0, drawn_others)):
        assert sorted(
            row["draw"] for row in sample.values() if row["is_fraud"] == label
        ) == [*range(1, count + 1)]
    assert sorted(row["position"] for row in sample.values()) == [
        *range(1, len(sample) + 1)
    ]
    if drawn_frauds == 100:
        assert (
            400
            < np.mean([row["position"] for row in sample.values() if row["is_fraud"]])
            < 600
        )


def test_folds_are_balanced_overall_and_per_class(spark, as_if_large):
    rows = collect_records(
        sampling.assign_stratified_folds(create_labelled_df(spark, 37, 1006), "id", 10)
    )
    for classes in ({0}, {1}, {0, 1}):
        fold_sizes = Counter(row["fold"] for row in rows if row["is_fraud"] in classes)
        assert (
            fold_sizes.keys() == set(range(10))
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )


def test_encoder_handles_constant_missing_and_unseen_values(spark):
    schema = "kind string, varied double, constant double, absent double"
    train_df = create_local_df(
        spark,
        [("b", 1.0, 0.1, None), ("a", 3.0, 0.1, math.nan), ("c", None, 0.1, None)],
        schema,
    )
    test_df = create_local_df(
        spark, [("c", 4.0, 2.1, 9.0), ("new", math.inf, 0.1, None)], schema
    )
    encoded_df, encoder = encoding.assemble_features(
        train_df, test_df, train_df.columns
    )
    feature_names = ["kind_b", "kind_c", "varied", "constant", "absent"]
    assert index_by_key(encoder.layout(spark), "place", "feature") == dict(
        enumerate(feature_names)
    )
    assert index_by_key(encoded_df, "kind", "features") == {
        "c": [0, 1, 2, 2, 0],
        "new": [0, 0, 0, 0, 0],
    }


def test_high_cardinality_feature_is_sparse_encoded_and_learnable(spark):
    df = spark.range(9_000).selectExpr(
        "string(id % 3000) AS name", "double(id) AS x", "int(id % 2) AS label"
    )
    encoder = FeatureEncoder.fit(df, ["name"], ["x"])
    vector = encoder.encode(df.filter("name = '999'")).first().features
    assert (vector.size, list(vector.indices)) == (3_000, [2_998, 2_999])
    model = FraudModel(encoder, train_logistic(to_examples(df, encoder)))
    assert model.score(df).filter("prediction = label").count() >= 8_997


def test_knn_search_supports_many_features(spark):
    columns = {
        f"x{n}": F.when((F.col("id") != 10) | F.lit(n < 69), F.col("id") * 1.0)
        for n in range(70)
    }
    df = spark.range(21).withColumns(columns)
    assert compute_knn_fill_values(df, df, [*columns], "id", k=4).collect() == [
        (10, "x69", 10)
    ]


def test_empty_training_set_yields_zero_codes_and_preserves_nulls(spark):
    df = create_local_df(
        spark, [(1, None, None, 2.0)], "id bigint, name string, x double, y double"
    )
    empty_df = df.filter("id < 0")
    encoded_row = encoding.label_encode(
        df, encoding.fit_label_codes(empty_df, ["name"]), ["name"], "id"
    ).first()
    assert (encoded_row.name_code, encoded_row.unseen) == (0, ["name"])
    assert impute_mode(empty_df, df, ["name"]).select(
        "name", "filled_count"
    ).first() == (None, 0)
    assert_same_rows(impute_knn(empty_df, df, ["x", "y"], "id"), df)


@pytest.mark.parametrize("common_from", [1, 200])
def test_knn_imputation_matches_brute_force_search(
    spark, as_if_large, monkeypatch, common_from
):
    monkeypatch.setattr(neighbours, "_COMMON_PATTERN_GAPS", common_from)
    monkeypatch.setattr(neighbours, "_GAPS_PER_TASK", 100)
    monkeypatch.setattr(neighbours, "_DONORS_PER_TASK", 120)
    rng = Random(5)
    feature_names = ["a", "b", "c", "d"]
    points = np.array(
        [
            [rng.randrange(30), rng.randrange(3) * 1000, rng.random(), n % 7]
            for n in range(1500)
        ]
    )
    points[::3, :2], points[::3, 3] = 4, 1
    points[np.random.RandomState(5).random(points.shape) < 0.12] = np.nan
    points[7] = np.nan
    donors = points[:1200]

    expected = []
    for row_idx, col_idx in zip(*np.nonzero(np.isnan(points))):
        squared_diffs = (donors - points[row_idx]) ** 2
        candidates = np.flatnonzero(
            np.isfinite(donors[:, col_idx]) & np.isfinite(squared_diffs).any(axis=1)
        )
        nearest = candidates[
            np.argsort(np.nanmean(squared_diffs[candidates], axis=1), kind="stable")[:5]
        ]
        fill_value = (
            donors[nearest, col_idx].mean()
            if nearest.size
            else np.nanmean(donors[:, col_idx])
        )
        expected.append(
            {
                "id": int(row_idx),
                "feature": feature_names[col_idx],
                "filled": float(fill_value),
            }
        )

    df = create_local_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id bigint, a double, b double, c double, d double",
    )
    with calls_of(GroupedData, "cogroup") as cogroup_calls:
        assert_same_rows(
            compute_knn_fill_values(df.filter("id < 1200"), df, feature_names, "id"),
            expected,
        )
    assert max(group["count"] for group in cogroup_calls[0][1].count().collect()) < 150
