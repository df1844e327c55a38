"""Tests for partitioning and row ordering when training on large tables. Size thresholds are lowered here."""

import threading

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from payrisk.ml import classifiers, kernel_svm
from payrisk.ml.encoding import FeatureEncoder
from payrisk.sources.tables import create_local_df
from tests.support import calls_of

ROWS = 1200


@pytest.fixture(scope="module")
def points(spark):
    coords = np.random.RandomState(0).normal(size=(ROWS, 2))
    rows = [(n, x, y, int(x * x + y * y > 2)) for n, (x, y) in enumerate(coords)]
    return create_local_df(
        spark, rows, "row_id int, x double, y double, label int"
    ).coalesce(1)


@pytest.fixture(scope="module")
def examples(points):
    return classifiers.to_examples(
        points, FeatureEncoder.unscaled(["x", "y"]), "row_id"
    )


def test_svm_partitions_are_sized_by_mapped_feature_bytes(examples, monkeypatch):
    monkeypatch.setattr(kernel_svm, "_MAPPED_TASK_BYTES", 100 * 4 * 16)
    with calls_of(Estimator, "fit") as fit_calls:
        kernel_svm.train_svm(examples, directions=4, max_iter=2)
    partition_sizes = [
        count
        for _, count in fit_calls[0][1]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) <= 100


def test_calibration_reads_materialized_margins(examples):
    with calls_of(Estimator, "fit") as fit_calls:
        kernel_svm.train_svm(examples, directions=4, max_iter=2)
    _, margins_df = fit_calls[-1]
    assert margins_df.inputFiles() and margins_df.count() == ROWS


def test_large_forest_clusters_similar_rows_regardless_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.setattr(classifiers, "_MIN_DRAWS_TO_GROUP", ROWS)
    with calls_of(Estimator, "fit") as fit_calls:
        model, repartitioned_model = (
            classifiers.train_forest(examples.repartition(num_partitions), trees=3)
            for num_partitions in (1, 5)
        )
    assert model.featureImportances == repartitioned_model.featureImportances
    training_rows = fit_calls[0][1].collect()
    assert sorted(training_rows) == sorted(examples.collect())
    adjacent_distances = np.linalg.norm(
        np.diff([row.features.toArray() for row in training_rows], axis=0), axis=1
    )
    assert adjacent_distances.mean() < 0.3


@pytest.mark.parametrize(
    "learner", [classifiers.train_forest, classifiers.train_boosted]
)
def test_tree_training_evaluates_each_input_row_once(spark, examples, learner):
    evaluation_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_evaluations(weight):
        evaluation_count.add(1)
        return weight

    learner(
        examples.withColumn("weight", count_evaluations("weight")), trees=2, depth=2
    )
    assert evaluation_count.value == ROWS


@pytest.mark.parametrize("rows", [5_000_000, 24_000_000, 1_000_000_000])
def test_rows_per_training_task_stay_bounded_as_table_grows(rows):
    assert 100_000 <= rows / classifiers._num_tasks(rows) <= 500_000
