"""Check physical plans for predicate pushdown, column pruning, shuffles and Python execution."""

import re
from datetime import date

import pytest
from payrisk.plans import rollups, store
from payrisk.sources.sizes import repartition_for_parallelism
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, small_dir, plan_of):
    plan = plan_of(rollups.hourly_fraud_patterns(spark, small_dir, date(2024, 2, 1)))
    (scan,) = [line for line in plan.splitlines() if "payments.parquet" in line]
    assert "GreaterThanOrEqual(created_at" in scan and "LessThan(created_at" in scan
    columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert columns == ["user_id", "merchant_id", "amount", "created_at", "is_fraud"]


@pytest.mark.parametrize(
    "job",
    [
        store.flatten_disputes,
        store.reply_text_descriptors,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, plan_of, job):
    assert not re.search("Exchange|Python|Arrow|Pandas", plan_of(job(spark, small_dir)))


def test_only_medium_sized_inputs_are_repartitioned(spark, plan_of):
    small_plan, medium_plan, large_plan = (
        plan_of(repartition_for_parallelism(spark.range(0, row_count, 1, 1)))
        for row_count in (10, 10**6, 10**13)
    )
    assert "Exchange" not in small_plan + large_plan
    assert ("Exchange" in medium_plan) == (spark.sparkContext.defaultParallelism > 1)
