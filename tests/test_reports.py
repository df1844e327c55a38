import json
import math

import pytest
from pyspark.sql import functions as F
from payrisk.operators.card_reports import daily_card_report
from payrisk.operators.correlation import correlation_matrix
from payrisk.operators.documents import flatten_disputes, add_text_descriptors
from payrisk.operators.drift import categorical_drift, numeric_drift
from payrisk.plans import DEFAULT_AS_OF, card_analysis
from payrisk.plans.quality import daily_quality_report, run_status
from tests.support import (
    index_by_key,
    create_table_df,
    make_payment,
    parse_utc,
    write_tables,
)


def collect_evidence_rows(spark, evidence: str | None) -> dict:
    rows = index_by_key(
        flatten_disputes(
            create_table_df(
                spark, "disputes", [{"dispute_id": "d", "evidence": evidence}]
            )
        ),
        "evidence_key",
    )
    return {
        key: (
            row["value_type"],
            row["value_text"],
            row["value_number"],
            json.loads(row["value_json"] or "null"),
        )
        for key, row in rows.items()
    }


def test_evidence_preserves_json_types(spark):
    edge_case_strings = [
        "1",
        "true",
        "null",
        "[1]",
        "{}",
        "",
        "s",
        ' "quoted" \\ \n😀 ',
        "long " * 200_000,
    ]
    nested = {"a": ["s", {"b": None}], "c": 1.5}
    evidence = {f'key "{n}".': text for n, text in enumerate(edge_case_strings)}
    evidence |= {
        "": -1e3,
        "Flag": True,
        "flag": False,
        "none": None,
        "list": [],
        "nested": nested,
    }
    assert collect_evidence_rows(spark, json.dumps(evidence)) == {
        **{
            f'key "{n}".': ("string", text, None, None)
            for n, text in enumerate(edge_case_strings)
        },
        "": ("number", None, -1000.0, None),
        "Flag": ("boolean", "true", None, None),
        "flag": ("boolean", "false", None, None),
        "none": ("null", None, None, None),
        "list": ("array", None, None, []),
        "nested": ("object", None, None, nested),
    }


def test_duplicate_evidence_key_keeps_last_value(spark):
    actual = collect_evidence_rows(
        spark, ' {"a": "old", "b": {"c": 1, "c": 2}, "\\u0061": 5} '
    )
    assert actual == {
        "a": ("number", None, 5.0, None),
        "b": ("object", None, None, {"c": 2}),
    }


# The malformed documents are synthetic test data.
@pytest.mark.parametrize(
    "evidence",
    [
        None,
        "",
        "{}",
        "null",
        '[{"a": 1}]',
        '"a"',
        '{"a": 1',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": 1}, {}',
    ],
)
def test_empty_or_invalid_evidence_yields_single_null_row(spark, evidence):
    assert collect_evidence_rows(spark, evidence) == {None: (None, None, None, None)}


def test_word_lists_are_configurable(spark):
    # The reply is synthetic test data.
    reply_df = spark.range(1).select(
        F.lit("Désolé, MERCI merci! mercis retard").alias("text")
    )
    row = add_text_descriptors(
        reply_df, "text", positive=["merci"], negative=["Retard"], refusal=["désolé"]
    ).first()
    assert (row.positive_words, row.negative_words, row.sentiment, row.refusal) == (
        2,
        1,
        1 / 3,
        True,
    )


def test_warnings_do_not_fail_the_quality_run(spark, tmp_path):
    tables = {
        "payments": [make_payment("a", is_fraud=True, fraud_score=5)],
        "user_profiles": [{"user_id": "u1", "email": "u1@mail.example"}],
        "merchants": [{"merchant_id": "m1"}],
        "fraud_events": [],
    }
    report_df = daily_quality_report(
        spark, write_tables(tmp_path / "data", tables), str(tmp_path)
    )
    failed_checks = index_by_key(
        report_df.filter("NOT passed"), "check_name", "severity"
    )
    assert failed_checks == dict.fromkeys(
        ["fraud_low_score", "fraud_succeeded", "high_fraud_rate"], "warning"
    )
    assert run_status(report_df) == "passed"
    stored_counts_df = (
        spark.read.parquet(f"{tmp_path}/quality_report")
        .groupBy("report_date", "run_status")
        .count()
    )
    assert stored_counts_df.collect() == [(DEFAULT_AS_OF.date(), "passed", 18)]


def test_daily_card_report_prefers_predictions_over_labels(spark, tmp_path):
    base_record = {"trans_date_trans_time": parse_utc("2024-02-29 10:00")}
    cards_df = create_table_df(
        spark,
        "card_history",
        [base_record | {"row_id": n, "amt": 10.0**n, "is_fraud": n} for n in (0, 1)],
    )
    assert daily_card_report(cards_df, DEFAULT_AS_OF).first().day_fraud_amount == 10
    scored_df = cards_df.withColumn("prediction", 1 - F.col("is_fraud"))
    assert daily_card_report(scored_df, DEFAULT_AS_OF).first().day_fraud_amount == 1
    scored_df.write.parquet(f"{tmp_path}/card_history.parquet")
    assert (
        card_analysis.daily_card_report(spark, str(tmp_path)).first().day_fraud_amount
        == 1
    )


def test_correlations_merge_exactly_across_partitions(spark):
    df = spark.range(0, 900, 1, 9).selectExpr(
        "1e15 + id AS huge", "-id AS falling", "0.1 AS constant", "id div 100 AS step"
    )
    matrix_df = correlation_matrix(df, df.columns).filter("feature_a = 'huge'")
    step_corr = math.sqrt(100**2 * (9**2 - 1) / (900**2 - 1))
    assert index_by_key(matrix_df, "feature_b", "r") == pytest.approx(
        {"huge": 1, "falling": -1, "constant": None, "step": step_corr}
    )


def test_drift_for_identical_disjoint_and_null_values(spark):
    baseline_df = spark.range(200).selectExpr(
        "id % 7 AS same", "id % 7 AS moved", "id AS gone", "CAST(NULL AS INT) AS new"
    )
    current_df = spark.range(200).selectExpr(
        "id % 7 AS same",
        "id % 7 + 7 AS moved",
        "CAST(NULL AS INT) AS gone",
        "id AS new",
    )
    expected_drift = {"same": False, "moved": True, "gone": None, "new": None}
    numeric_drift_df = numeric_drift(baseline_df, current_df, baseline_df.columns)
    assert index_by_key(numeric_drift_df, "feature", "ks_statistic") == {
        "same": 0,
        "moved": 1,
        "gone": None,
        "new": None,
    }
    assert index_by_key(numeric_drift_df, "feature", "drifted") == expected_drift
    assert (
        index_by_key(
            categorical_drift(baseline_df, current_df, baseline_df.columns),
            "feature",
            "drifted",
        )
        == expected_drift
    )
