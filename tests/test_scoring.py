import json
from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from payrisk.operators.carried_risk import (
    COUNTERS_SCHEMA,
    update_counters,
    carried_risk_score,
)
from payrisk.operators.scoring import (
    RiskPolicy,
    decide,
    fallback_score,
    add_risk_features,
    rule_score,
)
from payrisk.operators.signals import IP_REPUTATION_SCHEMA, build_ip_reputation
from payrisk.operators.velocity import velocity_1h
from payrisk.plans import scoring
from payrisk.sources.tables import create_local_df
from tests.support import (
    index_by_key,
    calls_of,
    create_table_df,
    make_payment,
    parse_utc,
    write_tables,
)

DAY = timedelta(hours=24)
FEATURES_SCHEMA = (
    "transaction_id string, user_id string, created_at timestamp, amount int, avg_amount_user int, "
    "high_amount int, high_velocity int, unusual_hour int"
)

# (amount, hour, velocity, user average amount, user transaction count, expected six-rule score, expected fallback score)
BOUNDARY_CASES = [
    ("500.00", 12, 0, 200, 10, 0, 0),
    ("500.01", 12, 0, 200, 10, 30, 30),
    ("600.00", 3, 0, 100, 10, 70, 75),
    ("600.00", 7, 3, 200, 10, 50, 30),
    ("300.01", 6, 5, 0, 4, 70, 55),
    ("1000.01", 2, 4, 100, 5, 95, 55),
    ("600.00", 12, 5, 100, 10, 90, 90),
    ("2000.00", 3, 5, 100, 4, 100, 110),
    ("1.00", 12, 0, -5, 10, 0, 25),
]


def test_velocity_includes_window_boundary_and_breaks_ties_by_id(spark):
    times_by_id = {"a": "10:00:00", "b": "11:00:00", "c": "11:00:00", "d": "11:00:01"}
    rows = [
        make_payment(txn_id, f"2024-02-01 {time}")
        for txn_id, time in times_by_id.items()
    ] + [make_payment("e", None)]
    actual = index_by_key(
        velocity_1h(create_table_df(spark, "payments", rows)),
        "transaction_id",
        "velocity_1h",
    )
    assert actual == {"a": 0, "b": 1, "c": 2, "d": 2, "e": 0}


def test_velocity_includes_history_up_to_same_timestamp(spark):
    times = ["09:59:59.999999", "10:00:00", "11:00:00", "11:00:00.000001"]
    history_df = create_table_df(
        spark,
        "payments",
        [make_payment(f"z{time}", f"2024-02-01 {time}") for time in times],
    )
    velocity_df = velocity_1h(
        create_table_df(spark, "payments", [make_payment("a", "2024-02-01 11:00")]),
        history=history_df,
    )
    assert index_by_key(velocity_df, "transaction_id", "velocity_1h") == {"a": 2}


def test_rule_and_fallback_scores_at_boundary_values(spark):
    payments, users = [], []
    for n, (amount, hour, velocity, avg_amount, txn_count, _, _) in enumerate(
        BOUNDARY_CASES
    ):
        users.append(
            {
                "user_id": f"u{n}",
                "avg_amount": Decimal(avg_amount),
                "total_transactions": txn_count,
            }
        )
        payments.append(
            make_payment(
                f"case{n}", f"2024-02-01 {hour:02}:59", amount, user_id=f"u{n}"
            )
        )
        payments += [
            make_payment(f"before{n}-{k}", f"2024-02-01 {hour:02}:00", user_id=f"u{n}")
            for k in range(velocity)
        ]
    features_df = add_risk_features(
        create_table_df(spark, "payments", payments),
        create_table_df(spark, "user_profiles", users),
    )
    rule_results = index_by_key(decide(rule_score(features_df)), "transaction_id")
    fallback_scores = index_by_key(
        fallback_score(features_df, base_risk=2), "transaction_id", "score"
    )
    for n, (*_, expected_rule_score, expected_fallback_score) in enumerate(
        BOUNDARY_CASES
    ):
        assert (rule_results[f"case{n}"]["score"], fallback_scores[f"case{n}"]) == (
            expected_rule_score,
            expected_fallback_score + 2,
        )
    decisions = [
        (rule_results[f"case{n}"]["status"], rule_results[f"case{n}"]["band"])
        for n in (1, 3, 2, 6)
    ]
    assert decisions == [
        ("succeeded", "success"),
        ("succeeded", "warning"),
        ("pending", "danger"),
        ("failed", "danger"),
    ]


def test_scoring_uses_policy_thresholds(spark):
    strict_policy = RiskPolicy(high_amount=5, flag_score=30)
    tables = create_table_df(spark, "payments", [make_payment("a")]), create_table_df(
        spark, "user_profiles", [{"user_id": "u1"}]
    )
    decision = decide(
        rule_score(add_risk_features(*tables, strict_policy), strict_policy),
        strict_policy,
    ).first()
    assert (decision.rules, decision.status) == (["high_amount"], "pending")


@pytest.mark.parametrize(
    ("pause", "score"), [(DAY - timedelta(microseconds=1), 70), (DAY, 65)]
)
def test_prior_flags_increase_score_until_counter_expires(spark, pause, score):
    noon = parse_utc("2024-02-01 12:00")
    rows = [(f"flag{n}", "u1", noon, 600, 100, 1, 1, 0) for n in range(5)]
    rows.append(("next", "u1", noon + pause, 600, 0, 1, 1, 0))
    assert (
        index_by_key(
            carried_risk_score(create_local_df(spark, rows, FEATURES_SCHEMA)),
            "transaction_id",
            "score",
        )["next"]
        == score
    )


@pytest.mark.parametrize("seed", range(3))
def test_partitioned_counters_match_sequential_reference(spark, as_if_large, seed):
    rng = Random(seed)
    start = parse_utc("2024-01-01 00:00")
    rows = []
    for user_id, txn_count in [
        ("hot", 2500),
        ("late", 1200),
        ("calm", 1200),
        *((f"u{n}", 20) for n in range(30)),
    ]:
        created_at, hit_probability = start, 0.5
        for n in range(txn_count):
            created_at += (
                DAY
                if rng.random() < 0.003
                else timedelta(hours=rng.choice([0, 0, 0.1, 1, 4, 8]))
            )
            hit_probability = (
                rng.choice([0.05, 0.3, 0.7]) if rng.random() < 0.02 else hit_probability
            )
            rule_hits = [
                int(rng.random() < (0.2 if user_id == "calm" else hit_probability))
                for _ in range(4)
            ]
            rows.append(
                (
                    f"{user_id}-{n:04}",
                    user_id,
                    created_at,
                    100 * rule_hits[0],
                    1,
                    *rule_hits[1:],
                )
            )
    state = {
        "hot": (90, start),
        "late": (45, start + 30 * DAY),
        "u1": (15, start - DAY),
        "u2": (15, start),
        "idle": (1, start),
    }
    counters_df = create_local_df(
        spark,
        [(user_id, *user_state) for user_id, user_state in state.items()],
        COUNTERS_SCHEMA,
    )

    expected = {}
    for (
        txn_id,
        user_id,
        created_at,
        amount,
        _,
        high_amount,
        high_velocity,
        unusual_hour,
    ) in rows:
        counter, last_flagged_at = state.get(user_id, (0, created_at))
        expected[txn_id] = counter if created_at - last_flagged_at < DAY else 0
        if (
            expected[txn_id]
            + 25 * (amount > 3)
            + 30 * high_amount
            + 35 * high_velocity
            + 20 * unusual_hour
            >= 70
        ):
            state[user_id] = expected[txn_id] + 1, max(created_at, last_flagged_at)
    assert max(expected.values()) > 200

    scored_df = carried_risk_score(
        create_local_df(spark, rng.sample(rows, len(rows)), FEATURES_SCHEMA),
        counters=counters_df,
    )
    assert index_by_key(scored_df, "transaction_id", "base_risk") == expected
    updated_counters = index_by_key(
        update_counters(counters_df, scored_df, "transaction_id"), "user_id"
    )
    assert {
        user_id: (row["counter"], row["last_flagged_at"])
        for user_id, row in updated_counters.items()
    } == state


def test_rows_independent_of_counters_skip_python_udf(spark):
    noon = parse_utc("2024-02-01 12:00")
    times_by_id = {
        f"{user_id}{n}": noon + n * DAY / 24 for user_id in "ab" for n in range(5)
    }
    rows = [
        (txn_id, txn_id[0], created_at, 600, 100 * (txn_id == "b3"), 1, 1, 0)
        for txn_id, created_at in times_by_id.items()
    ]
    features_df = create_local_df(spark, rows, FEATURES_SCHEMA)
    with calls_of(type(features_df), "mapInArrow") as calls:
        assert (
            sum(
                index_by_key(
                    carried_risk_score(features_df), "transaction_id", "base_risk"
                ).values()
            )
            == 1
        )
    assert [set(index_by_key(call[0], "transaction_id")) for call in calls] == [
        {"b3", "b4"}
    ]


def test_audit_creation_records_omit_later_statuses(spark, tmp_path):
    payments = [
        make_payment(status, status=status, fraud_score=75)
        for status in ("pending", "succeeded", "refunded")
    ]
    audit_df = scoring.payment_audit_log(
        spark, write_tables(tmp_path, {"payments": payments})
    )
    assert index_by_key(audit_df, "current_status", "status") == {
        "pending": "pending",
        "succeeded": None,
        "refunded": None,
    }


def test_ip_reputation_table_overrides_event_history(spark, tmp_path):
    # The IP addresses are synthetic test data.
    payments = [
        make_payment("listed", ip_address="192.0.2.1"),
        make_payment("unlisted", ip_address="192.0.2.2"),
    ]
    data_dir = write_tables(
        tmp_path,
        {"payments": payments, "user_profiles": [{"user_id": "u1", "country": "FR"}]},
    )
    create_local_df(
        spark, [("192.0.2.1", True, False, "DE")], IP_REPUTATION_SCHEMA
    ).write.parquet(f"{tmp_path}/addresses")
    flags_df = scoring.payment_ip_risk_flags(spark, data_dir, f"{tmp_path}/addresses")
    assert sorted(flags_df.collect()) == [
        ("listed", True, False, "DE", True),
        ("unlisted", False, False, None, False),
    ]


def test_ip_is_extracted_from_plain_and_escaped_json_keys(spark):
    details = [
        '{"ip": "a"}',
        '{"\\u0069p": "b"}',
        '{"ip": 1}',
        '{"peer": {"ip": "c"}}',
        None,
    ]
    events_df = create_table_df(
        spark,
        "fraud_events",
        [{"rule_triggered": "exit_node", "details": text} for text in details],
    )
    assert index_by_key(build_ip_reputation(events_df), "ip_address", "exit_node") == {
        "a": True,
        "b": True,
    }
