from collections import defaultdict
from random import Random

import pytest

from payrisk.operators import fraud_network as network_module
from payrisk.operators import graph
from payrisk.operators.components import connected_components
from payrisk.operators.fraud_network import fraud_network
from payrisk.plans import graph as graph_jobs
from payrisk.sources.tables import create_local_df
from tests.support import (
    index_by_key,
    calls_of,
    create_table_df,
    make_payment,
    collect_records,
    write_tables,
)


def make_sparse_payments(seed: int, frauds: int, others: int) -> list[dict]:
    """Generate payments forming a sparse bipartite graph with one hub per side. User and merchant IDs overlap."""
    rng = Random(seed)

    def sample_vertex_id() -> str:
        return "hub" if rng.random() < 0.15 else str(rng.randrange(70))

    return [
        make_payment(
            f"p{n}",
            user_id=sample_vertex_id(),
            merchant_id=sample_vertex_id(),
            is_fraud=n < frauds,
        )
        for n in range(frauds + others)
    ]


def compute_reference_distances(
    payments: list[dict], depth: int
) -> dict[tuple[str, str], int]:
    non_fraud_edges = {
        (row["user_id"], row["merchant_id"]) for row in payments if not row["is_fraud"]
    }
    distances = {}
    for fraud_edge in {
        (row["user_id"], row["merchant_id"]) for row in payments if row["is_fraud"]
    }:
        users = {fraud_edge[0]}
        for hops in range(1, depth + 1, 2):
            merchants = {
                merchant for user, merchant in non_fraud_edges if user in users
            }
            users = {
                user for user, merchant in non_fraud_edges if merchant in merchants
            }
            if fraud_edge[1] in merchants:
                distances.setdefault(fraud_edge, hops)
    return distances


def compute_network_hops(
    spark, payments: list[dict], **options
) -> dict[tuple[str, str], int]:
    payments_df = create_table_df(spark, "payments", payments)
    merchants_df = create_table_df(spark, "merchants", [])
    records = collect_records(
        fraud_network(
            graph.transacted_edges(payments_df),
            graph.fraud_edges(payments_df),
            merchants_df,
            **options,
        )
    )
    hops = {(row["user_id"], row["merchant_id"]): row["hops"] for row in records}
    assert len(hops) == len(records)
    return hops


@pytest.mark.parametrize(("depth", "hubs"), [(2, 64), (3, 0), (3, 2), (3, 64), (7, 64)])
def test_fraud_network_matches_breadth_first_search(spark, as_if_large, depth, hubs):
    payments = make_sparse_payments(hubs, frauds=600, others=170)
    expected = compute_reference_distances(payments, depth)
    assert set(expected.values()) == set(range(1, depth + 1, 2))
    assert compute_network_hops(spark, payments, depth=depth, hubs=hubs) == expected


def test_fraud_network_filters_by_user_ids(spark):
    payments = make_sparse_payments(1, frauds=200, others=170)
    expected = {
        edge: hops
        for edge, hops in compute_reference_distances(payments, 3).items()
        if edge[0] == "hub"
    }
    assert (
        compute_network_hops(
            spark,
            payments,
            user_ids=create_local_df(spark, [("hub",), ("hub",)], "user_id string"),
        )
        == expected
    )


def test_traversal_stays_bounded_when_hubs_exceed_bitmask_capacity(spark):
    # The 64 highest-degree merchants are disconnected from all fraud. The next 200 share a user, who also pays a small shop.
    edges = [(f"regular{n}", f"busy{m}") for n in range(40) for m in range(64)]
    edges += [
        (user, f"hub{m}")
        for m in range(200)
        for user in ("whale", *(f"local{m}-{n}" for n in range(5)))
    ]
    edges += [("whale", "shop"), ("thief", "shop")]
    payments = [
        make_payment("", user_id=user, merchant_id=merchant, is_fraud=False)
        for user, merchant in edges
    ]
    payments += [
        make_payment("", user_id="thief", merchant_id=f"hub{m}", is_fraud=True)
        for m in range(200)
    ]
    with calls_of(network_module, "materialize") as materialize_calls:
        assert compute_network_hops(spark, payments) == compute_reference_distances(
            payments, 3
        )
    assert (
        0
        < sum(df.count() for (df,) in materialize_calls if "opposite" in df.columns)
        <= 400
    )


def test_case_files_for_given_ids(spark, tmp_path):
    payments = [
        make_payment("a"),
        make_payment("b", is_fraud=True),
        make_payment("orphan", merchant_id="unknown"),
    ]
    tables = {
        "payments": payments,
        "user_profiles": [{"user_id": "u1"}],
        "merchants": [{"merchant_id": "m1"}],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "out")
    (tmp_path / "ids.txt").write_text("a\norphan\n")
    payment_filter = {"payment_ids": ["a", f"@{tmp_path}/ids.txt"]}
    user_filter = {"user_ids": ["u1", "x"]}
    for id_filter, expected_count, unmatched_id in (
        (payment_filter, 1, "orphan"),
        (user_filter, 2, "x"),
    ):
        (case,) = graph_jobs.fraud_case_files(
            spark, data_dir, output_dir, **id_filter
        ).collect()
        assert (case.found_payments, case.nearest_merchants) == (expected_count, ["m1"])
        assert spark.read.parquet(f"{output_dir}/ids_not_found").collect() == [
            (unmatched_id,)
        ]
    with pytest.raises(ValueError, match="user_ids"):
        graph_jobs.fraud_network(spark, data_dir, depth=5)


def test_chain_counts_match_brute_force_enumeration(spark, as_if_large):
    isolated_pairs = [
        (f"alone{count}", f"shop{count}")
        for count in (1, 2, 3, 4)
        for _ in range(count)
    ] + [("alone2", "extra")]
    edges = make_sparse_payments(2, frauds=130, others=0)
    edges += [
        make_payment(f"q{n}", user_id=user, merchant_id=merchant, is_fraud=True)
        for n, (user, merchant) in enumerate(isolated_pairs)
    ]
    expected_chains = defaultdict(list)
    for first in edges:
        for second in (
            edge
            for edge in edges
            if edge["merchant_id"] == first["merchant_id"] and edge is not first
        ):
            next_edges = [
                edge
                for edge in edges
                if edge["user_id"] == second["user_id"] and edge not in (first, second)
            ]
            for third in next_edges:
                expected_chains[first["user_id"]].append(
                    [edge["transaction_id"] for edge in (first, second, third)]
                )

    actual = index_by_key(
        graph.fraud_chains(
            graph.fraud_edges(create_table_df(spark, "payments", edges))
        ),
        "user_id",
    )
    assert actual.keys() == {edge["user_id"] for edge in edges}
    for user, row in actual.items():
        assert row["chains_1"] == sum(edge["user_id"] == user for edge in edges)
        assert row["chains_3"] == len(expected_chains[user])
        assert row["example_chain"] in (expected_chains[user] or [None])


def test_connected_components_handles_long_path_star_and_cycles(spark):
    vertex_ids = Random(3).sample(range(1000), 1000)
    path, star = vertex_ids[:600], vertex_ids[600:990]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        (vertex_ids[990], vertex_ids[990]),
    ]
    edges += [(vertex_ids[991], vertex_ids[992]), (vertex_ids[992], vertex_ids[991])]
    members = defaultdict(set)
    for vertex, component in connected_components(
        create_local_df(spark, edges, "src int, dst int")
    ).collect():
        members[component].add(vertex)
    assert sorted(members.values(), key=len) == [
        {vertex_ids[990]},
        set(vertex_ids[991:993]),
        set(star),
        set(path),
    ]
