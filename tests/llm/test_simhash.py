import re
from random import Random

import numpy as np
import pytest
import xxhash

from payrisk.llm.pigeonring import Ring, find_near_duplicate_edges
from payrisk.llm.simhash import drop_near_duplicates, find_near_duplicates
from payrisk.sources.tables import create_local_df
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tests.support import assert_same_rows, collect_records


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_brute_force(fingerprints, max_distance: int) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def flip_random_bits(
    random: Random, value: int, num_bits: int, positions=range(64)
) -> int:
    return to_signed_int64(
        value ^ sum(1 << bit for bit in random.sample(positions, num_bits))
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 6])
def test_pairs_within_hamming_distance_share_a_key_and_pass_chain_filter(distance):
    random, ring = Random(distance), Ring(distance)
    differences = np.array(
        [
            flip_random_bits(random, 0, random.randint(0, distance + 2))
            for _ in range(20_000)
        ]
    ).view(np.uint64)
    is_match = np.zeros(len(differences), bool)
    for start, mask in ring.keys:
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        is_match[candidates[ring.close_pairs(start, differences[candidates])]] = True
    assert (is_match == (np.bitwise_count(differences) <= distance)).all()


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    random = Random(2)
    base_fingerprint = to_signed_int64(random.getrandbits(64))
    variable_bits = [*random.sample(range(63), 17), 63]
    fingerprints = {
        flip_random_bits(random, base_fingerprint, random.randint(0, 9), variable_bits)
        for _ in range(400)
    }
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        3,
        crowded_from=24,
    ).collect()
    expected = cluster_brute_force(fingerprints, 3)
    assert (
        find_connected_components(fingerprints, edges) == expected
        and len(set(expected.values())) > 10
    )


def test_components_match_brute_force_clustering(spark, as_if_large):
    random, rows = Random(3), make_edge_case_documents(5_000)
    words = prose(random, 300).split()
    for n in range(40):
        words[random.randrange(300)] = "Edit"
        rows.append((500 - n, " ".join(words)))
    rows += [(n, "Hot copy of all") for n in range(1000, 1100)] + [
        (30, "one"),
        (31, "ONE\t"),
        (32, "a b c d"),
    ]

    fingerprints = {row: compute_reference_simhash(row[1]) for row in rows}
    components = cluster_brute_force(set(fingerprints.values()), 3)
    expected = [
        {
            "doc_id": row[0],
            "fingerprint": fingerprint,
            "component_id": min(
                (
                    n
                    for (n, _), v in fingerprints.items()
                    if v in components[fingerprint] and n
                ),
                default=None,
            ),
        }
        for row, fingerprint in fingerprints.items()
    ]
    assert max(map(len, components.values())) > 5
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows)).select(*expected[0]),
        expected,
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (2, "a b c"),
            (2, "a b c"),
            (3, "A  b c"),
            (4, None),
            (5, ""),
            (None, "other words"),
        ],
    )
    deduplicated = collect_records(drop_near_duplicates(docs_df))
    assert sorted(str(row["doc_id"]) for row in deduplicated) == ["2", "4", "None"]
    assert all(
        list(row) == docs_df.columns and row["fingerprint"] == "theirs"
        for row in deduplicated
    )
