"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

For a maximum distance d, the bits are split into a ring of d + 1 segments. For any two fingerprints within d, there
is a starting segment from which every chain of l consecutive segments differs in at most l * d / (d + 1) bits.
This bound is used in two stages:

* Candidate generation: chains of three segments define the shuffle keys. Their thresholds allow differences in only
  two half-segments, so a close pair matches on all the others: 32 bits for d = 3, versus 16 for a single segment.
* Verification: fingerprints that share a key are checked against the chain's thresholds, segment by segment. The
  full Hamming distance is computed only for pairs that pass every check.

Hot buckets are split further on the bits that vary within them, which reduces skew without losing any edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.documents import evaluate_once
from payrisk.llm.ragged import lengths_to_offsets
from payrisk.operators.frames import union_by_name
from payrisk.operators.skew import lookup_join
from payrisk.sources.scratch import materialize

HOT_BUCKET_THRESHOLD = 2048

_CHAIN_SEGMENTS = 3
_HOT_BUCKET_SAMPLE_SIZE = 32
_MAX_PENDING_EDGES = 1_000_000


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and chains for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 16:
            raise ValueError("max_distance must be from 0 to 15")

    def chain(self, start: int) -> list[tuple[range, int]]:
        """Return the bit range and cumulative distance threshold of each segment in the chain from ``start``."""
        num_segments = self.max_distance + 1
        segments = [
            range(64 * i // num_segments, 64 * (i + 1) // num_segments)
            for i in range(num_segments)
        ]
        lengths = range(1, min(_CHAIN_SEGMENTS, num_segments) + 1)
        return [
            (
                segments[(start + length - 1) % num_segments],
                length * self.max_distance // num_segments,
            )
            for length in lengths
        ]

    @cached_property
    def keys(self) -> list[tuple[int, int]]:
        """Blocking keys as ``(start, mask)``. A pair within a chain's thresholds matches on one of its masks."""
        keys = []
        for start in range(self.max_distance + 1):
            halves = [
                (_bitmask(bits[parity::2]), threshold)
                for bits, threshold in self.chain(start)
                for parity in (0, 1)
            ]
            for differing in combinations(halves, halves[-1][1]):
                if all(
                    num_diffs <= threshold
                    for num_diffs, (_, threshold) in enumerate(differing, 1)
                ):
                    keys.append(
                        (start, sum(mask for mask, _ in set(halves) - set(differing)))
                    )
        return keys

    def close_pairs(self, start: int, xors: np.ndarray) -> np.ndarray:
        """Return the indices of the XOR values within both the chain's thresholds and ``max_distance``."""
        indices, prefix_mask = np.arange(len(xors)), 0
        for bits, threshold in self.chain(start):
            prefix_mask |= _bitmask(bits)
            indices = indices[
                np.bitwise_count(xors[indices] & np.uint64(prefix_mask)) <= threshold
            ]
        return indices[np.bitwise_count(xors[indices]) <= self.max_distance]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, crowded_from: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return ``(src, dst)`` edges that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The connected components are the same as for the graph of all pairs within ``max_distance``. Each task emits
    only a spanning forest of the pairs it finds, so dense clusters produce few edges. Buckets with roughly
    ``crowded_from`` or more fingerprints are split, which affects performance but not the components.
    """
    ring = Ring(max_distance)
    keys = [
        F.expr(
            f"struct({start}Y AS start, xxhash64({key_index}, fingerprint & {_to_signed_int64(mask)}L) AS bucket)"
        )
        for key_index, (start, mask) in enumerate(ring.keys)
    ]
    entries = fingerprints.select("fingerprint", F.inline(F.array(*keys)))
    balanced_entries = union_by_name(
        _split_hot_buckets(entries, max_distance, crowded_from)
    )
    # Most buckets hold a single entry, so map-side aggregation would not reduce the shuffle.
    grouped = balanced_entries.repartition("bucket").groupBy("bucket", "start")
    buckets = grouped.agg(F.collect_list("fingerprint").alias("members"))

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = [np.empty((2, 0), np.int64)]
        num_pending = 0
        for batch in batches:
            for pairs in _find_close_pairs(ring, batch):
                edges.append(pairs)
                num_pending += pairs.shape[1]
                if num_pending > _MAX_PENDING_EDGES:
                    edges = [_spanning_forest(np.hstack(edges))]
                    num_pending = 0
        yield pa.record_batch(list(_spanning_forest(np.hstack(edges))), ["src", "dst"])

    return buckets.filter("size(members) > 1").mapInArrow(
        find_partition_edges, "src bigint, dst bigint"
    )


def _split_hot_buckets(
    entries: DataFrame, max_distance: int, crowded_from: int
) -> Iterator[DataFrame]:
    """Split hot buckets until none remain, detecting them from a deterministic sample of the fingerprints."""
    sample_modulus = max(1, crowded_from // _HOT_BUCKET_SAMPLE_SIZE)
    while True:
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = (
            entries.filter(F.pmod(F.xxhash64("fingerprint"), sample_modulus) == 0)
            .groupBy("bucket")
            .agg(F.count("*").alias("sampled"), varying_bits.alias("varying"))
        )
        should_split = (F.col("sampled") * sample_modulus >= crowded_from) & (
            F.bit_count("varying") > max_distance
        )
        hot_buckets = materialize(
            bucket_stats.filter(should_split).select(
                "bucket", _split_varying_bits(max_distance + 1).alias("parts")
            )
        )
        if hot_buckets.isEmpty():
            yield entries
            return
        joined = lookup_join(
            entries, hot_buckets, "bucket", "left", spread_by="fingerprint"
        )
        yield joined.filter(F.isnull("parts")).drop("parts")
        sub_bucket = F.xxhash64(
            "bucket", "part", F.col("fingerprint").bitwiseAND(F.col("part"))
        )
        exploded = joined.withColumn("part", F.explode("parts"))
        entries = materialize(
            exploded.select("fingerprint", "start", sub_bucket.alias("bucket"))
        )


def _split_varying_bits(num_masks: int) -> Column:
    """Distribute the set bits of ``varying`` round-robin across ``num_masks`` masks.

    A pair that differs in fewer than ``num_masks`` bits matches on at least one mask.
    """

    def build_masks(bits: Column) -> Column:
        bit_groups = [
            F.filter(bits, lambda _, i: i % num_masks == mask_index)
            for mask_index in range(num_masks)
        ]
        return F.array(
            *[
                F.aggregate(
                    group, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
                )
                for group in bit_groups
            ]
        )

    bit_values = F.expr("transform(sequence(0, 63), n -> varying & shiftleft(1L, n))")
    return evaluate_once(F.array_remove(bit_values, 0), build_masks)


def _find_close_pairs(ring: Ring, buckets: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the close pairs within each bucket by comparing members at offsets 1, 2, and so on."""
    starts = buckets["start"].to_numpy()
    for start in np.unique(starts).tolist():
        members = buckets["members"].filter(starts == start)
        values = members.flatten().to_numpy()
        sizes = members.value_lengths().to_numpy()
        bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
        indices = np.arange(len(values))
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            matches = indices[
                ring.close_pairs(
                    start, (values[indices] ^ values[indices + offset]).view(np.uint64)
                )
            ]
            yield np.stack([values[matches], values[matches + offset]])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from the smallest vertex of each connected component to each of its other vertices."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = vertices[root] != vertices
    return np.stack([vertices[root][is_non_root], vertices[is_non_root]])


def _bitmask(bits: range) -> int:
    return sum(1 << bit for bit in bits)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
