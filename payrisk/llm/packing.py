"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Let N(g) be the number of open sequences with g free token slots. Each piece is placed to minimize the sum of all
N(g)^2 (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). This keeps many gap sizes
available, so most later pieces fill one exactly. The algorithm is sequential, so pieces are hash-partitioned into
shards of bounded size. Each shard is a representative sample of the lengths and is packed independently.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.llm.batches import map_text_batches
from payrisk.llm.bpe import BytePairCodec
from payrisk.llm.ragged import (
    from_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from payrisk.sources.scratch import materialize

CAPACITY = 2048
PIECES_PER_SHARD = 16_384

_ID_BYTES = 4
_INFEASIBLE_COST = 2**30


def tokenize_into_pieces(
    docs: DataFrame, codec: BytePairCodec, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces only if it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit). Null or
    empty text yields one piece containing only the EOS token. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = codec.encode_batch(texts)
        ends = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), ends[1:], eos_id)
        offsets = ends + np.arange(len(ends))
        piece_counts = -(-np.diff(offsets) // capacity)
        boundaries = np.append(
            np.repeat(offsets[:-1], piece_counts)
            + concat_ranges(0, piece_counts) * capacity,
            len(ids),
        )
        return to_list_array(
            from_flat_bytes(ids.astype("<u4"), boundaries * _ID_BYTES, pa.binary()),
            lengths_to_offsets(piece_counts),
        )

    pieces = docs.select(
        "doc_id",
        F.posexplode_outer(
            map_text_batches(tokenize_batch, "text", "array<binary>")
        ).alias("piece", "ids"),
    )
    start = F.col("piece").cast("bigint") * capacity
    length = (F.octet_length("ids") / _ID_BYTES).cast("bigint")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Lengths must be between 1 and ``capacity``. Pieces are placed longest first, then by id and piece, and cost ties
    go to the tightest fit, so the result does not depend on input order. Existing ``sequence_id`` and ``offset``
    columns are overwritten. All others are passed through, and empty input returns no rows.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(1, math.ceil(materialized.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = pack_by_sum_of_squares(
            shard["length"].to_pylist(), capacity
        )
        packed = shard.drop_columns("sequence_id").append_column(
            "sequence_id", [(key[0].as_py() << 32) + sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    sharded = materialized.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), num_shards)
    )
    schema = (
        StructType(list(materialized.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded.groupBy("sequence_id").applyInArrow(pack_shard, schema)


def build_packing_plan(
    docs: DataFrame, codec: BytePairCodec, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize and pack the documents, replacing the token ids with ``ids_crc32`` to avoid shuffling them."""
    pieces = tokenize_into_pieces(docs, codec, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids`` as bytes, and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    piece_cols = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), *piece_cols)
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths in order and return their sequence ids and offsets. Open a sequence only if none has room."""
    # Change in the sum of squares from adding or removing a sequence with each gap size. Full sequences are excluded.
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, _INFEASIBLE_COST, np.int32)
    add_cost[0], remove_cost[capacity] = 0, _INFEASIBLE_COST // 2
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    placements, num_sequences = [], 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of length {length} cannot be placed in sequences of {capacity}"
            )
        gap = length + int(
            (remove_cost[length:] + add_cost[: capacity - length + 1]).argmin()
        )
        sequence_id = sequences_by_gap[gap].pop() if gap < capacity else num_sequences
        num_sequences += gap == capacity
        sequences_by_gap[gap - length].append(sequence_id)
        for gap_size in {gap, gap - length} - {0, capacity}:
            count = len(sequences_by_gap[gap_size])
            add_cost[gap_size], remove_cost[gap_size] = 2 * count + 1, (
                1 - 2 * count if count else _INFEASIBLE_COST
            )
        placements.append((sequence_id, capacity - gap))
    sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return sequence_ids, offsets
