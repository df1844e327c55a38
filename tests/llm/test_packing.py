import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from payrisk.llm import packing
from payrisk.llm.bpe import BytePairCodec
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tests.llm.test_bpe import WITH_WORD_ENDS, get_vocabulary_path
from tests.support import assert_same_rows, index_by_key, collect_records


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec()


def check_sequence_lengths(placements: list[dict], capacity: int) -> Counter:
    """Assert that each sequence fits ``capacity`` without gaps or overlaps, and return the sequence lengths."""
    sequence_lengths = Counter()
    for row in sorted(placements, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= capacity - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    random, gaps = Random(0), []
    lengths = [random.randint(1, 20) for _ in range(400)]
    for length, sequence_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(lengths, 20)
    ):

        def compute_cost(candidate: int) -> tuple[int, int]:
            gap_counts = Counter(
                gap - length * (n == candidate) for n, gap in enumerate(gaps)
            )
            return (
                sum(count**2 for gap, count in gap_counts.items() if gap),
                gaps[candidate],
            )

        if candidates := [n for n, gap in enumerate(gaps) if gap >= length]:
            assert sequence_id in candidates and compute_cost(sequence_id) == min(
                map(compute_cost, candidates)
            )
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_plan_covers_all_tokens_of_edge_case_rows(spark, codec):
    rows = [*make_edge_case_documents(), (10, "a " * 2047), (11, "a " * 2048)]
    expected = []
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WITH_WORD_ENDS))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    plan = collect_records(
        packing.build_packing_plan(create_documents_df(spark, rows), codec)
    )
    assert Counter(tuple(row.values())[:5] for row in plan) == Counter(expected)
    assert check_sequence_lengths(plan, 2048).total() == sum(
        piece[3] for piece in expected
    )


def test_sharded_packing_is_near_optimal_and_independent_of_input_order(spark):
    pieces_df = spark.range(12_000).selectExpr(
        "id doc_id", "0 piece", "1 + pmod(hash(id), 900) length", "7 offset"
    )
    placements = collect_records(packing.pack_pieces(pieces_df, shard_pieces=3_000))
    sequence_lengths = check_sequence_lengths(placements, 2048)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sequence_lengths.total() / 2048)
    assert_same_rows(
        packing.pack_pieces(pieces_df.repartition(5), shard_pieces=3_000), placements
    )


def test_assembles_sequences_from_pieces(spark, codec):
    placements_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            create_documents_df(spark, make_edge_case_documents(100)), codec, 64
        ),
        64,
    )
    sequences = index_by_key(
        packing.assemble_sequences(placements_df), "sequence_id", "ids"
    )
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in collect_records(placements_df)
    )


def test_empty_input(spark, codec):
    assert packing.build_packing_plan(create_documents_df(spark, []), codec).isEmpty()


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="cannot be placed"):
        packing.pack_by_sum_of_squares([9], 8)
