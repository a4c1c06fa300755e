"""Tests that packed sequences contain every token exactly once, with little padding and balanced attention cost."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hailstone.llm import jobs
from hailstone.llm.packing import (
    AttentionCost,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_table_rows,
    with_clashing_columns,
)

QUADRATIC_COST = AttentionCost(linear=0, quadratic=1)


def get_sequence_sizes(pieces: list[tuple[int, int, int]]) -> list[int]:
    """Return each sequence's size, asserting that its (sequence, offset, length) pieces are contiguous."""
    sizes = Counter()
    for sequence, offset, length in sorted(pieces):
        assert offset == sizes[sequence] and length > 0
        sizes[sequence] += length
    return list(sizes.values())


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # Given [7] and [4, 4], the longer sequence has the lower cost, so it receives the 2 and becomes full.
    pieces = list(assign_pieces(np.array([4, 7, 2, 4, 1]), 10, QUADRATIC_COST))
    assert pieces == [
        (1, 0, 7, 0, 0),
        (0, 0, 4, 1, 0),
        (3, 0, 4, 1, 4),
        (2, 0, 2, 1, 8),
        (4, 0, 1, 0, 7),
    ]


def test_splits_document_only_when_it_fits_no_sequence():
    pieces = list(assign_pieces(np.array([17, 6, 6]), 10, QUADRATIC_COST))
    assert pieces == [
        (0, 0, 10, 2, 0),
        (0, 10, 7, 0, 0),
        (1, 0, 6, 1, 0),
        (2, 0, 4, 1, 6),
        (2, 4, 2, 0, 7),
    ]


def test_costs_vary_less_than_with_naive_concatenation():
    lengths = np.random.default_rng(0).lognormal(5, 0.8, 5000).astype(int).clip(1, 2047)
    _, _, length, sequence, offset = np.array(
        list(assign_pieces(lengths, 2048, QUADRATIC_COST))
    ).T
    assert len(get_sequence_sizes(list(zip(sequence, offset, length)))) == -(
        -lengths.sum() // 2048
    )
    boundaries = np.union1d(lengths.cumsum(), np.arange(0, lengths.sum(), 2048))
    baseline_costs = np.bincount(boundaries[:-1] // 2048, np.diff(boundaries) ** 2)
    # Compare interquartile ranges, since a long document makes its sequence expensive under any packing.
    iqrs = [
        np.ptp(np.percentile(costs, [25, 75]))
        for costs in (np.bincount(sequence, length**2), baseline_costs)
    ]
    assert iqrs[0] < iqrs[1] / 3


def test_packs_edge_case_rows_losslessly_regardless_of_partitioning(spark, vocabulary):
    texts = {None: "no id", **dict(enumerate(EDGE_CASE_TEXTS))}
    docs_df = with_clashing_columns(create_documents_df(spark, texts.items()))
    pieces_df = pack_documents(docs_df, vocabulary, capacity=64, pool_bytes=100_000)
    pieces = rows(pieces_df)
    assert pieces == rows(
        pack_documents(
            docs_df.repartition(3), vocabulary, capacity=64, pool_bytes=100_000
        )
    )

    tokens_by_doc = defaultdict(list)
    pieces_by_sequence = defaultdict(dict)
    for doc_id, start, _, _, sequence_id, offset, _, ids in pieces:
        assert start == len(tokens_by_doc[doc_id])
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        pieces_by_sequence[sequence_id][offset] = bytes(ids)
    assert tokens_by_doc == dict(
        zip(texts, brute_force.encode_texts(vocabulary, list(texts.values())))
    )
    assert dict(rows(assemble_sequences(pieces_df, 64), "sequence_id", "ids")) == {
        sequence_id: b"".join(ids for _, ids in sorted(ids_by_offset.items())).ljust(
            4 * 64, b"\0"
        )
        for sequence_id, ids_by_offset in pieces_by_sequence.items()
    }


def test_distributes_heavily_duplicated_row_across_pools(spark, vocabulary):
    docs_df = create_documents_df(
        spark, [(1, generate_random_text(1, 10))] * 2000
    ).repartition(20)
    pieces = rows(
        pack_documents(docs_df, vocabulary, pool_bytes=40_000),
        "sequence_id",
        "length",
        "doc_tokens",
    )
    assert sum(length for _, length, _ in pieces) == 2000 * pieces[0][2]
    assert (
        max(Counter(sequence_id >> 32 for sequence_id, _, _ in pieces).values()) < 500
    )


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(create_documents_df(spark, []), vocabulary, capacity=0)


def test_job_packs_all_tokens_into_fewest_sequences(spark, small, vocabulary):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small)}
    tokens_by_doc = dict(
        zip(texts, brute_force.encode_texts(vocabulary, list(texts.values())))
    )
    pieces = jobs.pack_corpus(spark, small).collect()
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
    sizes = get_sequence_sizes(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert max(sizes) == 2048 and 2048 * (len(sizes) - 1) < sum(sizes) == sum(
        map(len, tokens_by_doc.values())
    )
