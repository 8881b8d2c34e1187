"""Tests that sequence packing preserves all tokens in order and picks minimum-cost splits."""

import zlib
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelsift.llm.packing import (
    find_optimal_splits,
    pack_documents,
    build_padded_sequences,
)
from reelsift.llm.queries import packed_pieces
from reelsift.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_prose
from tests.support.tables import read_rows


def assert_complete_and_ordered(pieces, ids_by_doc, window):
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in sequence])
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= window
    positions = [(p.doc_id, p.start + n) for p in pieces for n in range(p.length)]
    assert positions == [
        (doc_id, n)
        for doc_id, ids in sorted(ids_by_doc.items())
        for n in range(len(ids))
    ]
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        expected = np.array(
            ids[piece.start : piece.start + piece.length], "<u4"
        ).tobytes()
        checksum = (
            piece.ids_crc32 if "ids_crc32" in piece else zlib.crc32(piece.token_bytes)
        )
        assert (checksum, piece.doc_tokens) == (zlib.crc32(expected), len(ids))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(steps):
    positions = list(accumulate(step for step, _ in steps))
    penalties = [penalty for _, penalty in steps]

    def total_cost(splits):
        if max(np.diff(splits)) > 8:
            return np.inf
        return sum(
            8 - (end - start) + penalties[positions.index(end)]
            for start, end in pairwise(splits)
        )

    candidates = (
        subset for n in range(len(steps)) for subset in combinations(positions[:-1], n)
    )
    min_cost = min(total_cost([0, *subset, positions[-1]]) for subset in candidates)
    assert total_cost(find_optimal_splits(positions, penalties, 8)) == min_cost


def test_packs_densely_and_splits_at_sentence_boundaries(
    spark, small_dir, library_ids, vocabulary
):
    docs = read_rows(small_dir, "documents").to_pylist()
    ids_by_doc = {doc["doc_id"]: [*library_ids(doc["text"]), 1] for doc in docs}
    pieces = packed_pieces(spark, small_dir).collect()
    assert_complete_and_ordered(pieces, ids_by_doc, 2048)
    assert sum(map(len, ids_by_doc.values())) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    tokens_before_splits = [
        vocabulary.tokens[ids_by_doc[p.doc_id][p.start - 1]] for p in pieces if p.start
    ]
    assert (
        np.mean([token.endswith((b".", b"!", b"\n")) for token in tokens_before_splits])
        > 0.9
    )


def test_shards_are_independent_of_input_partitioning(
    spark, vocabulary, library_ids, many_slices
):
    texts = {
        doc_id * 10**15: random_prose(doc_id, doc_id % 9) for doc_id in range(-60, 60)
    }
    texts[1] = "no_stop " * 500
    docs_df = make_documents_df(spark, texts.items())
    coalesced, repartitioned = (
        sorted(
            pack_documents(df, vocabulary, 7, window=24, shard_bytes=3_000).collect()
        )
        for df in (docs_df.coalesce(1), docs_df.repartition(5))
    )
    assert (
        coalesced == repartitioned
        and len({piece.sequence_id >> 32 for piece in coalesced}) > 8
    )
    assert_complete_and_ordered(
        coalesced,
        {doc_id: [*library_ids(text), 7] for doc_id, text in texts.items()},
        24,
    )


@pytest.mark.parametrize(("n_tokens", "n_padding"), [(3, 5), (4, 0), (8, 0)])
def test_pads_sequences_unless_length_is_power_of_two(spark, n_tokens, n_padding):
    rows = [(0, offset, 1, offset.to_bytes(4, "little")) for offset in range(n_tokens)][
        ::-1
    ]
    schema = "sequence_id bigint, offset bigint, length bigint, token_bytes binary"
    (sequence,) = build_padded_sequences(
        create_local_df(spark, rows, schema), 999, window=8
    ).collect()
    ids = np.frombuffer(sequence.token_bytes, "<u4").tolist()
    assert ids == [*range(n_tokens), *[999] * n_padding]


def test_handles_edge_cases(odd_docs, no_docs, vocabulary, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 1] for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert_complete_and_ordered(
        pack_documents(odd_docs, vocabulary, 1).collect(), ids_by_doc, 2048
    )
    assert pack_documents(no_docs, vocabulary, 1).collect() == []
