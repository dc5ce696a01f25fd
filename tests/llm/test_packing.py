from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, stored_rows
from tierflow.llm import queries
from tierflow.llm.packing import Piece, _pack_partition, pack, plan_windows


@given(st.lists(st.integers(1, 100)))
def test_every_token_is_packed_once_and_only_last_window_is_underfilled(lengths):
    windows = list(plan_windows(lengths, (8, 16, 32)))
    packed = [
        (piece.document, piece.start + offset)
        for _, window in windows
        for piece in window
        for offset in range(piece.length)
    ]
    assert sorted(packed) == [
        (doc, offset) for doc, n in enumerate(lengths) for offset in range(n)
    ]
    free_slots = [
        tier - sum(piece.length for piece in window) for tier, window in windows
    ]
    assert not any(free_slots[:-1]) and min(free_slots, default=0) >= 0


def test_long_windows_fill_from_shorter_tiers_and_remaining_pieces_keep_their_tier():
    assert list(plan_windows([26, 6, 14, 2, 5, 3], (8, 16, 32))) == [
        (32, [Piece(26, 0, 0), Piece(6, 1, 0)]),
        (16, [Piece(14, 2, 0), Piece(2, 3, 0)]),
        (8, [Piece(5, 4, 0), Piece(3, 5, 0)]),
    ]


def test_edge_case_documents_are_packed_without_token_loss(
    spark, tokenizer, library_ids
):
    pieces = (
        pack(documents(spark, EDGE_CASE_DOCUMENTS), tokenizer, 0, pool_tokens=10)
        .pieces()
        .collect()
    )
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [
        (doc_id, [*library_ids(text), 0]) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert packed == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    packing = pack(documents(spark, []), tokenizer, 0)
    assert packing.pieces().isEmpty() and packing.schedule().isEmpty()


def test_query_fills_sequences_and_balances_steps(spark, recording, library_ids):
    texts = stored_rows(recording, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, recording).collect()

    doc_lengths = Counter()
    sequence_lengths = Counter()
    step_costs = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.tier]
        sequence_lengths[piece.sequence_id, piece.tier] += piece.length
        step_costs[piece.tier, piece.step][piece.device] += piece.length**2

    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert {tier for _, tier in sequence_lengths} == {256, 512, 1024}
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1
    idle_cost = sum(
        max(costs.values()) * len(costs) - costs.total()
        for costs in step_costs.values()
    )
    assert idle_cost < 0.02 * sum(costs.total() for costs in step_costs.values())


def test_pack_partition_yields_small_batches_then_releases_memory(
    tokenizer, monkeypatch
):
    events = []
    monkeypatch.setattr(
        "tierflow.llm.packing.release_memory", lambda: events.append("released")
    )
    input_batch = pa.record_batch(
        {"doc_id": range(1_000), "text": [" a" * 999] * 1_000}
    )
    for batch in _pack_partition(
        tokenizer.encoder, 0, (512, 1024), 4_000_000, iter([input_batch])
    ):
        events.append(sum(batch["n_tokens"].to_pylist()))
    *token_counts, last_event = events
    assert sum(token_counts) == 1_000_000 and max(token_counts) < 300_000
    assert last_event == "released"
