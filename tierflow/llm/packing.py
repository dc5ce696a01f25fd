"""Pack documents into training sequences of several context sizes.

Based on hierarchical balance packing (Yao et al., 2025). Each task tokenizes and packs its own
documents in bounded pools, so neither texts nor token ids are shuffled. Only a small record per
sequence is sorted globally, to build training steps that are load-balanced across devices.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    release_memory,
    split_batches,
    segment_sums,
)
from tierflow.llm.frames import select_id_and_text, with_index_per_key, cache_per_worker
from tierflow.llm.tokenizing import Encoder, JsonTokenizer, append_end_id
from tierflow.storage.scratch import materialise

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCES_SCHEMA = (
    "tier long, n_tokens long, attention_cost long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_POOL_DOCUMENTS = 50_000
_TOKENS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackingResult:
    """Materialised ``sequences`` with ``sequence_id``, ``tier``, ``n_tokens`` and ``pieces``.

    ``ids`` holds the token ids as little-endian uint32, without padding. ``attention_cost`` is the
    sum of the squared piece lengths. Sequence ids are unique, but not consecutive.
    """

    sequences: DataFrame
    tiers: tuple[int, ...]

    def pieces(self) -> DataFrame:
        """Return one row per piece, with its token ``ids`` and its ``offset`` in the sequence.

        A piece covers ``length`` tokens from ``start``, in a document of ``doc_tokens`` tokens.
        """
        pieces = self.sequences.selectExpr(
            "inline(pieces)", "sequence_id", "tier", "ids"
        )
        token_slice_sql = "substring(ids, int(4 * offset + 1), int(4 * length)) AS ids"
        return pieces.selectExpr(*_PIECE_FIELDS, "sequence_id", "tier", token_slice_sql)

    def schedule(self, num_devices: int = 8, windows_per_device: int = 2) -> DataFrame:
        """Assign each ``sequence_id`` a training ``step`` within its tier and a ``device``.

        Each step gives a device the token budget of ``windows_per_device`` of the longest windows,
        all from one tier. Sequences with similar attention cost share a step and are assigned to
        devices in snake order. Only the last step of a tier can be incomplete.
        """
        costs = self.sequences.selectExpr(
            "sequence_id", "tier", "-attention_cost AS lightness"
        )
        ranked = with_index_per_key(
            costs, ["tier"], ["lightness", "sequence_id"], "place"
        )
        step_size_sql = (
            f"{num_devices} * ({windows_per_device * self.tiers[-1]} div tier)"
        )
        cycle_pos_sql = f"place % {2 * num_devices}"
        return ranked.selectExpr(
            "sequence_id",
            f"place div ({step_size_sql}) AS step",
            f"int(least({cycle_pos_sql}, {2 * num_devices - 1} - {cycle_pos_sql})) AS device",
        )


def pack(
    documents: DataFrame,
    tokenizer: JsonTokenizer,
    end_id: int,
    tiers: Sequence[int] = (256, 512, 1024),
    pool_tokens: int = 4_000_000,
) -> PackingResult:
    """Tokenize each full text, append ``end_id``, and pack every token into exactly one sequence.

    Every sequence fills its tier exactly, except the last in each pool of about ``pool_tokens``.
    Each row is treated as a document, including duplicates and rows with a null id. Null and empty
    texts produce only the end id. Length ties are broken by input order, other columns are ignored,
    and empty input produces empty output.
    """
    tiers = tuple(sorted(set(tiers)))
    if not tiers or tiers[0] < 1:
        raise ValueError("tiers must be one or more positive context sizes")
    encoder = cache_per_worker(documents.sparkSession, tokenizer.encoder)
    pack_fn = partial(_pack_partition, encoder, end_id, tiers, pool_tokens)
    sequences = select_id_and_text(documents).mapInArrow(pack_fn, _SEQUENCES_SCHEMA)
    sequences_with_id = sequences.selectExpr(
        "monotonically_increasing_id() AS sequence_id", "*"
    )
    return PackingResult(materialise(sequences_with_id), tiers)


def plan_windows(
    doc_lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield the tier and pieces of each window, given document lengths and ascending tiers.

    A document first fills as many of the longest windows as it can, and its remainder goes to the
    shortest tier that fits it. Tiers are packed longest first. Free space is filled with the
    longest piece that fits, from this tier or a shorter one; a piece is split only if none fits.
    """
    max_tier, pending = tiers[-1], []
    for doc_idx, length in enumerate(doc_lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            yield max_tier, [Piece(max_tier, doc_idx, start)]
        if remainder:
            pending.append(Piece(remainder, doc_idx, length - remainder))
    pending.sort()
    while pending:
        tier = free_space = tiers[bisect_left(tiers, pending[-1].length)]
        window = []
        while free_space and pending:
            num_fitting = bisect_right(pending, free_space, key=attrgetter("length"))
            length, doc_idx, start = pending.pop(max(num_fitting - 1, 0))
            if length > free_space:
                insort(pending, Piece(length - free_space, doc_idx, start + free_space))
            window.append(Piece(min(length, free_space), doc_idx, start))
            free_space -= window[-1].length
        yield tier, window


def _pack_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    tiers: Sequence[int],
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = encoder()
    doc_ids, pool, num_tokens = [], [], 0
    for batch in split_batches(batches):
        token_ids, offsets = append_end_id(*encode(batch["text"]), end_id)
        doc_ids += batch["doc_id"].to_pylist()
        pool += np.split(token_ids, offsets[1:-1])
        num_tokens += len(token_ids)
        if num_tokens >= pool_tokens or len(pool) >= _POOL_DOCUMENTS:
            yield from _pack_pool(doc_ids, pool, tiers)
            doc_ids, pool, num_tokens = [], [], 0
    yield from _pack_pool(doc_ids, pool, tiers)
    pool.clear()
    release_memory()


def _pack_pool(
    doc_ids: list[int | None], pool: list[np.ndarray], tiers: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield a pool's sequences in small batches to avoid holding a full copy of its token ids."""
    doc_id_array = pa.array(doc_ids, pa.int64())
    doc_lengths = np.array(list(map(len, pool)))
    plan = plan_windows(doc_lengths.tolist(), tiers)
    while batch_plan := list(islice(plan, max(_TOKENS_PER_BATCH // tiers[-1], 1))):
        yield _build_sequence_batch(batch_plan, doc_id_array, doc_lengths, pool)


def _build_sequence_batch(
    batch_plan: list[tuple[int, list[Piece]]],
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    pool: list[np.ndarray],
) -> pa.RecordBatch:
    window_tiers, windows = zip(*batch_plan)
    pieces = [piece for window in windows for piece in window]
    token_ids = np.concatenate(
        [pool[doc_idx][start : start + length] for length, doc_idx, start in pieces]
    )
    lengths, doc_indices, starts = np.array(pieces).T
    piece_offsets = lengths_to_offsets(list(map(len, windows)))
    token_offsets = lengths_to_offsets(lengths)
    window_offsets = token_offsets[piece_offsets]
    fields = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        token_offsets[:-1] - window_offsets[segment_ids(piece_offsets)],
    ]
    return pa.record_batch(
        {
            "tier": list(window_tiers),
            "n_tokens": np.diff(window_offsets),
            "attention_cost": segment_sums(lengths**2, piece_offsets),
            "ids": to_binary_array(token_ids, window_offsets),
            "pieces": to_list_array(
                pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_offsets
            ),
        }
    )
