"""Vectorised helpers for processing batches of text within a task.

Variable-length sequences (segments) are stored as a flat ``values`` array plus ``offsets``:
segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A task's working memory is a small multiple of this size, or of its longest text if larger.
SLICE_BYTES = 2 << 20

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class WordSpans(NamedTuple):
    """Byte positions and lengths of words, with ``bounds`` holding each text's word offsets."""

    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def release_memory() -> None:
    """Return memory freed by Arrow, NumPy and other libraries to the operating system.

    Allocators retain it otherwise, so a reused Python worker would stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering about ``SLICE_BYTES`` of text each, then release unused memory.

    Individual texts are never split.
    """
    _, offsets = to_flat_bytes(texts)
    slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // SLICE_BYTES)).tolist()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    release_memory()


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A to Z in UTF-8 bytes, leaving all other bytes unchanged."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the word spans of each text, splitting on ASCII whitespace."""
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(starts, ends - starts, np.searchsorted(starts, offsets))


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunk_offsets = lengths_to_offsets((words.lengths + 7) // 8)
    word_ids = segment_ids(chunk_offsets)
    byte_positions = segment_positions(chunk_offsets) * 8
    remaining_bytes = (words.lengths[word_ids] - byte_positions).view(np.uint64)
    chunks = (
        uint64_windows[words.starts[word_ids] + byte_positions]
        << (8 - np.minimum(remaining_bytes, 8)) * 8
    )
    return segment_sums(
        mix64(mix64(chunks) + remaining_bytes * GOLDEN_RATIO_64), chunk_offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
