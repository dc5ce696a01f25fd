"""Cache per-word scores so that common words are not rescored in every batch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tierflow.llm.batches import WordSpans, to_flat_bytes, hash_words

# Maps each word to a row of float32 scores that depends only on that word.
WordScorer = Callable[[pa.Array], np.ndarray]


class WordCache:
    """A :data:`WordScorer` wrapper that caches ``width`` scores per word within ``size_bytes``.

    The cache is direct-mapped: a 63-bit hash identifies each word and selects its slot, evicting
    any previous entry. The table has a fixed size and adapts as the vocabulary changes.
    """

    def __init__(self, score: WordScorer, width: int, size_bytes: int = 32 << 20):
        entry_dtype = np.dtype([("hash", np.uint64), ("scores", np.float32, (width,))])
        self._table = np.zeros(max(size_bytes // entry_dtype.itemsize, 1), entry_dtype)
        self._score = score

    def __call__(self, words: pa.Array) -> np.ndarray:
        data, offsets = to_flat_bytes(words)
        # The lowest bit distinguishes occupied slots from empty ones.
        hashes = (
            hash_words(data, WordSpans(offsets[:-1], np.diff(offsets), offsets)) | 1
        )
        slots = ((hashes >> 1) % len(self._table)).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            entries["hash"][misses] = hashes[misses]
            entries["scores"][misses] = self._score(words.take(misses))
            self._table.put(slots[misses], entries.take(misses))
        return entries["scores"]
