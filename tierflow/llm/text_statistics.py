"""Language-agnostic, comparably scaled statistics for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from tierflow.llm.batches import (
    find_words,
    to_flat_bytes,
    hash_words,
    lower_ascii,
    mix64,
    text_slices,
)

_PROSE_PUNCTUATION = b".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "prose_marks": _PROSE_PUNCTUATION,
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, _PROSE_PUNCTUATION + b"!?"),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MASK = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ]
)
_WORD_RATIO_NAMES = (
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
)

STATISTIC_NAMES = ("size", "byte_entropy", *_BYTE_CLASSES, *_WORD_RATIO_NAMES)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of statistics per full text, in ``STATISTIC_NAMES`` order.

    An empty text produces all zeros. Sizes are log-scaled, and ratios are square-root-scaled so
    that rare classes still contribute.
    """
    return np.concatenate(
        [
            _compute_slice_statistics(texts[text_slice])
            for text_slice in text_slices(texts)
        ]
    )


def _compute_slice_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = to_flat_bytes(texts)
    sizes = np.diff(offsets)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_freqs = byte_counts / np.maximum(sizes, 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.where(byte_counts, byte_freqs, 1))).sum(axis=1)
    words = find_words(data, offsets)
    word_hashes = np.split(hash_words(lower_ascii(data), words), words.bounds[1:-1])
    word_lengths = np.split(words.lengths, words.bounds[1:-1])
    return np.column_stack(
        [
            np.log1p(sizes) / 20,
            entropy / 8,
            np.sqrt(byte_counts @ _BYTE_CLASS_MASK / np.maximum(sizes, 1)[:, None]),
            np.sqrt(list(map(_compute_word_ratios, word_hashes, word_lengths))),
        ]
    )


def _compute_word_ratios(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    word_counts = np.unique_counts(words).counts
    trigrams = np.sort(mix64(words[:-2]) + words[1:-1] * 3 + words[2:])
    counts = [
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 16),
        word_counts.max(initial=1) - 1,
        np.count_nonzero(words[1:] == words[:-1]),
        len(words) - len(word_counts),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    ]
    return np.array(counts) / max(len(words), 1)
