"""Hashed word features: character n-grams, affixes, the whole word and lexicon membership."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierflow.llm.batches import (
    lengths_to_offsets,
    to_flat_bytes,
    mix64,
    segment_ids,
    segment_positions,
    segment_sums,
)

NUM_FEATURES = 1 << 18

# Lengths in characters, including the boundary marker at either end of a word.
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 5


class NormalisedWords(NamedTuple):
    """Words as lowercase letter code points, with a 0 boundary marker before and after each word."""

    codes: np.ndarray
    bounds: np.ndarray

    def have_letters(self) -> np.ndarray:
        return np.diff(self.bounds) > 2

    def hashes(self) -> np.ndarray:
        positions = segment_positions(self.bounds).view(np.uint64)
        return segment_sums(mix64(self.codes + (positions << 21)), self.bounds)


def normalise_words(words: pa.Array) -> NormalisedWords:
    """Lowercase words and strip non-letters, so case, digits and punctuation are ignored."""
    lowercased = pc.utf8_lower(words)
    characters = np.frombuffer(
        to_flat_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"), "<U1"
    )
    is_letter = np.strings.isalpha(characters)
    offsets = lengths_to_offsets(is_letter)[
        lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
    ]
    codes = np.zeros(offsets[-1] + 2 * len(words), np.uint64)
    codes[np.arange(offsets[-1]) + 2 * segment_ids(offsets) + 1] = characters[
        is_letter
    ].view("<u4")
    return NormalisedWords(codes, offsets + 2 * np.arange(len(offsets)))


def extract_features(
    words: NormalisedWords, lexicons: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature indices below ``NUM_FEATURES``, and each word's offsets.

    Each lexicon is an array of word hashes. A single feature encodes which lexicons contain a word.
    """
    positions = segment_positions(words.bounds)
    remaining_chars = (
        np.repeat(np.diff(words.bounds), np.diff(words.bounds)) - positions
    )
    features = np.zeros((len(words.codes), _LONGEST_AFFIX + 2), np.int32)
    feature_mask = np.zeros(features.shape, bool)

    ngram_hashes = np.ones(len(words.codes), np.uint64)
    for length in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = mix64(ngram_hashes + np.roll(words.codes, 1 - length))
        features[:, length - 1] = ngram_hashes & NUM_FEATURES - 1
        is_ngram_or_affix = length <= _LONGEST_NGRAM or (positions == 0) | (
            remaining_chars == length
        )
        feature_mask[:, length - 1] = (remaining_chars >= length) & is_ngram_or_affix

    word_hashes = words.hashes()
    membership_hashes = np.ones(len(word_hashes), np.uint64)
    for lexicon in lexicons:
        membership_hashes = mix64(
            membership_hashes << 1 | np.isin(word_hashes, lexicon)
        )
    features[words.bounds[:-1], -2:] = (
        np.column_stack([word_hashes, membership_hashes]) & NUM_FEATURES - 1
    )
    feature_mask[words.bounds[:-1], -2:] = True
    return (
        features[feature_mask],
        lengths_to_offsets(feature_mask.sum(axis=1))[words.bounds],
    )
