"""Encode texts as token ids, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tierflow.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_flat_bytes,
    lower_ascii,
    release_memory,
)

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in UTF-8, so it can delimit pre-tokens within a single BPE model call.
SEPARATOR = b"\xff"

# Maps texts to a flat uint32 array of token ids and the offsets of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_BATCH = 8192
_PRE_TOKENS_PER_CALL = 24

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Byte-level vocabularies map these non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the token ids of every text, including empty texts."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PreTokenEncoder:
    """An :data:`Encoder` that applies a byte-level ``merge`` to each regex match separately.

    Encoded words are kept in a size-limited cache. With the GPT-2 pattern, texts are first split
    into words only at pattern boundaries, so the ids match those from encoding the full text.
    """

    def __init__(self, pattern: str, merge: Callable[[list[bytes]], list[list[int]]]):
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._by_word = pattern == GPT2_PATTERN
        self._merge = merge
        [[self._separator_id]] = merge([SEPARATOR])
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_flat_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids, word_offsets = to_flat_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        # Each call copies the cache into a larger buffer, and the old one is too small to reuse.
        release_memory()
        return (
            packed_ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. The large cache is probed against this small set."""
        match_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null()] = pc.indices_nonzero(
            match_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = [
            self._encode(
                new_words.slice(start, _WORDS_PER_BATCH).to_numpy(zero_copy_only=False)
            )
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._known_ids, *new_ids])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            all_words = pa.concat_arrays([self._known_words, new_words])
            self._known_words, self._known_ids = all_words, ids
        return ids.take(cache_indices)

    def _encode(self, words: Iterable[bytes]) -> pa.Array:
        pre_tokens, word_ends = [], [0]
        for word in words:
            pre_tokens += self._matches(word)
            word_ends.append(len(pre_tokens))
        chunks = [
            SEPARATOR.join(pre_tokens[start : start + _PRE_TOKENS_PER_CALL]) + SEPARATOR
            for start in range(0, len(pre_tokens), _PRE_TOKENS_PER_CALL)
        ]
        ids = np.fromiter(chain.from_iterable(self._merge(chunks)), "<u4")
        separator_indices = np.flatnonzero(ids == self._separator_id)
        offsets = lengths_to_offsets(np.diff(separator_indices, prepend=-1) - 1)
        return to_binary_array(np.delete(ids, separator_indices), offsets[word_ends])

    def _matches(self, word: bytes) -> list[bytes]:
        text = word.decode()
        if self._by_word and text.removeprefix(" ").isalpha():
            return [word]
        return [match.encode() for match, _ in self._splitter.pre_tokenize_str(text)]


@dataclass(frozen=True)
class JsonTokenizer:
    """A JSON definition for the ``tokenizers`` library, read once and sent to the tasks.

    Applies no truncation or padding and adds no tokens. Special tokens in the input are plain text.
    """

    definition: str

    @classmethod
    def load(cls, path: str) -> JsonTokenizer:
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())

    @property
    def is_gpt2_like(self) -> bool:
        """Whether the tokenizer only applies GPT-2 pre-tokenization and byte-level BPE."""
        config = json.loads(self.definition)
        model = config["model"]
        separator = SEPARATOR.decode("latin-1")
        pre_tokenizer = {"use_regex": True} | (config.get("pre_tokenizer") or {})
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        unsupported_options = [
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        ]
        return (
            not config.get("normalizer")
            and expected.items() <= pre_tokenizer.items()
            and all(token["special"] for token in config.get("added_tokens", []))
            and model.get("type") == "BPE"
            and not any(map(model.get, unsupported_options))
            and [token for token in model["vocab"] if separator in token] == [separator]
        )

    def encoder(self) -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.is_gpt2_like:
            return partial(_encode_full_texts, tokenizer)
        tokenizer.pre_tokenizer = None
        # Words are already deduplicated, and the model's cache would outlive the task in a reused worker.
        tokenizer.model._resize_cache(0)
        return PreTokenEncoder(GPT2_PATTERN, partial(_merge_bytes, tokenizer))


def _encode_to_id_lists(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return [encode([text])[0].ids for text in texts]


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    id_lists = _encode_to_id_lists(tokenizer, texts.to_pylist())
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_offsets(
        list(map(len, id_lists))
    )


def _merge_bytes(tokenizer: Tokenizer, runs: list[bytes]) -> list[list[int]]:
    return _encode_to_id_lists(
        tokenizer, [run.decode("latin-1").translate(_BYTE_TO_UNICODE) for run in runs]
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where a GPT-2 pattern match starts, regardless of surrounding context.

    Boundaries fall between an ASCII letter and a following ASCII non-letter, and before a space
    that is followed by non-whitespace in the same text.
    """
    is_letter = lower_ascii(data) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_indices] = ~_WHITESPACE_LEAD_BYTE_MASK[data[space_indices + 1]]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
