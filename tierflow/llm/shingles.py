"""Hashed word shingle sets, and exclusive shingle counts that cheaply rule out near-duplicates."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tierflow.functions.sql import exprs
from tierflow.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find_words,
    to_flat_bytes,
    hash_words,
    lower_ascii,
    mix64,
    segment_ids,
    segment_positions,
    split_batches,
    run_start_mask,
)

# The two halves of a shingle set's 128-bit hash.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

_MULTIPLE_SETS = 0
_SHINGLES_PER_OWNER = 1_000_000
_MIN_OWNERS = 128


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text without words produces none.
    """
    data, offsets = to_flat_bytes(texts)
    words = find_words(data, offsets)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text's word hashes so that short texts still form a complete shingle.
    word_hashes = np.zeros(
        len(words.starts) + len(word_counts) * shingle_size, np.uint64
    )
    positions = np.arange(len(words.starts)) + segment_ids(words.bounds) * shingle_size
    word_hashes[positions] = hash_words(lower_ascii(data), words)
    window_hashes = np.zeros(len(word_hashes) - shingle_size, np.uint64)
    for i in range(shingle_size):
        window_hashes = (
            window_hashes * GOLDEN_RATIO_64 + word_hashes[i : i + len(window_hashes)]
        )

    offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    shingles = mix64(
        window_hashes[
            positions[words.bounds[segment_ids(offsets)] + segment_positions(offsets)]
        ]
    )
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    distinct_mask = run_start_mask(shingles) | run_start_mask(segment_ids(offsets))
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def to_shingle_sets(
    df: DataFrame, shingle_size: int, with_shingles: bool = False
) -> DataFrame:
    """Replace ``text`` with its set's ``DIGEST_COLUMNS``, ``size`` and optionally ``shingles``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            columns |= dict(
                zip(DIGEST_COLUMNS, _compute_digests(shingles, offsets)),
                size=np.diff(offsets),
            )
            if with_shingles:
                columns["shingles"] = to_list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(columns)

    fields = [
        df.drop("text").schema.toDDL(),
        *(f"{name} long" for name in (*DIGEST_COLUMNS, "size")),
    ]
    return df.mapInArrow(
        shingle_partition, ", ".join(fields + ["shingles array<long>"] * with_shingles)
    )


def count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``private``, a lower bound on each set's exclusive shingles, keyed by ``digest_high``.

    Shingles in a ``sample_fraction`` of the hash space are deduplicated per batch, however common
    they are, and shuffled as packed arrays to hash-range buckets (``owner``). Each bucket receives
    about a million of the ``total_shingles``. Buckets compare only 32 bits of each hash, so
    collisions can undercount exclusive shingles but never overcount them.
    """
    num_buckets = max(
        ceil(total_shingles * sample_fraction / _SHINGLES_PER_OWNER), _MIN_OWNERS
    )
    hash_limit = max(ceil(sample_fraction * 2**32), 1)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
            set_ids = np.repeat(
                _compute_digests(shingles, offsets)[0], np.diff(offsets)
            )
            sample_mask = shingles >> 32 < hash_limit
            shingles, set_ids = _map_shingles_to_sets(
                shingles[sample_mask], set_ids[sample_mask]
            )
            bucket_ids = ((shingles >> 32) * num_buckets // hash_limit).view(np.int64)
            bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
            bucket_offsets = np.append(bucket_starts, len(bucket_ids))
            yield pa.record_batch(
                {
                    "owner": bucket_ids[bucket_starts],
                    "shingles": to_binary_array(
                        shingles.astype(np.uint32), bucket_offsets
                    ),
                    "holders": to_binary_array(set_ids, bucket_offsets),
                }
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        shingles = to_flat_bytes(bucket["shingles"].combine_chunks())[0].view(np.uint32)
        set_ids = to_flat_bytes(bucket["holders"].combine_chunks())[0].view(np.int64)
        _, set_ids = _map_shingles_to_sets(shingles, set_ids)
        return pa.table(
            list(np.unique_counts(set_ids[set_ids != _MULTIPLE_SETS])),
            [DIGEST_COLUMNS[0], "private"],
        )

    bucketed_df = texts.select("text").mapInArrow(
        bucket_shingles, "owner long, shingles binary, holders binary"
    )
    partial_counts = bucketed_df.groupBy("owner").applyInArrow(
        count_exclusive, f"{DIGEST_COLUMNS[0]} long, private long"
    )
    return partial_counts.groupBy(DIGEST_COLUMNS[0]).agg(
        *exprs("sum(private) AS private")
    )


def _map_shingles_to_sets(
    shingles: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles, each with its set id or ``_MULTIPLE_SETS`` if shared."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_first = run_start_mask(shingles)
    exclusive_set_ids = set_ids[is_first]
    exclusive_set_ids[np.cumsum(is_first)[run_start_mask(set_ids) & ~is_first] - 1] = (
        _MULTIPLE_SETS
    )
    return shingles[is_first], exclusive_set_ids


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(map(xxh3_128_digest, np.split(shingles, offsets[1:-1])))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T
