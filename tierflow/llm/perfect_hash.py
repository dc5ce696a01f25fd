"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., 2009).

Each key is a row of two unsigned 64-bit hashes. Keys are hashed into buckets of about two, and each
bucket stores one displacement: a seed that maps its keys to free slots or, for a single-key bucket,
the bitwise complement of its slot. ``n`` keys fill exactly ``n`` slots, and a lookup takes one read.
"""

from itertools import count

import numpy as np

from tierflow.llm.batches import mix64

DISPLACEMENT_DTYPE = np.dtype("<i4")


def num_buckets(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    return (mix64(keys[:, 0]) % num_buckets(num_keys)).astype(np.int64)


def compute_slots(
    keys: np.ndarray, displacements: np.ndarray, num_keys: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's displacement. Unknown keys get another key's slot."""
    hashed_slots = (
        mix64(keys[:, 0] ^ mix64(keys[:, 1] + displacements.astype(np.uint64)))
        % num_keys
    )
    return np.where(displacements < 0, ~displacements, hashed_slots.astype(np.int64))


def find_displacements(keys: np.ndarray) -> np.ndarray:
    """Find each bucket's displacement, largest first. Same-size buckets try each seed together."""
    num_keys = len(keys)
    if len(np.unique(keys, axis=0)) < num_keys:
        raise ValueError("A perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets)[buckets]
    displacements = np.zeros(num_buckets(num_keys), DISPLACEMENT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    bucket_order = np.argsort(buckets)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        pending = bucket_order[bucket_sizes[bucket_order] == bucket_size]
        for seed in count():
            slots = compute_slots(keys[pending], np.full(len(pending), seed), num_keys)
            unique_slots = np.unique_all(slots)
            collision_free = ~occupied[slots] & (
                unique_slots.counts[unique_slots.inverse_indices] == 1
            )
            placed = np.repeat(
                collision_free.reshape(-1, bucket_size).all(axis=1), bucket_size
            )
            occupied[slots[placed]] = True
            displacements[buckets[pending[placed]]] = seed
            if placed.all():
                break
            pending = pending[~placed]
    displacements[np.sort(buckets[bucket_sizes == 1])] = ~np.flatnonzero(~occupied)
    return displacements
