"""Minimal perfect hashing of 64-bit keys by hash and displace (Belazzougui et al., 2009).

Keys are hashed into buckets of about two. Each bucket stores a pilot, chosen so that its keys map
to slots without collisions: n keys fill exactly n slots. A negative pilot directly encodes the slot
of a single-key bucket.
"""

from __future__ import annotations

import numpy as np

from shortlist.kernels.arrays import splitmix64, list_offsets

PILOT_DTYPE = np.dtype("<i4")
PART_SEED = -1
BUCKET_SEED = -2
FINGERPRINT_SEED = -3


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_partitions(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return (_hash(keys, PART_SEED) % num_partitions).astype(np.int32)


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    return (_hash(keys, BUCKET_SEED) % bucket_count(num_keys)).astype(np.int64)


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the fingerprints that slots store to reject unknown keys, which also map to a slot."""
    return _hash(keys, FINGERPRINT_SEED)


def compute_slots(
    keys: np.ndarray, pilots: np.ndarray | int, num_slots: int
) -> np.ndarray:
    """Return each key's slot, given the pilot of its bucket."""
    return np.where(
        pilots < 0, ~pilots, (_hash(keys, pilots) % num_slots).astype(np.int64)
    )


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct keys, placing large buckets first while most slots are still free."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("the keys of a perfect hash must differ")
    buckets = compute_buckets(keys, num_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    keys_by_bucket = keys[np.argsort(buckets)]
    bucket_offsets = list_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pilot = 0
        while len(pending):
            slots = compute_slots(
                keys_by_bucket[bucket_offsets[pending, None] + np.arange(bucket_size)],
                pilot,
                num_keys,
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            pilots[pending[collision_free]], occupied[slots[collision_free]] = (
                pilot,
                True,
            )
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Hash the keys with a different bijective mixing function for each seed."""
    salts = splitmix64(np.atleast_1d(seeds).astype(np.int64).view(np.uint64))
    return splitmix64(splitmix64(keys.view(np.uint64)) + salts)
