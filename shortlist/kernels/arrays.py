"""Conversions between Arrow list columns and flat NumPy arrays, plus ragged-array indexing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_ragged(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the list lengths (0 for null) and the flattened values."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lengths, lists.flatten().to_numpy(zero_copy_only=False)


def from_ragged(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(lists), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return from_ragged(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_list(lengths: np.ndarray) -> np.ndarray:
    """Return the 0-based position within its list for each value in a ragged array."""
    return np.arange(lengths.sum()) - np.repeat(list_offsets(lengths), lengths)


def argsort_within_lists(
    lengths: np.ndarray, key: np.ndarray, tie_break: np.ndarray
) -> np.ndarray:
    """Return the indices that sort each list of a ragged array by ``key``, then ``tie_break``."""
    order = np.empty(len(key), np.int64)
    offsets = list_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]):
        idx = offsets[lengths == length, None] + np.arange(length)
        # An unstable sort is several times faster and is sufficient for lists without ties.
        sorted_idx = idx[:, :1] + np.argsort(key[idx], axis=1)
        has_ties = (np.diff(key[sorted_idx], axis=1) == 0).any(axis=1)
        tied_idx = idx[has_ties]
        sorted_idx[has_ties] = tied_idx[:, :1] + np.lexsort(
            (tie_break[tied_idx], key[tied_idx]), axis=1
        )
        order[idx] = sorted_idx
    return order


def batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to produce well-mixed unsigned 64-bit hashes."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
