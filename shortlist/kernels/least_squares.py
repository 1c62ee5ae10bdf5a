"""One half-step of implicit-feedback ALS (Hu, Koren and Volinsky, 2008).

Given fixed factors y with Gram matrix G, the optimal factors x for a history of n interactions
with strengths r solve ``(G + sum r y y' + regularisation n I) x = sum (1 + r) y``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shortlist.kernels.arrays import batch_slices, list_offsets

VALUES_PER_BATCH = 2**15


class Solution(NamedTuple):
    """Solved factors, with the loss split into observed, unobserved and regularisation terms."""

    partners: np.ndarray
    factors: np.ndarray
    seen_loss: np.ndarray
    unseen_loss: np.ndarray
    penalty: np.ndarray


def solve_histories(
    lengths: np.ndarray,
    positions: np.ndarray,
    strengths: np.ndarray,
    fixed_factors: np.ndarray,
    gram: np.ndarray,
    regularisation: float,
) -> Solution:
    """Solve for the factors of ragged histories; ``positions`` indexes into ``fixed_factors``."""
    count, rank = len(lengths), fixed_factors.shape[1]
    eigvals, eigvecs = np.linalg.eigh(gram)
    unique_positions, positions = np.unique(positions, return_inverse=True)
    rotated = fixed_factors[unique_positions] @ eigvecs
    offsets = list_offsets(lengths)
    factors = np.zeros((count, rank))
    seen_loss = np.zeros(count)
    seen_squares = np.zeros(count)
    for length in np.unique(lengths[lengths > 0]):
        same_length_rows = np.flatnonzero(lengths == length)
        for batch in batch_slices(
            len(same_length_rows), max(1, VALUES_PER_BATCH // (length * rank))
        ):
            rows = same_length_rows[batch]
            idx = offsets[rows, None] + np.arange(length)
            y = rotated.take(positions[idx], axis=0)
            r = strengths[idx]
            factors[rows] = _solve_batch(y, r, eigvals + regularisation * length)
            predictions = (y @ factors[rows, :, None])[..., 0]
            seen_loss[rows] = ((1 + r) * (1 - predictions) ** 2).sum(axis=1)
            seen_squares[rows] = (predictions**2).sum(axis=1)
    return _build_solution(
        lengths, factors @ eigvecs.T, seen_loss, seen_squares, gram, regularisation
    )


def _solve_batch(y: np.ndarray, r: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve equal-length histories in the Gram eigenbasis, where the shared term is diagonal."""
    _, length, rank = y.shape
    if length < rank:
        # The Woodbury identity reduces the system from rank x rank to length x length.
        scaled = (y / diagonal).mT
        diag_idx = np.arange(length)
        system = y @ scaled
        system[:, diag_idx, diag_idx] += 1 / r
        return (scaled @ np.linalg.solve(system, (1 + 1 / r)[..., None]))[..., 0]
    system = y.mT @ (y * r[..., None]) + np.diag(diagonal)
    return np.linalg.solve(system, y.mT @ (1 + r)[..., None])[..., 0]


def compute_history_moments(y: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Return the unweighted and weighted second moments of ``[y, 1]``.

    The moments are additive, so they can be computed per chunk of a history and then summed.
    """
    augmented = np.column_stack([y, np.ones(len(y))])
    return np.stack(
        [augmented.T @ augmented, augmented.T @ (augmented * r[:, None])]
    ).ravel()


def build_normal_matrices(
    moments: np.ndarray, gram: np.ndarray, regularisation: float
) -> np.ndarray:
    """Build each history's normal equation matrix from its summed ``compute_history_moments``."""
    rank = len(gram)
    unweighted, weighted = moments.reshape(-1, 2, rank + 1, rank + 1).swapaxes(0, 1)
    return (
        gram
        + weighted[:, :-1, :-1]
        + regularisation * unweighted[:, -1:, -1:] * np.eye(rank)
    )


def solve_from_moments(
    moments: np.ndarray, gram: np.ndarray, regularisation: float
) -> Solution:
    """Solve for each history's factors using only its summed ``compute_history_moments``."""
    count, rank = len(moments), len(gram)
    unweighted, weighted = moments.reshape(count, 2, rank + 1, rank + 1).swapaxes(0, 1)
    combined = unweighted + weighted
    lengths = unweighted[:, -1, -1]
    factors = np.linalg.solve(
        build_normal_matrices(moments, gram, regularisation), combined[:, :-1, -1:]
    )[..., 0]
    residual_coeffs = np.column_stack([-factors, np.ones(count)])
    seen_loss = np.einsum("ni,nij,nj->n", residual_coeffs, combined, residual_coeffs)
    seen_squares = np.einsum("ni,nij,nj->n", factors, unweighted[:, :-1, :-1], factors)
    return _build_solution(
        lengths, factors, seen_loss, seen_squares, gram, regularisation
    )


def _build_solution(
    lengths: np.ndarray,
    factors: np.ndarray,
    seen_loss: np.ndarray,
    seen_squares: np.ndarray,
    gram: np.ndarray,
    regularisation: float,
) -> Solution:
    unseen_loss = np.maximum(
        ((factors @ gram) * factors).sum(axis=1) - seen_squares, 0.0
    )
    penalty = regularisation * lengths * (factors**2).sum(axis=1)
    return Solution(lengths.astype(np.int64), factors, seen_loss, unseen_loss, penalty)
