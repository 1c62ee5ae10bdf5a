"""Counter-based random sampling. Samples depend only on a seed and a counter, so they vectorise."""

from __future__ import annotations

import numpy as np

from shortlist.kernels.arrays import splitmix64


def sample_poisson(
    means: np.ndarray, seeds: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` Poisson samples per positive integer mean by inverse CDF sampling."""
    uniforms = (
        splitmix64(seeds[:, None] + np.arange(num_samples, dtype=np.uint64)) >> 11
    ) * 2.0**-53
    samples = np.empty(uniforms.shape)
    for mean in np.unique(means).tolist():
        # Truncate the support: the tail mass beyond this distance is below double precision.
        half_width = round(9 * mean**0.5) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_pmf = np.concatenate([[0], np.cumsum(np.log(mean / support[1:]))])
        cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
        samples[means == mean] = support[
            np.searchsorted(cdf / cdf[-1], uniforms[means == mean])
        ]
    return samples
