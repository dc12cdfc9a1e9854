"""Compute the first principal component of small covariance matrices."""

from __future__ import annotations

import numpy as np


def first_principal_component(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit loadings and explained variance ratio for a scatter matrix or a stack of them.

    A component's sign is arbitrary, so it is chosen to make the sum of the loadings non-negative. This keeps the
    convention that higher scores are worse. The ratio is NaN when the total variance is zero.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    loadings = eigenvectors[..., -1]
    total_variance = eigenvalues.sum(axis=-1)
    explained_ratio = eigenvalues[..., -1] / np.where(
        total_variance > 0, total_variance, np.nan
    )
    return (
        np.where(loadings.sum(axis=-1, keepdims=True) < 0, -loadings, loadings),
        explained_ratio,
    )


def leave_one_out_components(
    deviations: np.ndarray, scatter: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the first principal component with each row left out in turn.

    Removing a row with deviation d subtracts n/(n-1) d d' from the scatter matrix.
    """
    return first_principal_component(
        scatter - n / (n - 1) * deviations[:, :, None] * deviations[:, None, :]
    )
