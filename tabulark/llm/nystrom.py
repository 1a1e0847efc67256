"""Nyström kernel approximation using a small set of landmarks (Williams and Seeger 2001)."""

import numpy as np

_MIN_EIGENVALUE = 1e-4


def whitening_matrix(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to features whose dot products approximate the kernel.

    The kernel must be normalised. Components with near-zero eigenvalues, caused by redundant landmarks, are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(float))
    is_significant = eigenvalues > _MIN_EIGENVALUE
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
