"""Hashes of whole arrays."""

from __future__ import annotations

import numpy as np


def mixed(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two unsigned 64-bit values at each place, which depends on their order."""
    h = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(right, np.uint64)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
