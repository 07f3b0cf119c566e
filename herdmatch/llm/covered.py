"""Token positions covered by lists of repeated runs."""

from __future__ import annotations

import numpy as np


def covered(runs, length: int, width: int) -> np.ndarray:
    """Mask of the ``length`` tokens that the windows of ``runs`` cover."""
    edges = np.zeros(length + 1, np.int64)
    if runs is not None and len(runs):
        start = np.array([r["start"] for r in runs])
        np.add.at(edges, np.minimum(start, length), 1)
        np.add.at(edges, np.minimum(start + np.array([r["windows"] for r in runs]) - 1 + width, length), -1)
    return np.cumsum(edges[:-1]) > 0
