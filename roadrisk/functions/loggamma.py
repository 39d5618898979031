"""The logarithm of the gamma function with its derivatives, for numpy arrays.

Stirling's series is accurate to the last digits from 8 on, so smaller arguments
are moved up by the recurrence first.
"""

from __future__ import annotations

import math

import numpy as np

# Factors of 1/z, 1/z^3, 1/z^5, ... in the series of log gamma: B(2k) / (2k (2k - 1)).
_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360)


def log_gamma(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ln gamma(z), its first and its second derivative, for z > 0."""
    steps = np.asarray(z, float)[..., None] + np.arange(8)
    up = steps[..., 0] + 8
    value = (up - 0.5) * np.log(up) - up + 0.5 * math.log(2 * math.pi) - np.log(steps).sum(-1)
    first = np.log(up) - 0.5 / up - (1 / steps).sum(-1)
    second = 1 / up + 0.5 / up**2 + (1 / steps**2).sum(-1)
    for k, factor in enumerate(_SERIES):
        n = 2 * k + 1
        value = value + factor / up**n
        first = first - factor * n / up ** (n + 1)
        second = second + factor * n * (n + 1) / up ** (n + 2)
    return value, first, second
