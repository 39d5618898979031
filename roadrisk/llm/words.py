"""Words of texts as 64-bit fingerprints, computed for whole slices at once.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return), with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_PIECE = 1 << 20  # bytes fingerprinted at once; each takes some 50 bytes of memory meanwhile


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words:
    """Fingerprints the words of a text column; keeps its power tables between calls."""

    def __init__(self) -> None:
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _tables(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._powers) < n:
            size = max(n, 2 * len(self._powers), 1 << 16)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            steps[0] = back[0] = 1
            self._powers, self._inverse = np.cumprod(steps), np.cumprod(back)
        return self._powers, self._inverse

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprints, first word of each row and the total, starts, ends, bytes)."""
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        if data is None or bounds[-1] == bounds[0]:
            none = np.zeros(0, np.int64)
            return none.astype(np.uint64), np.zeros(len(column) + 1, np.int64), none, none, np.zeros(0, np.uint8)
        text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        parts, row = [], 0
        while row < len(column):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _PIECE, side="right")) - 1)
            at = bounds[row]
            found, starts, ends = self._split(text[at : bounds[end]], bounds[row : end + 1] - at)
            parts.append((found, starts + at, ends + at))
            row = end
        found, starts, ends = map(np.concatenate, zip(*parts))
        return found, np.searchsorted(starts, bounds), starts, ends, text

    def _split(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inner = ~_SPACE[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        before = np.concatenate(([False], inner[:-1])) & ~edge[:-1]
        after = np.concatenate((inner[1:], [False])) & ~edge[1:]
        starts = np.flatnonzero(inner & ~before)
        ends = np.flatnonzero(inner & ~after) + 1
        powers, inverse = self._tables(len(text))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[text] * powers[: len(text)])))
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts, ends
