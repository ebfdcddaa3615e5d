"""Vectorised 64-bit hashes of byte ranges and of word shingles."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_tables: dict[str, np.ndarray] = {}

BLANK = np.zeros(256, bool)
BLANK[list(b" \t\n\v\f\r")] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the base and of its inverse, modulo 2**64."""
    if len(_tables.get("up", ())) <= n:
        size = max(1 << 16, 1 << (n + 1).bit_length())
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes, from which :func:`ranges` hashes any range."""
    up, _ = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums


def ranges(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)``; equal bytes give equal hashes anywhere."""
    _, down = _powers(len(sums))
    return mix((sums[ends] - sums[starts]) * down[: len(sums)][starts])


def words(text: bytes) -> np.ndarray:
    """The hash of every white-space-delimited word, in order."""
    data = np.frombuffer(text, np.uint8)
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return ranges(prefix_sums(data), edges[::2], edges[1::2])


def shingles(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text is one run, an empty one none."""
    h = words(text)
    width = min(width, len(h))
    if not width:
        return h
    total = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        total = mix(total + h[k : len(h) - width + 1 + k])
    return np.unique(total)
