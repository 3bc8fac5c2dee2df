"""Fast 64-bit hashes of words and runs of words."""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_random = np.random.default_rng(20_240_229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """BASE ** k and its inverse, modulo 2 ** 64, for k below n at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BACK)):
            steps = np.full(2 * n, base)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def run_hashes(text: str, width: int) -> np.ndarray:
    """Hashes of a text's runs of ``width`` words in order, or of all its words if fewer.

    Words are separated by ASCII white space; A-Z are lowered. The hash of a run is the
    difference of two running sums, so all are found in a few passes over the bytes.
    """
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.append(np.flatnonzero(line == 0x20), len(line))
    starts = np.append(0, ends[:-1] + 1)
    up, down = powers(len(line) + 1)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[line] * up[: len(line)]))
    last = min(width, len(words)) - 1
    starts, ends = starts[: len(starts) - last], ends[last:]
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words."""
    hashes = np.sort(run_hashes(text, width))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes
