"""Hashes of runs of words, for whole texts at a time."""

from __future__ import annotations

import numpy as np

STEP = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(5).integers(0, 2**64, 256, dtype="u8")


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate((np.ones(1, "u8"), np.full(n, base % 2**64, "u8"))))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


class PhraseHasher:
    """64-bit hashes of every run of so many words in a text.

    The hash of bytes is a polynomial in STEP, so those of all runs come from one
    running sum. Tables of powers grow with the longest text seen.
    """

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "u8")

    def phrases(self, words: list[bytes], size: int) -> np.ndarray:
        """Hashes by first word; none if there are fewer than `size` words."""
        if len(words) < size:
            return np.empty(0, "u8")
        data = np.frombuffer(b" ".join(words) + b" ", "u1")
        if len(data) >= len(self.up):
            self.up, self.down = powers(STEP, 2 * len(data)), powers(pow(STEP, -1, 2**64), 2 * len(data))
        sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(BYTE_HASHES[data] * self.up[: len(data)])))
        ends = np.flatnonzero(data == 32) + 1
        starts = np.concatenate(([0], ends[:-1]))[: len(ends) - size + 1]
        return mixed((sums[ends[size - 1 :]] - sums[starts]) * self.down[starts])


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8; none for null."""
    return (text or "").encode("utf-8", "replace").split()
