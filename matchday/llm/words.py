"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return in the text's UTF-8 form.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed at once; a longer text is still taken whole.
CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def encoded(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 form of each text; a null text counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def chunks(texts: Sequence[bytes], size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; at least one text."""
    start = total = 0
    for i, t in enumerate(texts):
        if i > start and total + len(t) > size:
            yield start, i
            start, total = i, 0
        total += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


class WordHasher:
    """Hashes words; keeps the powers that its polynomial hash needs for texts seen so far."""

    def __init__(self):
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        one = np.ones(1, np.uint64)
        self.up = np.concatenate([one, np.cumprod(np.full(size, _BASE, np.uint64))])
        self.down = np.concatenate([one, np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64))])

    def __call__(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word of the texts in order, and where each text's words begin (one entry more than texts)."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if len(data) >= len(self.up):
            self._grow(2 * len(data))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * self.up[: len(data)])])
        hashes = mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return hashes, np.searchsorted(starts, begins)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = hashes[: len(hashes) - n + 1].copy()
    for i in range(1, n):
        out = out * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i]
    return mixed(out)
