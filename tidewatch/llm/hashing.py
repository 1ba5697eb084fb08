"""Vectorised 64-bit hashes of words, runs of words and character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np

SLICE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Word to 64-bit digest; forgets everything when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


_WORDS = _WordHashes()


def to_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def word_slices(data: bytes) -> Iterator[list[bytes]]:
    """Words between ASCII white space, a bounded slice of the text at a time."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + SLICE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    parts = [np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words)) for words in word_slices(data)]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """Ascending distinct values."""
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive items.

    Runs are joined from halves of doubling length, so the cost is
    logarithmic in ``length``.
    """
    count = len(items) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, size, done, total = items, 1, 0, None
    rest = length
    while rest:
        if rest & 1:
            part = power[done:done + count]
            total = part if total is None else total * (_STEP + np.uint64(2 * size)) + part
            done += size
        rest >>= 1
        if rest:
            power = mix(power[:-size] * _STEP + power[size:])
            size *= 2
    return mix(total + np.uint64(length))


def char_ngrams(text: str, length: int, bits: int) -> Iterator[np.ndarray]:
    """Hash buckets (``2 ** bits`` of them) of all character n-grams of ``text``, in slices."""
    for start in range(0, max(len(text) - length + 1, 0), SLICE_BYTES):
        piece = text[start:start + SLICE_BYTES + length - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        count = len(points) - length + 1
        total = points[:count] + np.uint32(length)
        for offset in range(1, length):
            total = total * np.uint32(0x01000193) + points[offset:offset + count]
        total ^= total >> np.uint32(15)
        yield (total * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)
