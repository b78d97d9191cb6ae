"""Word and shingle hashes of whole texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240607)
# One random 64-bit code per byte value; upper-case ASCII letters share the code of their lower-case form.
_BYTE_CODES = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word; words are runs without ASCII white space, ASCII case ignored."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    offset = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    return mix(np.add.reduceat(_BYTE_CODES[data[inside]] * _POWERS[offset & 4095], first))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    A text of fewer words, but not none, counts as one shingle.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k])
    return np.unique(total)
