"""Word shingles of texts as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

import zlib

import numpy as np

SHINGLE_WORDS = 5
# Digits, ASCII letters and the bytes of other characters make words; the rest separates them.
_WORD_BYTES = bytes(i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, so that all its bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of each word of the lower-cased text."""
    words = text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of ``size`` consecutive words, and how often each occurs.

    A shorter text with any word is one shingle; a text without words has none.
    """
    words = word_hashes(text or "")
    size = min(size, len(words))
    if not size:
        return words, np.zeros(0, np.int64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * _ODD + words[i : len(words) - size + 1 + i]
    return np.unique(mixed(total), return_counts=True)
