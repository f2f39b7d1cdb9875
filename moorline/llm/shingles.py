"""Sets of word shingles as sorted hashes of 48 bits.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
word is hashed once for all its uses in a task; the hashes of neighbouring
words are then mixed for whole texts at a time.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Bytes that a stored shingle takes. Two different shingles of a pair of texts with
#: 1,000 each share a hash with a chance below one in 10^8.
BYTES = 6
#: Words whose hashes a task remembers at most.
REMEMBERED = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_TOP = np.uint64(64 - 8 * BYTES)


class WordHashes(dict):
    """Hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_set(text: str | None, size: int, known: WordHashes) -> tuple[int, np.ndarray]:
    """The number of distinct shingles of ``size`` words, and their hashes in order.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    if not size:
        return 0, hashes
    total = len(words) - size + 1
    mixed = np.full(total, size, dtype=np.uint64)
    for i in range(size):
        mixed ^= hashes[i:i + total]
        mixed *= _FACTOR
        mixed ^= mixed >> _SHIFT
    mixed = np.unique(mixed)  # in full, so that the number is right for very long texts too
    return len(mixed), np.unique(mixed >> _TOP)


def pack(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    full = np.zeros((len(packed) // BYTES, 8), dtype=np.uint8)
    full[:, :BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, BYTES)
    return full.view("<u8").ravel()
