"""Word shingles of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def shingle_sequence(text: str | None, width: int) -> np.ndarray:
    """Hashes of the consecutive runs of ``width`` words (8 at most) in one text, in text order.

    Words are what lies between ASCII white space, with A-Z in lower case. A text with fewer words is
    one shingle; one without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = max(1, len(words) - width + 1)
    mixed = np.zeros(runs, dtype=np.uint64)
    for place in range(min(width, len(words))):
        mixed += codes[place : place + runs] * _FACTORS[place]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)
