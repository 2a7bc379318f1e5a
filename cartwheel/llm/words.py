"""Word hashes and word shingles of many texts at once, computed with numpy on their bytes.

A word is a run of ASCII letters and digits or of any non-ASCII characters, in lower case.  Hashes
depend on the words alone: not on the text around them, the machine or the process.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(base), dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_BYTES = np.arange(256)
_WORD_BYTES = ((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES < 58)) | ((_BYTES >= 97) & (_BYTES < 123)))
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def word_hashes(texts: list[str | None], longest: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All words of ``texts`` in order as 64-bit hashes, and how many words each text has.

    With ``longest``, only that many bytes from a word's start count.
    """
    encoded = [(text or "").lower().encode("utf-8", "replace") for text in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    inside = np.concatenate([[False], _WORD_BYTES[raw]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if longest:
        ends = np.minimum(ends, starts + longest)
    # A polynomial hash of every prefix; a word's is the difference of two, moved to position 0.
    prefix = np.cumsum(_BYTE_CODES[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)
    before = np.where(starts > 0, prefix[np.maximum(starts, 1) - 1], np.uint64(0))
    hashes = mix((prefix[ends - 1] - before) * _powers(_INVERSE, len(raw))[starts])
    reached = np.cumsum([len(x) + 1 for x in encoded])
    counts = np.diff(np.searchsorted(starts, reached), prepend=0)
    return hashes, counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and how many each text has.

    A text of fewer words, but at least one, has a single shingle made of all its words.
    """
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    position = np.arange(len(words)) - (ends - counts)[owner]
    shingles = np.zeros(len(words), dtype=np.uint64)
    for step, power in enumerate(_powers(int(_MULTIPLIER), width)):
        within = position + step < counts[owner]
        shingles += np.where(within, padded[step:step + len(words)], np.uint64(0)) * power
    kept = (position + width <= counts[owner]) | (position == 0)
    return mix(shingles[kept]), np.bincount(owner[kept], minlength=len(counts))
