"""Words, shingles and their 64-bit hashes, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z.  Hashes depend on nothing but the bytes, so every worker,
run and machine agrees on them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"

_rng = np.random.Generator(np.random.PCG64(20))
_is_space = np.zeros(256, dtype=bool)
_is_space[list(SPACES)] = True
_byte_code = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_byte_code[65:91] = _byte_code[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_powers = np.ones(0, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        steps = np.full(size, _STEP, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends (n + 1 offsets)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hash_words(texts: pa.Array, is_space: np.ndarray = _is_space) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the n + 1 offsets of each text's words.

    `is_space` tells for each of the 256 bytes whether it separates words.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~is_space[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    codes = _byte_code[data[starts[0] :]] * _powers_to(int(place.max()) + 1)[place]
    codes *= inside[starts[0] :]
    return mix(np.add.reduceat(codes, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `width` words.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    words, offsets = hash_words(texts)
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width if len(runs) else 0):
        runs = mix(runs + words[k : k + len(runs)])
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            own = np.sort(runs[start : end - width + 1])
            keep = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif end > start:
            whole = np.full(1, end - start, dtype=np.uint64)
            for k in range(start, end):
                whole = mix(whole * _STEP + words[k])
            sets.append(whole)
        else:
            sets.append(words[:0])
    return sets
