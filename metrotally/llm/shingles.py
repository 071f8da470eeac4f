"""Word and shingle hashes of Arrow text columns, computed in bulk with numpy.

Words are maximal runs of characters other than space and the control
characters U+0009 to U+000D; A-Z count as a-z unless other terms are given.  A shingle is ``width``
consecutive words; a text with fewer words is one shingle of all its words,
and a text without words (or null) has none.

A word's hash is a polynomial over its bytes modulo 2**64.  Prefix sums of
the byte terms give every word of a batch in a few array operations, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

SEPARATORS = np.array([9, 10, 11, 12, 13, 32], dtype=np.uint8)
IS_SEPARATOR = np.zeros(256, dtype=bool)
IS_SEPARATOR[SEPARATORS] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit term for each byte; the folded ones are equal for A-Z and a-z.
BYTE_TERMS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_TERMS = BYTE_TERMS.copy()
FOLDED_TERMS[ord("A"):ord("Z") + 1] = BYTE_TERMS[ord("a"):ord("z") + 1]


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``chunk_bytes``: (first row, bytes, row offsets).

    Every text is followed by a line break, so rows never share a word.  One
    text longer than ``chunk_bytes`` makes a run of its own.
    """
    texts = texts.cast(pa.large_string())
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + chunk_bytes, side="right")))
        part = texts.slice(first, last - first).to_pylist()
        raw = np.frombuffer(("\n".join(t or "" for t in part) + "\n").encode(), dtype=np.uint8)
        yield first, raw, np.concatenate([[0], np.cumsum(sizes[first:last] + 1)])
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, terms: np.ndarray = FOLDED_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk, and the row offsets into them."""
    gap = IS_SEPARATOR[raw]
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    place = powers(BASE, len(raw) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms[raw] * place[:-1], dtype=np.uint64)])
    words = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(raw) + 1)[starts])
    return words, np.searchsorted(starts, offsets)


def shingle_hashes(raw: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each row of a chunk, the sorted distinct hashes of its shingles."""
    words, rows = word_hashes(raw, offsets)
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        rolled = rolled * np.uint64(BASE) + words[k:k + n]
    rolled = mix(rolled)
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        if end - start >= width:
            yield np.unique(rolled[start:end - width + 1])
        elif end > start:
            whole = np.array([end - start], dtype=np.uint64)
            for k in range(start, end):
                whole = mix(whole * np.uint64(BASE) + words[k:k + 1])
            yield whole
        else:
            yield np.empty(0, dtype=np.uint64)


def sequence_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for the sequences of 1, 2, 4, ... up to ``longest`` words from each place, equal where the words are.

    ``words`` are small numbers.  The numbers sort as the sequences do; beyond
    the end, words count as 0.
    """
    names = [words.astype(np.int32)]
    while 2 << (len(names) - 1) <= longest:
        last, step = names[-1].astype(np.int64), 1 << (len(names) - 1)
        ahead = np.concatenate([last[step:], np.zeros(min(step, len(last)), dtype=np.int64)])
        names.append(np.unique(last * (last.max(initial=0) + 1) + ahead, return_inverse=True)[1].astype(np.int32))
    return names
