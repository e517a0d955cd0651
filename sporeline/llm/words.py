"""Words of whole texts as 64-bit hashes, computed on Arrow string buffers.

A word is a maximal run of bytes that an alphabet admits.  Bytes of
multi-byte UTF-8 characters always belong to words, so splitting bytes
gives the same words as splitting characters.  A-Z count as a-z.  Hashes
depend on the letters alone and agree between processes; they can be told to
keep A-Z apart from a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _alphabet(separators: bytes) -> np.ndarray:
    admitted = np.ones(256, dtype=bool)
    admitted[list(separators)] = False
    return admitted


#: Everything but ASCII white space.
NON_SPACE = _alphabet(b" \t\n\v\f\r")
#: Digits, letters and all characters beyond ASCII.
ALPHANUMERIC = _alphabet(bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha())))

_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)


class Words(NamedTuple):
    """Hashes of all words of a slice; ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(size, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch of bounded size, each with its text bytes and offsets; NULL is an empty text."""
    texts = batch.column(column).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(low, high - low), data[offsets[low]: offsets[high]], offsets[low: high + 1] - offsets[low]
        low = high


def find_words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of consecutive texts begin and end."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = alphabet[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray, lower: bool = True) -> Words:
    """Hashes of the words of consecutive texts, in order."""
    start, end = find_words(data, offsets, alphabet)
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _EXACT)[data] * up[: len(data)], out=total[1:])
    return Words(mix((total[end] - total[start]) * down[start]), np.searchsorted(start, offsets))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and whether the run stays inside one text.

    Entry i is the run that starts at word i.
    """
    hashes, first = words
    count = max(0, len(hashes) - n + 1)
    total = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        total = mix(total * _BASE + hashes[k: k + count])
    inside = np.ones(count, dtype=bool)
    for edge in range(1, n):
        at = first[1:-1] - edge
        inside[at[(at >= 0) & (at < count)]] = False
    return total, inside


def owners(first: np.ndarray) -> np.ndarray:
    """For each word the number of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
