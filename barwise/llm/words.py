"""Split whole Arrow batches of texts into hashed words with numpy.

The operators that run Python on executors compare words, never print them,
so a 64-bit hash per word is all they need. Hashing a batch at once costs a few
nanoseconds a byte, where a Python loop over words costs a microsecond each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

U64 = np.uint64
SEGMENT = 1 << 20  # bytes hashed at once, which bounds the working memory

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table: is this byte one of ``chars``?"""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SPACE = byte_set(b" \t\n\v\f\r")
NEWLINE = byte_set(b"\n")
#: All ASCII but letters and digits; bytes of other scripts always belong to words.
NOT_ALNUM = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))

_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=U64)
_BASE = 0x9E3779B97F4A7C17


def _powers(base: int) -> np.ndarray:
    steps = np.full(SEGMENT + 1, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


class Words(NamedTuple):
    """Words of a batch in order; text i owns the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in the batch
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_ids(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def small_parts(texts: pa.Array, most: int = 4 * SEGMENT) -> Iterator[pa.Array]:
    """Consecutive parts of a batch with at most that many bytes, or a single text."""
    _, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, side="right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def in_small_parts(batch_function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Apply a function of a batch part by part, so that its arrays stay small."""
    @wraps(batch_function)
    def whole(texts: pa.Array) -> pa.Array:
        parts = [batch_function(part) for part in small_parts(texts)]
        return pa.concat_arrays(parts) if parts else batch_function(texts)
    return whole


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(at) or data is None or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a pair, in order; chaining hashes longer sequences."""
    return mix(left * U64(0x9FB21C651E98DF25) + right)


def split_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Cut the bytes of a batch (see ``text_bytes``) into words and hash each."""
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.astype(U64), np.zeros(len(at), np.int64), none, none)
    inside = ~separators[data]
    filled = at[:-1] < at[1:]
    opens, closes = np.empty_like(inside), np.empty_like(inside)
    opens[0], opens[1:] = True, ~inside[:-1]
    closes[-1], closes[:-1] = True, ~inside[1:]
    opens[at[:-1][filled]] = True
    closes[at[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(inside & opens), np.flatnonzero(inside & closes) + 1
    return Words(_hash(data, starts, ends), np.searchsorted(starts, at), starts, ends)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + SEGMENT, side="right"))
        if j <= i:  # one word longer than a segment
            out[i] = xxhash.xxh64_intdigest(data[low:ends[i]].tobytes())
            i += 1
            continue
        part = data[low:ends[j - 1]]
        sums = np.empty(len(part) + 1, U64)
        sums[0] = 0
        np.cumsum(_CODES[part] * _POWERS[:len(part)], dtype=U64, out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[b] - sums[a]) * _INVERSE[a])
        i = j
    return out


def sums_by_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text, the number of set flags among its elements ``at[i]`` to ``at[i + 1]``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[at])
