"""Vectorised text primitives for Arrow batches: byte buffers, words, hashes of words and of word runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; the arrays of a chunk take some 50 times as much.
CHUNK_BYTES = 3 << 19
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Bytes beyond which a word is hashed by itself.
LONG_WORD = 64


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text gets a batch of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    # Workers wait for further tasks and would keep what they have freed.
    pa.default_memory_pool().release_unused()


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the offsets at which they start and end; NULL is empty."""
    column = pc.fill_null(column.cast(pa.binary()).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(is_word: np.ndarray, fold_case: bool) -> np.ndarray:
    """A random code for each byte value, 0 for those that separate words."""
    same_as = np.arange(256, dtype=np.uint64)
    if fold_case:
        same_as[ord("A") : ord("Z") + 1] += np.uint64(32)
    return np.where(is_word, mix64(same_as + np.uint64(BASE)) | np.uint64(1), np.uint64(0))


_BYTES = np.arange(256)
#: Words are what stands between spaces, tabs and line breaks, unchanged.
PLAIN = byte_codes((_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13)), fold_case=False)
#: Words are runs of letters and digits; case of A-Z and punctuation don't count. All bytes beyond ASCII are letters.
FOLDED = byte_codes(np.array([b > 127 or chr(b).isalnum() for b in range(256)]), fold_case=True)

#: Each byte with A-Z in lower case.
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(21, int(n).bit_length()))


@dataclass
class Words:
    """Words of some texts: bytes ``starts`` to ``ends``; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = FOLDED) -> Words:
    """Splits the texts into words and hashes each word."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, empty.astype(np.uint64), np.zeros(len(offsets), np.int64))
    values = codes[data]
    inside = values != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first[offsets[filled]] = inside[offsets[filled]]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data))
    values *= up[: len(data)]
    hashes = mix64(np.add.reduceat(values, starts) * down[starts]) if len(starts) else np.zeros(0, np.uint64)
    # Sums of powers can't tell some long regular words apart.
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        digest = hashlib.blake2b(codes[data[starts[i] : ends[i]]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def distinct_words(data: np.ndarray, words: Words, codes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and for each word which of them it is. Bytes are compared, not hashes.

    ``words`` are those that ``find_words`` gave for the same ``data`` and ``codes``.
    """
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    letters = data[codes[data] != 0] if len(data) else data
    array = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = array.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


def run_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every run of ``size`` words within one text: (hash, text, first word)."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = total * np.uint64(BASE) + words.hashes[j : j + n]
    text = words.text_of
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix64(total[whole]), text[whole], whole


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as Spark's signed long."""
    return x.view(np.int64)
