"""Words of UTF-8 text columns as 64-bit hashes, found with array operations.

Texts are worked on in slices of bounded size, so memory doesn't depend on how
many rows an Arrow batch holds. Equal words get equal hashes in every task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))


def separators(spaces_only: bool) -> np.ndarray:
    """For each byte, whether it ends a word: white space, or all ASCII but letters and digits."""
    table = np.zeros(256, bool)
    if not spaces_only:
        table[:128] = [not chr(byte).isalnum() for byte in range(128)]
    table[list(SPACES)] = True
    return table


def letter_codes() -> np.ndarray:
    """A random 64-bit number for each byte; A-Z have those of a-z."""
    codes = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    return codes


_CODES = letter_codes()


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and where each row begins in them; null counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array, most_bytes: int = 1 << 21, most_rows: int = 2000):
    """Yields (first row, row after the last, bytes, row offsets) of runs of whole rows."""
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        fitting = int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1
        last = min(max(first + 1, fitting), first + most_rows, len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the number of the first word of each row (and of all words)."""
    inside = ~ends_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word, the same for upper and lower case of A-Z."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + BLOCK, "right"))
        if last <= first:
            word = data[origin:ends[first]].tobytes().lower()
            hashes[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            first += 1
            continue
        codes = _CODES[data[origin:ends[last - 1]]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _POWERS[:len(codes)])])
        begin = starts[first:last] - origin
        hashes[first:last] = (sums[ends[first:last] - origin] - sums[begin]) * _INVERSES[begin]
        first = last
    return mix(hashes)


def word_hashes(data: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of the first word of each row (and of all words)."""
    starts, ends, firsts = spans(data, offsets, ends_word)
    return hash_spans(data, starts, ends), firsts


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words; a shorter row with words has one run of them all."""
    counts = np.diff(firsts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    beyond = np.repeat(firsts[1:], runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    result = np.zeros(len(at), np.uint64)
    for step in range(size):
        word = padded[at + step]
        word[at + step >= beyond] = 0
        result = result * np.uint64(_BASE) + word
    return mix(result), begins
