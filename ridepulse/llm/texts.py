"""Words and word sequences of many texts at once, as numpy arrays.

A task gets its documents in Arrow batches.  The functions here look at the
UTF-8 bytes of a batch without making a Python object for each word: words are
runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``), each with a
64-bit hash, and any sequence of consecutive words has a rolling hash made from
those.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text looked at together; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


@lru_cache(maxsize=1)
def _power_tables() -> list[np.ndarray]:
    return [np.ones(1, dtype=np.uint64)] * 2


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, ``size`` of each."""
    tables = _power_tables()
    if len(tables[0]) < size:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(1 << int(size - 1).bit_length(), base, dtype=np.uint64)
            steps[0] = 1
            tables[k] = np.cumprod(steps)
    return tables[0][:size], tables[1][:size]


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each pair of bounds."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Block:
    """Neighbouring texts of a batch: ``first`` is the row of the first one."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all sequences of ``size`` words that lie within one text."""
        at = window_starts(self.bounds, size)
        return at, sequence_hashes(self.hashes, at, at + size)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Indices at which ``size`` consecutive elements of one group start."""
    fits = np.zeros(bounds[-1] + 1, dtype=np.int32)
    long_enough = np.diff(bounds) >= size
    np.add.at(fits, bounds[:-1][long_enough], 1)
    np.add.at(fits, bounds[1:][long_enough] - size + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of bounded size."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, len(texts))
        own = offsets[first : last + 1]
        yield Block(first, data[own[0] : own[-1]], own - own[0])
        first = last


def words(block: Block, fold_case: bool = False) -> Words:
    """The words of a block; ``fold_case`` takes A-Z as a-z."""
    inside = ~_SPACE[block.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = np.unique(block.offsets[(block.offsets > 0) & (block.offsets < len(inside))])
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[block.data]
    return Words(sequence_hashes(codes, starts, ends), np.searchsorted(starts, block.offsets), starts, ends)


def repeated(keys: np.ndarray, first: bool = True) -> np.ndarray:
    """For each key, whether it is there more than once; without ``first``, whether it came before."""
    order = np.argsort(keys, kind="quicksort" if first else "stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    if first:
        found[order[:-1][same]] = True
    return found


def text_rows(counts: np.ndarray) -> np.ndarray:
    """The text number of each element, given how many each text has."""
    return np.repeat(np.arange(len(counts)), counts)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose elements lie between neighbouring bounds."""
    totals = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=totals[1:])
    return totals[bounds[1:]] - totals[bounds[:-1]]
