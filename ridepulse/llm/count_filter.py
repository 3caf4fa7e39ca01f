"""Log-frequency Bloom filter: approximate counts of many keys in little memory.

A key with quantised count ``q`` is put into the filter ``q`` times, as the pairs
``(key, 1)`` to ``(key, q)``.  A look-up probes for these pairs in turn until one is
missing, so a count is never too low, and too high only with the small
probability of a false positive.  The bits of one key lie in one slice of the
filter; Spark deals the keys out by slice, and each task fills whole slices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.texts import mix

#: Bits of a slice, bits for each pair put in, and probes for each pair.
SLICE_BITS, BITS_PER_PAIR, PROBES = 1 << 20, 10, 6
#: Most keys that a task remembers, and their least level.
REMEMBERED, REMEMBERED_LEVEL = 1 << 20, 4

_LEVEL_STEP = 0xD6E8FEB86659FD93
_BITS = (1 << np.arange(8)).astype(np.uint8)
_INSIDE = np.uint32(SLICE_BITS - 1)


@dataclass(frozen=True)
class CountFilter:
    """Bits by slice, one after the other; a filter without slices holds nothing."""

    bits: np.ndarray
    slices: int

    def levels(self, keys: np.ndarray, most: int = 64) -> np.ndarray:
        """The quantised count of each key, 0 for keys that aren't there."""
        inverse = slice(None)
        if most > 1:  # frequent keys take the most probes
            keys, inverse = np.unique(keys, return_inverse=True)
        found = np.zeros(len(keys), dtype=np.int64)
        at = np.arange(len(keys)) if self.slices else np.zeros(0, dtype=np.int64)
        first = slice_of(keys[at], self.slices) * (SLICE_BITS // 8)
        for level in range(1, most + 1):
            inside, steps = _halves(_seeds(keys[at], level))
            for _ in range(PROBES):
                own = inside & _INSIDE
                there = np.flatnonzero(self.bits[first + (own >> 3)] & _BITS[own & 7])
                if len(there) < len(at):
                    at, first, inside, steps = at[there], first[there], inside[there], steps[there]
                inside = inside + steps
            if not len(at):
                break
            found[at] = level
        return found[inverse]

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key can be among those put in; always so for a filter without slices."""
        return self.levels(keys, 1) > 0 if self.slices else np.ones(len(keys), dtype=bool)


class Remembering:
    """Looks keys up in a filter and remembers those with high levels, as they take the most probes."""

    def __init__(self, searched: CountFilter) -> None:
        self.searched = searched
        self.keys, self.known = np.zeros(1, dtype=np.uint64), searched.levels(np.zeros(1, dtype=np.uint64))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """What the filter says of each key."""
        keys, inverse = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found, new = self.known[at], self.keys[at] != keys
        found[new] = self.searched.levels(keys[new])
        new &= found >= REMEMBERED_LEVEL
        if len(self.keys) + np.count_nonzero(new) <= REMEMBERED:
            held = np.concatenate([self.keys, keys[new]])
            order = np.argsort(held, kind="stable")
            self.keys, self.known = held[order], np.concatenate([self.known, found[new]])[order]
        return found[inverse]


def slice_of(keys: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each key; with another number of slices, the keys keep their order by slice."""
    # Mixed first, as callers may choose keys for their small values.
    return ((mix(keys) >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)


def _seeds(keys: np.ndarray, level: int) -> np.ndarray:
    """What the probes for the pairs ``(key, level)`` start from."""
    return mix(keys + np.uint64(level * _LEVEL_STEP % (1 << 64)))


def _halves(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the probes of each seed start, and the steps between them; 32 bits are enough within a slice."""
    return seeds.astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _inside(seeds: np.ndarray, probe: int) -> np.ndarray:
    """The bit within its slice that a probe looks at."""
    first, steps = _halves(seeds)
    return ((first + np.uint32(probe) * steps) & _INSIDE).astype(np.int64)


def build(keys: DataFrame, pairs: int) -> CountFilter:
    """A filter of the rows ``key`` (long) and ``level`` (int), whose levels sum to ``pairs``.

    The bits come to the driver; callers bound ``pairs``, and so their size.
    """
    if not pairs:
        return CountFilter(np.zeros(0, dtype=np.uint8), 0)
    slices = -(-pairs * BITS_PER_PAIR // SLICE_BITS)

    def place(batches):
        for batch in batches:
            own = np.asarray(batch.column(0)).view(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slice_of(own, slices)), *batch.columns], names=["slice", "key", "level"]
            )

    def fill(batches):
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            own, keys = np.asarray(batch.column(0)), np.asarray(batch.column(1)).view(np.uint64)
            levels = np.asarray(batch.column(2))
            for number in np.unique(own):
                bits.setdefault(number, np.zeros(SLICE_BITS // 8, dtype=np.uint8))
            for level in range(1, int(levels.max(initial=0)) + 1):
                high = levels >= level
                seeds, numbers = _seeds(keys[high], level), own[high]
                places = np.stack([_inside(seeds, probe) for probe in range(PROBES)], axis=1)
                for number in np.unique(numbers):
                    chosen = places[numbers == number].ravel()
                    np.bitwise_or.at(bits[number], chosen >> 3, (1 << (chosen & 7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(bits), pa.int64()), pa.array([own.tobytes() for own in bits.values()], pa.binary())],
            names=["slice", "bits"],
        )

    filled = (
        keys.select("key", "level")
        .mapInArrow(place, "slice long, key long, level int")
        .repartition("slice")
        .mapInArrow(fill, "slice long, bits binary")
        .collect()
    )
    bits = np.zeros((slices, SLICE_BITS // 8), dtype=np.uint8)
    for row in filled:
        bits[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return CountFilter(bits.reshape(-1), slices)


def build_dealt(parts: DataFrame, pairs: int, least: int) -> CountFilter:
    """A filter of the keys with a level of ``least`` or more, whose levels sum to ``pairs``.

    Each row of ``parts`` has ``keys`` (64-bit values one after the other) and their
    ``levels`` (a byte each), all from one slice of many.  So a row fills few slices
    of the filter, and only bits are dealt out.
    """
    if not pairs:
        return CountFilter(np.zeros(0, dtype=np.uint8), 0)
    slices = -(-pairs * BITS_PER_PAIR // SLICE_BITS)

    def fill(batches):
        for batch in batches:
            for keys, levels in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                keys, levels = np.frombuffer(keys, dtype=np.uint64), np.frombuffer(levels, dtype=np.uint8)
                keys, levels = keys[levels >= least], levels[levels >= least]
                if not len(keys):
                    continue
                own = slice_of(keys, slices)
                numbers = np.arange(own.min(), own.max() + 1)
                bits = np.zeros(len(numbers) * SLICE_BITS, dtype=bool)
                for level in range(1, int(levels.max()) + 1):
                    keys, own, levels = keys[levels >= level], own[levels >= level], levels[levels >= level]
                    seeds, first = _seeds(keys, level), (own - numbers[0]) * SLICE_BITS
                    for probe in range(PROBES):
                        bits[first + _inside(seeds, probe)] = True
                packed = np.packbits(bits, bitorder="little").reshape(len(numbers), -1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([row.tobytes() for row in packed], pa.binary())], names=["slice", "bits"]
                )

    def unite(batches):
        united: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                united.setdefault(number, np.zeros(SLICE_BITS // 8, dtype=np.uint8))
                united[number] |= np.frombuffer(bits, dtype=np.uint8)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(united), pa.int64()), pa.array([own.tobytes() for own in united.values()], pa.binary())],
            names=["slice", "bits"],
        )

    schema = "slice long, bits binary"
    filled = parts.select("keys", "levels").mapInArrow(fill, schema).repartition("slice").mapInArrow(unite, schema)
    bits = np.zeros((slices, SLICE_BITS // 8), dtype=np.uint8)
    for row in filled.collect():
        bits[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return CountFilter(bits.reshape(-1), slices)


def key_filter(keys: DataFrame, most_bytes: int) -> CountFilter:
    """A filter of the rows ``key``, a stored table; one without slices where it would be larger.

    Such a filter only saves work: without it, callers look at every key.
    """
    pairs = keys.count()
    if pairs * BITS_PER_PAIR > most_bytes * 8:
        return CountFilter(np.zeros(0, dtype=np.uint8), 0)
    return build(keys.select("key", F.lit(1).alias("level")), max(pairs, 1))
