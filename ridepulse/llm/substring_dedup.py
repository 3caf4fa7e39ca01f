"""Passages that occur more than once, found by seeds that are extended.

Every window of ``WINDOW`` words holds several seeds, sequences of ``SEED`` words,
and the one with the smallest hash is its anchor.  Equal windows have equal
anchors at the same place, and neighbouring windows mostly share one, so about a
tenth of all seeds are anchors.  The steps are:

1. Count the anchors of all documents; only those found again can lie in a
   repeated passage.
2. Extend each such anchor both ways to the windows that it stands for, and count
   these windows.  Those found only once are sent back to their document.
3. In each document the other extended windows are repeated ones; where they
   overlap or touch they make up the maximal repeated passages.

Counts combine within each task first, and only windows that no other row has are
joined back, so a passage that very many documents share costs no more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridepulse.llm.count_filter import CountFilter, key_filter
from ridepulse.llm.frames import stored, table, with_plain_names
from ridepulse.llm.texts import Block, Words, blocks, sequence_hashes, window_starts, words

WINDOW, SEED = 35, 18
#: Largest filter of repeated anchors.  It only saves work: where it is too small
#: for all of them, more windows are compared.
FILTER_BYTES = 1 << 26
#: Hashes a task gathers before it hands on their counts.
GATHERED = 1 << 19


def anchored_windows(found: Words, window: int = WINDOW, seed: int = SEED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start of every window, the place of its anchor, and the hashes of all seeds by place."""
    starts = window_starts(found.bounds, window)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    places = np.arange(len(found.hashes) - seed + 1)
    hashes = sequence_hashes(found.hashes, places, places + seed)
    least, reach = places, 1  # the first place with the smallest hash among ``reach`` seeds
    choices = window - seed + 1
    while reach < choices:
        step = min(reach, choices - reach)
        left, right = least[: len(least) - step], least[step:]
        least = np.where(hashes[right] < hashes[left], right, left)
        reach += step
    return starts, least[starts], hashes


def _counted(docs: DataFrame, made: str, work: Callable[[Block, np.ndarray], np.ndarray]) -> DataFrame:
    """Counts of the hashes that ``work`` finds in each block, with a row that has each one.

    ``docs`` has the columns ``row`` and ``content``.
    """

    def rows(parts):
        hashes, first, counts = np.unique(
            np.concatenate([own for own, _ in parts]), return_index=True, return_counts=True
        )
        owners = np.concatenate([own for _, own in parts])[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), pa.array(owners), pa.array(counts)], names=[made, "row", "n"]
        )

    def count(batches):
        parts, size = [], 0
        for batch in batches:
            names = np.asarray(batch.column(0))
            for block in blocks(batch.column(1)):
                hashes, texts = work(block)
                parts.append((hashes, names[block.first + texts]))
                size += len(hashes)
                if size > GATHERED:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    return docs.select("row", "content").mapInArrow(count, f"{made} long, row long, n long")


def repeated_anchors(docs: DataFrame, window: int, seed: int) -> CountFilter:
    """A filter that has every anchor found more than once, and few others."""

    def anchors(block: Block):
        _, at, hashes = anchored_windows(found := words(block), window, seed)
        at = np.unique(at)
        return hashes[at], np.searchsorted(found.bounds, at, side="right") - 1

    again = (
        _counted(docs, "anchor", anchors)
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .select(F.col("anchor").alias("key"))
    )
    return key_filter(stored(again, "repeated-anchors"), FILTER_BYTES)


def _extended(found: Words, anchors: CountFilter, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows whose anchor is in the filter; of all without a filter."""
    starts, at, hashes = anchored_windows(found, window, seed)
    if len(starts):
        own, place = np.unique(at, return_inverse=True)
        starts = starts[anchors.may_have(hashes[own])[place]]
    return starts, sequence_hashes(found.hashes, starts, starts + window)


def with_repeats(
    docs: DataFrame,
    keep: list[str],
    made: str,
    work: Callable[[bytes, np.ndarray, np.ndarray, np.ndarray], list],
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    seed: int = SEED,
) -> DataFrame:
    """The columns ``keep`` of every row and what ``work`` makes of its text and repeated words.

    ``work`` gets the text as UTF-8, the starts and ends of its words in it, and
    for each word whether a repeated window covers it.
    """
    # Rows alike in key and text share this name; all their windows are repeated anyway.
    named = docs.select(
        *keep, F.coalesce(F.col(text), F.lit("")).alias("content"), F.xxhash64(F.col(key), F.col(text)).alias("row")
    )
    spark = docs.sparkSession
    anchors = spark.sparkContext.broadcast(repeated_anchors(named, window, seed))

    def windows(block: Block):
        starts, hashes = _extended(found := words(block), anchors.value, window, seed)
        return hashes, np.searchsorted(found.bounds, starts, side="right") - 1

    single = (
        _counted(named, "window", windows)
        .groupBy("window")
        .agg(F.sum("n").alias("n"), F.min("row").alias("row"))
        .where("n = 1")
        .groupBy("row")
        .agg(F.collect_list("window").alias("single"))
    )
    schema = StructType(docs.select(*keep).schema.fields + StructType.fromDDL(made).fields)

    def finish(batches):
        types = [field.type for field in to_arrow_schema(schema)]
        for batch in batches:
            rows = []
            lists = batch.column(len(keep) + 1)
            for block in blocks(batch.column(len(keep))):
                found = words(block)
                starts, hashes = _extended(found, anchors.value, window, seed)
                own = lists.slice(block.first, len(block))
                singles = np.asarray(own.flatten()).view(np.uint64) if len(own.flatten()) else np.zeros(0, np.uint64)
                starts = starts[~np.isin(hashes, singles)]
                size = len(found.hashes) + 1
                edges = np.bincount(starts, minlength=size) - np.bincount(starts + window, minlength=size)
                covered = np.cumsum(edges[:-1]) > 0
                data = block.data.tobytes()
                for i in range(len(block)):
                    begin, end = block.offsets[i], block.offsets[i + 1]
                    chosen = slice(found.bounds[i], found.bounds[i + 1])
                    rows.append(
                        work(data[begin:end], found.starts[chosen] - begin, found.ends[chosen] - begin, covered[chosen])
                    )
            if rows:
                made_columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(keep)], *(pa.array(c, t) for c, t in zip(made_columns, types[len(keep) :]))],
                    names=schema.names,
                )

    return (
        named.join(single, "row", "left").select(*keep, "content", "single").mapInArrow(finish, schema)
    )


def _kept_digest(data: bytes, starts: np.ndarray, ends: np.ndarray, covered: np.ndarray) -> list:
    kept = b" ".join(compress(data.split(), (~covered).tolist()) if covered.any() else data.split())
    return [len(covered), int(covered.sum()), hashlib.sha256(kept).hexdigest()]


def _spans(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of covered words, and the words after them."""
    edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)


def _repeated_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, covered: np.ndarray) -> list:
    return [[{"start": int(a), "end": int(b)} for a, b in zip(*_spans(covered), strict=True)]]


def _without_repeats(data: bytes, starts: np.ndarray, ends: np.ndarray, covered: np.ndarray) -> list:
    """The text less its repeated passages, each with the white space after it."""
    parts, at = [], 0
    for first, after in zip(*_spans(covered), strict=True):
        parts.append(data[at : starts[first]])
        at = starts[after] if after < len(starts) else ends[-1]
    return [b"".join([*parts, data[at:]]).decode("utf-8")]


def repeated_passages(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``passages``, its repeated passages as word numbers.

    A passage is a run of words, each in a window that also starts elsewhere in
    the corpus, its own text included.  Texts shorter than a window have none.
    """
    return with_repeats(docs, keep, "passages array<struct<start: int, end: int>>", _repeated_spans, key, text)


def drop_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from its texts; a null text becomes empty."""
    rows, (own_key, own_text) = with_plain_names(docs, key, text)
    others = [name for name in rows.columns if name != own_text]
    cut = with_repeats(rows, others, "rest string", _without_repeats, own_key, own_text)
    return cut.select(*(F.col("rest") if name == own_text else F.col(name) for name in rows.columns)).toDF(*docs.columns)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeated passages cover, and a digest of the others."""
    return with_repeats(
        table(spark, tables_dir, "documents"),
        ["doc_id"],
        "n_words long, n_removed long, kept_sha256 string",
        _kept_digest,
    )
