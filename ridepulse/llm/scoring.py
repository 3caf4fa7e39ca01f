"""Language-model scores of texts from word n-gram counts in a log-frequency Bloom filter.

Spark counts all sequences of one and two words in the training texts.  Their
quantised counts go into a Bloom filter, which every task gets.  Where the filter
would be too large for that, it has the more frequent sequences, and the texts'
other sequences are looked up in the table of counts by a shuffle.  The model is a
bigram model with Dirichlet smoothing: the count of a word after its predecessor
is mixed with the word's own share, so every word has a probability above 0.

Sequences are dealt out by their hashes into parts.  A row of a table holds many
sequences of one part, as most of them are rare and would each cost a row.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.count_filter import BITS_PER_PAIR, CountFilter, Remembering, build_dealt, slice_of
from ridepulse.llm.frames import map_texts, shuffles_freed, stored, table
from ridepulse.llm.language import held_out
from ridepulse.llm.texts import Block, blocks, mix, sums_by_text, words
from ridepulse.llm.vocabulary import folded_words, sums_over_words, word_counts

#: Ratio of neighbouring quantised counts.
LEVEL_BASE = 1.5
#: Largest filter that is broadcast.
FILTER_BYTES = 1 << 26
#: Weight of a word's own share, in occurrences of its predecessor.
PRIOR = 2000.0
#: Sequences a task gathers before it hands on their counts.
GATHERED = 1 << 21
#: Fewest parts, and the training tokens from which there are more.
LEAST_PARTS, PART_TOKENS = 1 << 10, 1 << 20

#: The least count of each level from 1 on.
_EDGES = np.ceil(LEVEL_BASE ** np.arange(65) - 1e-9)
#: The mean of the whole counts of each level; 0 for level 0.
_COUNTS = np.concatenate([[0.0], (_EDGES[:-1] + _EDGES[1:] - 1) / 2])

_END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0x9FB21C651E98DF25)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and ends of each text, and their bounds by text."""
    found = words(block, fold_case=True)
    return np.insert(found.hashes, found.bounds[1:], _END), found.bounds + np.arange(len(found.bounds))


def _before(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The value of each token's predecessor; the first of a text follows an end, as every text has one."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[bounds[:-1]] = values[bounds[1:] - 1]
    return before


def _pairs(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The key of each token with its predecessor."""
    return mix(_before(tokens, bounds) * _PAIR + tokens)


def _parts_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key."""
    return slice_of(keys, parts).astype(np.uint16 if parts <= 1 << 16 else np.int64)


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the keys by part, the parts that have any, and their bounds in that order."""
    own = _parts_of(keys, parts)
    order = np.argsort(own, kind="stable")
    own = own[order].astype(np.int64)
    starts = np.flatnonzero(np.diff(own, prepend=-1))
    return order, own[starts], np.append(starts, len(own))


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of the values between neighbouring bounds."""
    offsets = (bounds * values.strides[0]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _short(keys: np.ndarray) -> np.ndarray:
    """The low 6 bytes of each key, which tell the keys of one part from each other."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :6])


def _from_short(data: bytes) -> np.ndarray:
    keys = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    keys[:, :6] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return keys.view(np.uint64).ravel()


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Neighbouring rows with the same value in their first column."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def sequence_counts(docs: DataFrame, parts: int, text: str = "text") -> DataFrame:
    """The quantised count of every token and every pair of neighbouring tokens.

    A row for each part: its ``keys`` in rising order, their ``levels``, and how
    many keys have each level.
    """

    def rows(held):
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        order, numbers, bounds = _dealt(keys, parts)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers), _cut(keys[order], bounds), _cut(counts[order].astype(np.uint32), bounds)],
            names=["part", "keys", "counts"],
        )

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                tokens, bounds = _tokens(block)
                held += [tokens, _pairs(tokens, bounds)]
                size += 2 * len(tokens)
                if size > GATHERED:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    def add_up(batches):
        for part, found in _runs(batches):
            _, keys, counts = zip(*found, strict=True)
            keys, counts = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.uint32)
            order = np.argsort(keys)
            keys = keys[order]
            firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            levels = np.searchsorted(_EDGES, np.add.reduceat(counts[order].astype(np.int64), firsts), side="right")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int64()),
                    pa.array([keys[firsts].tobytes()], pa.binary()),
                    pa.array([levels.astype(np.uint8).tobytes()], pa.binary()),
                    pa.array([np.bincount(levels).tolist()], pa.list_(pa.int64())),
                ],
                names=["part", "keys", "levels", "sizes"],
            )

    return (
        docs.select(text)
        .mapInArrow(count, "part long, keys binary, counts binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(add_up, "part long, keys binary, levels binary, sizes array<long>")
    )


@dataclass(frozen=True)
class NgramModel:
    """Counts by n-gram; ``tokens`` in training, of which ``distinct`` different ones.

    ``frequent`` has the n-grams with a level of ``least`` or more, and ``counts``
    all of them, in ``parts`` parts.
    """

    frequent: CountFilter
    least: int
    counts: DataFrame
    parts: int
    tokens: int
    distinct: int


def fit(docs: DataFrame, tokens: int, distinct: int, text: str = "text") -> NgramModel:
    """Learn from every text, given the numbers of its tokens."""
    parts = max(LEAST_PARTS, tokens // PART_TOKENS)
    counts = stored(sequence_counts(docs, parts, text), "sequence-counts")
    sizes = counts.select(F.posexplode("sizes").alias("level", "n")).where("level > 0").groupBy("level").agg(F.sum("n").alias("n"))
    most, pairs, least = FILTER_BYTES * 8 // BITS_PER_PAIR, 0, len(_EDGES)
    for row in sorted(sizes.collect(), key=lambda row: -row["level"]):
        if pairs + row["level"] * row["n"] > most:
            break
        pairs, least = pairs + row["level"] * row["n"], row["level"]
    else:
        least = 1
    return NgramModel(build_dealt(counts, pairs, least), least, counts, parts, tokens, distinct)


def _terms(own: np.ndarray, both: np.ndarray, before: np.ndarray, vocabulary: int) -> np.ndarray:
    """The log10 probability of each token from the levels of the token, of its pair and of its predecessor."""
    own, both, before = _COUNTS[own], _COUNTS[both], _COUNTS[before]
    share = (own + 1) / (vocabulary + 1)
    # Both counts are rounded, so a pair can seem more frequent than its first token.
    return np.log10((np.minimum(both, before) + PRIOR * share) / (before + PRIOR))


def score(docs: DataFrame, model: NgramModel, name: str, text: str = "text") -> DataFrame:
    """The long column ``name`` of every row and ``score``, the log10 probability of its text.

    A null or empty text is an end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)
    vocabulary = model.tokens + model.distinct
    if model.least > 1:
        return _looked_up(docs, model, shared, name, text)

    def probability(block: Block) -> list[np.ndarray]:
        tokens, bounds = _tokens(block)
        own, both = shared.value.levels(tokens), shared.value.levels(_pairs(tokens, bounds))
        return [sums_by_text(_terms(own, both, _before(own, bounds), vocabulary), bounds)]

    return map_texts(docs, text, [name], "score double", probability)


#: Keys of a part with their levels, questions of a batch of texts to a part, and what the batch keeps for the answers.
_LOOK_UP = "part long, batch long, keys binary, levels binary"


def _look_up_rows(numbers, batch: int, keys: pa.Array, levels: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array([batch] * len(numbers), pa.int64()), keys, levels],
        names=["part", "batch", "keys", "levels"],
    )


def _questions(docs: DataFrame, model: NgramModel, shared, name: str, text: str) -> DataFrame:
    """The keys of each batch of texts that the filter lacks, by part, and a row with the rest of the batch.

    That row moves twice, so it is kept small.  It has one sum for each text over
    the tokens whose counts are all known, and levels only of the other tokens.
    The keys of a part keep their order in the texts: the part of each is then
    enough to find its answer again.
    """
    parts, vocabulary = model.parts, model.tokens + model.distinct

    def ask(batches):
        number, searched = TaskContext.get().partitionId() << 36, Remembering(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            held = [_tokens(block) for block in blocks(batch.column(1))]
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(own) for _, own in held]))])
            tokens = np.concatenate([own for own, _ in held])
            pairs = _pairs(tokens, bounds)
            own, both = np.split(searched.levels(np.concatenate([tokens, pairs])).astype(np.uint8), 2)
            levels = np.stack([own, both, _before(own, bounds)])
            terms, lacking = _terms(*levels, vocabulary), (levels == 0).any(axis=0)
            terms[lacking] = 0
            levels = levels[:, lacking]
            keys = np.stack([tokens[lacking], pairs[lacking], _before(tokens, bounds)[lacking]])[levels == 0]
            _, firsts, places = np.unique(keys, return_index=True, return_inverse=True)
            new = np.zeros(len(keys), dtype=bool)
            new[firsts] = True
            repeats, keys = firsts[places[~new]].astype(np.int32), keys[new]
            sums, sizes = sums_by_text(terms, bounds), sums_by_text(lacking, bounds)
            rest = pickle.dumps((np.asarray(batch.column(0)), sums, sizes, levels, new, repeats, _parts_of(keys, parts)))
            yield _look_up_rows([number % parts], number, pa.nulls(1, pa.binary()), pa.array([zlib.compress(rest, 1)], pa.binary()))
            if len(keys):
                order, numbers, cuts = _dealt(keys, parts)
                yield _look_up_rows(numbers, number, _cut(_short(keys[order]), cuts), pa.nulls(len(numbers), pa.binary()))
            number += 1

    return docs.select(F.col(name).cast("long"), text).mapInArrow(ask, _LOOK_UP)


def _looked_up(docs: DataFrame, model: NgramModel, shared, name: str, text: str) -> DataFrame:
    """``score`` where the filter lacks the rarer n-grams.

    Each batch of texts sends the keys that the filter lacks to their parts, where
    the table of counts answers them, and the rest of the batch to the place where
    the answers meet.
    """
    least, vocabulary = model.least, model.tokens + model.distinct

    def rarer(batches):
        for part, found in _runs(batches):
            for _, keys, levels in found:
                keys, levels = np.frombuffer(keys, dtype=np.uint64), np.frombuffer(levels, dtype=np.uint8)
                lacking = levels < least
                own = _short(keys[lacking]).tobytes()
                yield _look_up_rows([part], -1, pa.array([own], pa.binary()), pa.array([levels[lacking].tobytes()], pa.binary()))

    def answer(batches):
        for part, found in _runs(batches):
            keys, levels = np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.uint8)
            for _, batch, own, known in found:
                if batch < 0:  # the counts of the part come first
                    if own:
                        keys, levels = _from_short(own), np.frombuffer(known, dtype=np.uint8)
                        order = np.argsort(keys)
                        keys, levels = keys[order], levels[order]
                elif own is None:
                    yield _look_up_rows([-1], batch, pa.nulls(1, pa.binary()), pa.array([known], pa.binary()))
                else:
                    asked = _from_short(own)
                    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                    given = np.where(keys[at] == asked, levels[at], 0).astype(np.uint8)
                    yield _look_up_rows([part], batch, pa.nulls(1, pa.binary()), pa.array([given.tobytes()], pa.binary()))

    def finish(batches):
        for _, found in _runs(batches):
            names, sums, sizes, levels, new, repeats, dealt = pickle.loads(zlib.decompress(next(found)[1]))
            given = np.zeros(len(new), dtype=np.uint8)
            order = np.argsort(dealt, kind="stable")
            given[np.flatnonzero(new)[order]] = np.frombuffer(b"".join(own for _, own in found), dtype=np.uint8)
            given[~new] = given[repeats]
            levels[levels == 0] = given
            scores = sums + sums_by_text(_terms(*levels, vocabulary), np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(scores)], names=[name, "score"])

    return (
        model.counts.select("part", "keys", "levels")
        .mapInArrow(rarer, _LOOK_UP)
        .unionByName(_questions(docs, model, shared, name, text))
        .repartition("part")
        .sortWithinPartitions("part", "batch")
        .mapInArrow(answer, _LOOK_UP)
        .repartition("batch")
        .sortWithinPartitions("batch", "part")
        .select("batch", "levels")
        .mapInArrow(finish, f"`{name}` long, score double")
    )


def language_model_scores(docs: DataFrame, training: str, keep: list[str], text: str = "text") -> DataFrame:
    """Scores of all rows by a model of those with ``training``, and by token shares alone.

    Returns the columns ``keep``, the numbers of tokens in the text and of those
    seen in training, the number of training tokens, ``base_score``, which adds
    one to every token's count, and ``score``.
    """
    learnt = docs.where(F.col(training))
    with shuffles_freed(docs.sparkSession):
        counts = stored(
            word_counts(learnt, text, folded_words).select(
                "word", "n", F.lit(1.0).alias("known"), F.log10(F.col("n") + 1.0).alias("weight")
            ),
            "word-counts",
        )
        ends = learnt.count()
        sizes = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
        tokens, distinct = sizes["n"] + ends, sizes["distinct"] + (ends > 0)
        model = fit(learnt, tokens, distinct, text)
        # Rows alike in these columns have one text and so one score.
        named = docs.select(*keep, text, F.xxhash64(*keep, text).alias("_name"))
        # The look-ups of n-grams take most disk; stored, the scores let go of it before words are looked up.
        scored = stored(score(named, model, "_name", text).dropDuplicates(["_name"]), "text-scores")
    summed = sums_over_words(named, [*keep, "_name"], counts, ["known", "weight"], text, folded_words).join(scored, "_name")
    n_tokens = F.col("n_words") + 1
    return summed.select(
        *keep,
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("weight") + float(np.log10(ends + 1)) - n_tokens * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model learnt from six sevenths of them."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out")
    )
    docs = docs.withColumn("training", ~F.col("held_out"))
    return language_model_scores(docs, "training", ["doc_id", "held_out"])
