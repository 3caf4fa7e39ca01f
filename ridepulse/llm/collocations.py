"""Phrases whose words stand together more often than chance would have it.

Each task indexes its texts in shards.  The index of a shard is an FM-index over
word ids: the places of its words, sorted by what follows them, and for each row
of that order the row of the place one word further left.  A phrase is an
interval of rows.  Starting from single words, all intervals are extended by one
word to the left and then by one to the right, which gives every phrase of up to
three words with its count, without looking any phrase up.

1. The counts of the shards are summed by a hash of the phrase.
2. The shards give the words of the phrases that are frequent in all texts.
3. Frequent phrases are scored against their parts, which are frequent as well.

Shards are as large whatever the input, and counts combine before they are sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridepulse.llm.count_filter import key_filter
from ridepulse.llm.frames import stored, table
from ridepulse.llm.texts import Block, blocks, sequence_hashes, text_rows, words

#: Words of the longest phrases.
DEPTH = 3
#: Words after which a shard is full.
SHARD_WORDS = 1 << 19
#: Named phrases that a task remembers, so as not to name them again.
REMEMBERED = 1 << 21
#: Rows handed to Spark at a time.
ROWS = 1 << 17
#: Largest filter of frequent phrases.  It only saves work.
FILTER_BYTES = 1 << 25
#: Parts in which a language's best phrases are found first.
PARTS = 64
#: The language of texts that name none.
UNKNOWN = "und"

# Marks that end a piece of text count as line breaks, A-Z as a-z.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
#: What can stand between two words of a piece, or after it.
_BLANKS = np.array([0x09, 0x0A, 0x20], dtype=np.uint8)


@dataclass
class Shard:
    """Neighbouring texts as one sequence of words, with an empty place after each piece.

    ``codes`` tells words apart, those of different languages too; it is 0 at
    empty places.  ``starts`` and ``ends`` lie in ``data``, ``langs`` numbers languages.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    langs: np.ndarray
    data: bytes

    def phrases(self, at: np.ndarray, sizes: np.ndarray) -> Iterator[pa.Array]:
        """The phrases of ``sizes`` words, one or more, from the places ``at`` on, joined by spaces, ``ROWS`` at a time."""
        data = np.frombuffer(self.data, dtype=np.uint8)
        blank = np.isin(data, _BLANKS)
        # Of the white space between two words, one character stays, as a space.
        stays = ~blank
        stays[1:] |= ~blank[:-1]
        moved = np.cumsum(stays) - 1
        data = np.where(blank, np.uint8(0x20), data)[stays]
        starts, ends = moved[self.starts[at]], moved[self.ends[at + sizes - 1] - 1] + 1
        for first in range(0, len(at), ROWS):
            start, size = starts[first : first + ROWS], (ends - starts)[first : first + ROWS]
            offsets = np.concatenate([[0], np.cumsum(size)])
            places = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])]
            yield pa.Array.from_buffers(pa.string(), len(size), buffers)


def language_code(lang: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))


def _block_shard(block: Block, langs: np.ndarray, codes: np.ndarray) -> Shard:
    """One block as a shard, given the language number of each text and the code of each language."""
    data = _FOLDED[block.data]
    found = words(Block(block.first, data, block.offsets))
    text = text_rows(found.counts)
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])[found.starts]
    last = np.ones(len(text), dtype=bool)
    last[:-1] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1])
    after = np.flatnonzero(last) + 1
    own = langs[block.first :][text]
    return Shard(
        np.insert(found.hashes ^ codes[own], after, 0),
        np.insert(found.starts, after, 0),
        np.insert(found.ends, after, 0),
        np.insert(own, after, -1),
        data.tobytes(),
    )


def _joined(parts: list[Shard]) -> Shard:
    shifts = np.cumsum([0, *(len(part.data) for part in parts[:-1])])
    return Shard(
        np.concatenate([part.codes for part in parts]),
        np.concatenate([part.starts + shift for part, shift in zip(parts, shifts, strict=True)]),
        np.concatenate([part.ends + shift for part, shift in zip(parts, shifts, strict=True)]),
        np.concatenate([part.langs for part in parts]),
        b"".join(part.data for part in parts),
    )


def shards(batches, names: list[str], shard_words: int = SHARD_WORDS) -> Iterator[Shard]:
    """The texts of Arrow batches (``lang, text``) in shards; ``names`` gets the languages by number."""
    parts, size = [], 0
    numbers: dict[str, int] = {}
    for batch in batches:
        own = batch.column(0).to_pylist()
        langs = np.array([numbers.setdefault(lang, len(numbers)) for lang in own], dtype=np.int64)
        names.extend(list(numbers)[len(names) :])
        codes = np.array([language_code(lang) for lang in names], dtype=np.uint64)
        for block in blocks(batch.column(1)):
            parts.append(_block_shard(block, langs, codes))
            size += len(parts[-1].codes)
            if size > shard_words:
                yield _joined(parts)
                parts, size = [], 0
    if size:
        yield _joined(parts)


class PhraseIndex:
    """FM-index of a sequence of symbols, in which 0 stands between pieces and at the end.

    Rows are sorted as deep as phrases go, which is all that their intervals need.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        _, ids = np.unique(np.append(symbols, 0), return_inverse=True)
        ids = ids[:-1]
        self.following = [np.append(ids[k:], np.zeros(k, dtype=ids.dtype)) for k in range(DEPTH)]
        bits = int(ids.max(initial=0)).bit_length()
        if bits * DEPTH < 64:
            key = np.zeros(len(ids), dtype=np.int64)
            for symbol in self.following:
                key = key << bits | symbol
            self.order = np.argsort(key)
        else:
            self.order = np.lexsort(self.following[::-1])
        rows = np.empty_like(self.order)
        rows[self.order] = np.arange(len(ids))
        #: For each row, the row of the place one symbol further left.
        self.left = rows[self.order - 1]

    def _intervals(self, symbol: np.ndarray, within: np.ndarray) -> np.ndarray:
        """Numbers of the runs of rows alike in ``symbol`` and ``within``; -1 where either has none."""
        inside = (symbol > 0) & (within >= 0)
        first = inside.copy()
        first[1:] &= (symbol[1:] != symbol[:-1]) | (within[1:] != within[:-1])
        return np.where(inside, np.cumsum(first) - 1, -1)

    def single(self) -> np.ndarray:
        """The interval of each row's first symbol."""
        symbol = self.following[0][self.order]
        return self._intervals(symbol, np.zeros_like(symbol))

    def extend_left(self, intervals: np.ndarray) -> np.ndarray:
        """The intervals of all phrases with one more symbol before them."""
        within = np.empty_like(intervals)
        within[self.left] = intervals
        return self._intervals(self.following[0][self.order], within)

    def extend_right(self, intervals: np.ndarray, size: int) -> np.ndarray:
        """The intervals of all phrases of ``size`` symbols with one more symbol after them."""
        return self._intervals(self.following[size][self.order], intervals)

    def counts(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A place of each phrase, and how often it occurs."""
        rows = np.flatnonzero(intervals >= 0)
        own = intervals[rows]
        heads = np.flatnonzero(np.diff(own, prepend=-1))
        return self.order[rows[heads]], np.diff(np.append(heads, len(own)))


def shard_phrases(shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first places, lengths and counts of a shard's phrases of one to three words."""
    index = PhraseIndex(shard.codes)
    one = index.single()
    two = index.extend_left(one)
    found = [(size, *index.counts(own)) for size, own in enumerate([one, two, index.extend_right(two, 2)], 1)]
    return (
        np.concatenate([sequence_hashes(shard.codes, at, at + size) for size, at, _ in found]),
        np.concatenate([at for _, at, _ in found]),
        np.concatenate([np.full(len(at), size) for size, at, _ in found]),
        np.concatenate([n for _, _, n in found]),
    )


def _among(keys: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether each key is among the ``ranked`` ones, which are in rising order."""
    if not len(ranked):
        return np.zeros(len(keys), dtype=bool)
    return ranked[np.minimum(np.searchsorted(ranked, keys), len(ranked) - 1)] == keys


def _in_parts(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_arrays(columns, names=names)
    for first in range(0, rows.num_rows, ROWS):
        yield rows.slice(first, ROWS)


def frequent_phrases(texts: DataFrame, least: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases that occur ``least`` times or more in a language.

    ``texts`` has the columns ``lang`` and ``text``.  The phrase without words
    stands for the language: it occurs once for every word.
    """

    def count(batches):
        names: list[str] = []
        for shard in shards(batches, names, shard_words):
            keys, _, _, counts = shard_phrases(shard)
            own, all_words = np.unique(shard.langs[shard.langs >= 0], return_counts=True)
            codes = np.array([language_code(names[number]) for number in own], dtype=np.uint64)
            keys, counts = np.concatenate([keys, codes]), np.concatenate([counts, all_words])
            yield from _in_parts([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    # A shard has each phrase once, so nothing is left to combine before the rows are dealt out.
    counts = texts.mapInArrow(count, "key long, n long").repartition("key")
    frequent = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = stored(frequent, "frequent-phrases")
    wanted = texts.sparkSession.sparkContext.broadcast(key_filter(frequent.select("key"), FILTER_BYTES))

    def name(batches):
        names: list[str] = []
        known = np.zeros(0, dtype=np.uint64)
        for shard in shards(batches, names, shard_words):
            keys, at, sizes, _ = shard_phrases(shard)
            chosen = np.flatnonzero(wanted.value.may_have(keys))
            chosen = chosen[~_among(keys[chosen], known)]
            keys, at, sizes = keys[chosen], at[chosen], sizes[chosen]
            known = np.sort(np.concatenate([known if len(known) < REMEMBERED else known[:0], keys]))
            langs = pa.array(names, pa.string()).take(pa.array(shard.langs[at]))
            own = [names[number] for number in np.unique(shard.langs[shard.langs >= 0])]
            codes = np.array([language_code(lang) for lang in own], dtype=np.uint64)
            yield from _in_parts(
                [
                    pa.array(np.concatenate([keys, codes]).view(np.int64)),
                    pa.concat_arrays([langs, pa.array(own, pa.string())]),
                    pa.concat_arrays([*shard.phrases(at, sizes), pa.array([""] * len(own), pa.string())]),
                    pa.array(np.concatenate([sizes, np.zeros(len(own), dtype=np.int64)])),
                ],
                ["key", "lang", "phrase", "words"],
            )

    named = texts.mapInArrow(name, "key long, lang string, phrase string, words long")
    named = named.repartition("key").dropDuplicates(["key"])
    return named.join(frequent, "key").select("lang", "phrase", "words", "n")


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    least: int = 10,
    contained_percent: int = 50,
    most: int = 2000,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language, with their counts.

    ``a`` counts a phrase, ``l`` and ``r`` the parts on both sides of its weakest
    cut, ``n`` all words of the language; ``score`` is ``1000000 * a * a / (l * r)``
    without its fraction.  A phrase within a longer one that makes up
    ``contained_percent`` of its occurrences is left out.  Phrases don't reach
    across punctuation, line breaks or texts.  Null texts have no words, null
    languages count as one, ``und``; repeated rows count as often as they are there,
    and other columns are ignored.  Without frequent phrases there are no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    phrases = stored(frequent_phrases(texts, least, shard_words), "named-phrases")

    word = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1))
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut.alias("k")).select(
        "lang", "phrase", "words", "a", "k",
        F.array_join(F.slice(word, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(word, F.col("k") + 1, F.col("words").cast("int")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Products of counts can pass 64 bits, not the 38 digits of a decimal.
    a, left, right = (F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r"))
    cuts = stored(
        cuts.withColumn("up", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("down", left * right)
        .withColumn("score", F.expr("up div down")).drop("up", "down"),
        "phrase-cuts",
    )

    scored = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = cuts.where("words = 3").select(
        "lang", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"), F.col("a").alias("longer")
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a"))
    )
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.hash("phrase"), F.lit(PARTS)).alias("part"))
    # Each language's best are taken within parts first, so no task sorts all its phrases.
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
    totals = phrases.where("words = 0").select("lang", "n")
    return rows.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(table(spark, tables_dir, "documents"))
