"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every n-gram of one to three letters, with a word edge as a letter of its own,
falls into one of ``BUCKETS`` buckets.  Spark adds up the buckets of the labelled
texts by language; the resulting matrix of log-probabilities has a row for each
language and a fixed width, so its size doesn't depend on the corpus, and every
task scores its texts against it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.frames import map_texts, table, with_plain_names
from ridepulse.llm.texts import Block, blocks, sums_by_text, window_starts

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
#: Added to the count of every bucket.
SMOOTHING = 0.5
#: The answer for texts without a letter.
UNDETERMINED = "und"

_FACTORS = (1, 0x01000193, 0x5BD1E995)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each code point that is a letter, and 0 for the others."""
    found = np.zeros(0x110000, dtype=np.int64)
    for point in range(0x110000):
        character = chr(point)
        if character.isalpha():
            lower = character.lower()
            found[point] = ord(lower) if len(lower) == 1 else point
    return found


def _grams(block: Block) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram size, buckets and bounds by text; and the number of letters of each text."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    leads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    bounds = leads[block.offsets]
    letters = _letters()[points]
    n_letters = sums_by_text(letters > 0, bounds)
    # A run of other characters counts as one word edge.
    new = letters > 0
    new[1:] |= letters[:-1] > 0
    new[bounds[:-1][bounds[:-1] < len(letters)]] = True
    bounds = np.concatenate([[0], np.cumsum(new)])[bounds]
    letters = letters[new]
    found = []
    for size in SIZES:
        at = window_starts(bounds, size)
        code = sum(letters[at + k] * _FACTORS[k] for k in range(size)) * size
        found.append(((code ^ (code >> 15)) % BUCKETS, np.searchsorted(at, bounds)))
    return found, n_letters


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and bucket, and the logarithms of the languages' shares."""

    languages: list[str]
    grams: np.ndarray
    shares: np.ndarray


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from every row with a language; null texts add only to the language's share."""
    labelled = docs.where(F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("content")
    )

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for block in blocks(batch.column(1)):
                own = names[block.first : block.first + len(block)]
                grams, _ = _grams(block)
                for name in set(own):
                    total = sums.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                    total[BUCKETS] += (own == name).sum()
                    for buckets, bounds in grams:
                        chosen = np.repeat(own == name, np.diff(bounds))
                        total[:BUCKETS] += np.bincount(buckets[chosen], minlength=BUCKETS)
        for name, total in sums.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled), pa.string()), pa.array(filled), pa.array(total[filled])],
                names=["language", "bucket", "n"],
            )

    counts = (
        labelled.mapInArrow(count, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    languages = sorted({row.language for row in counts})
    places = {name: place for place, name in enumerate(languages)}
    sums = np.zeros((len(languages), BUCKETS + 1))
    for row in counts:
        sums[places[row.language], row.bucket] = row.n
    rows, grams = sums[:, BUCKETS], sums[:, :BUCKETS] + SMOOTHING
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
        np.log(rows / max(rows.sum(), 1)),
    )


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, ``lang_pred`` and ``score``, its probability from 0 to 1.

    A null text, one without a letter, or a model without languages gives
    ``und`` with score 0.  Repeated rows get the same answer each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(block: Block) -> list[np.ndarray]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        if not known.languages:
            return [np.full(len(block), UNDETERMINED, dtype=object), np.zeros(len(block))]
        grams, n_letters = _grams(block)
        totals = np.tile(known.shares, (len(block), 1))
        for buckets, bounds in grams:
            for place in range(len(known.languages)):
                totals[:, place] += sums_by_text(known.grams[place][buckets], bounds)
        best = totals.argmax(axis=1)
        certainty = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        best[n_letters == 0] = len(known.languages)
        return [names[best], np.where(n_letters == 0, 0.0, certainty)]

    return map_texts(docs, text, keep, "lang_pred string, score double", score)


def drop_undetermined(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` less the rows whose language can't be told, as their text is null or has no letter.

    The model is learnt from the rows with a language; without any, the letters alone decide.
    """
    rows, (own_text, own_language) = with_plain_names(docs, text, language)
    model = fit(rows, own_text, own_language)
    if model.languages:
        found = predict(rows, model, rows.columns, own_text).where(F.col("lang_pred") != UNDETERMINED)
    else:
        found = map_texts(rows, own_text, rows.columns, "letters long", lambda block: [_grams(block)[1]]).where("letters > 0")
    return found.select(*rows.columns).toDF(*docs.columns)


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row's key falls into the part that isn't learnt from; a null key doesn't."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id"), 5, 0).alias("held_out")
    )
    return predict(docs, fit(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
