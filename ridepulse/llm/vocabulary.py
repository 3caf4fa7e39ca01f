"""Corpus-wide word counts, and sums over the words of each text.

Words are runs of characters other than ASCII white space.  Corpora have ever
more distinct words as they grow, so values of words reach the texts in two ways:
the most frequent words, at most ``FREQUENT`` of them, are broadcast; a text's
other words are joined by shuffle.  The words that could make a join uneven are
just the ones that are broadcast.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Most words whose values are broadcast.
FREQUENT = 1 << 17
#: Distinct words a task gathers before it hands on their counts.
GATHERED = 1 << 16
#: Texts whose words a task looks up together.
TOGETHER = 256


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """The words of a text as UTF-8; ``fold_case`` takes A-Z as a-z."""
    data = (text or "").encode("utf-8", "replace")
    return (data.lower() if fold_case else data).split()


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z taken as a-z."""
    return split_words(text, fold_case=True)


def word_counts(docs: DataFrame, text: str = "text", split: Callable[[str | None], list[bytes]] = split_words) -> DataFrame:
    """``word`` (UTF-8 bytes) and ``n``, its occurrences over all texts as ``split`` finds them."""

    def rows(counts):
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    def count(batches):
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(split(value.as_py()))
                if len(counts) > GATHERED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(values: DataFrame, limit: int = FREQUENT) -> DataFrame:
    """The rows of the most frequent words: all from a power of two of ``n`` on, ``limit`` at most."""
    level = F.floor(F.log2("n"))
    sizes = values.groupBy(level.alias("level")).count().collect()
    total, least = 0, 64
    for row in sorted(sizes, key=lambda row: -row["level"]):
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return values.where(level >= least)


def sums_over_words(
    docs: DataFrame,
    keep: list[str],
    values: DataFrame,
    columns: list[str],
    text: str = "text",
    split: Callable[[str | None], list[bytes]] = split_words,
) -> DataFrame:
    """The columns ``keep`` of every row, ``n_words``, and the sum of each value over its words.

    ``values`` has ``word``, ``n`` and the double ``columns``; it should be a
    stored table.  ``split`` finds the words, none with a space.  A word that ``values`` lacks adds 0.  A text without words has sums of
    0, and repeated rows stay apart.
    """
    head = {
        bytes(row[0]): tuple(row[1:]) for row in frequent_words(values).select("word", *columns).toLocalIterator()
    }
    shared = docs.sparkSession.sparkContext.broadcast(head)
    kept = docs.select(*keep)
    sums = ", ".join(f"{name} double" for name in columns)
    schema = StructType(
        StructType.fromDDL("_row long, _word binary, _times long, n_words long, " + sums).fields
        + [StructField(field.name, field.dataType) for field in kept.schema]
    )
    width = len(columns)

    def look_up(batches):
        known = shared.value
        row = TaskContext.get().partitionId() << 36
        for batch in (whole.slice(at, TOGETHER) for whole in batches for at in range(0, whole.num_rows, TOGETHER)):
            first, totals, lengths, rare = row, [], [], []
            for value in batch.column(len(keep)):
                found = split(value.as_py())
                sums = [0.0] * width
                for word, times in Counter(found).items():
                    if (own := known.get(word)) is None:
                        rare.append((row, word, times))
                    else:
                        for k in range(width):
                            sums[k] += times * own[k]
                totals.append(sums)
                lengths.append(len(found))
                row += 1
            # No word has a space, so these keys meet no word and lie in all partitions.
            names = [b" %d" % place for place in range(first, row)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range(first, row), pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.nulls(len(names), pa.int64()),
                    pa.array(lengths, pa.int64()),
                    *(pa.array([sums[k] for sums in totals], pa.float64()) for k in range(width)),
                    *batch.columns[: len(keep)],
                ],
                names=schema.names,
            )
            if rare:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([place for place, _, _ in rare], pa.int64()),
                        pa.array([word for _, word, _ in rare], pa.binary()),
                        pa.array([times for _, _, times in rare], pa.int64()),
                        *(pa.nulls(len(rare), field.type) for field in batch_fields),
                    ],
                    names=schema.names,
                )

    batch_fields = list(to_arrow_schema(schema))[3:]
    found = docs.select(*keep, F.col(text).alias("_text")).mapInArrow(look_up, schema)
    rest = values.select(F.col("word").alias("_word"), *(F.col(name).alias(f"_{name}") for name in columns))
    return (
        found.join(rest, "_word", "left")
        .groupBy("_row")
        .agg(
            *(F.max(name).alias(name) for name in keep),
            F.max("n_words").alias("n_words"),
            *(
                F.sum(F.coalesce(F.col(name), F.col("_times") * F.col(f"_{name}"), F.lit(0.0))).alias(name)
                for name in columns
            ),
        )
        .drop("_row")
    )
