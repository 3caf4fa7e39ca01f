"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; what is left has a length from 1 to
``capacity``.  Spark sorts the pieces by length and ranks those of one length.
Rounds then go through the lengths from the longest down: all pieces of a length
sweep the open gaps from the smallest that holds them, their ranks settle which
piece gets which gap, the gaps shrink, and the next length follows.  A round
handles gaps of equal size together, so the rounds see counts by length and by
gap size, of which there are at most ``capacity`` each, and never the pieces.
Each piece finds its place by its length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ridepulse.llm.frames import stored, table
from ridepulse.llm.pretokens import piece_ids
from ridepulse.llm.token_counts import TOKENIZER, tokenizer_file

CAPACITY = 4096
#: The id after each document.
END = 1
#: Parts into which the pieces of one length are dealt for ranking.
SALTS = 64
#: Texts tokenized together.
TOGETHER = 256

PLACES = "length long, first_rank long, last_rank long, each long, first_sequence long, first_offset long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, keep: list[str], text: str = "text", capacity: int = CAPACITY, end: int = END
) -> DataFrame:
    """Each text's ids and the end id, cut after every ``capacity`` ids.

    Returns the columns ``keep`` with ``piece``, ``start``, ``length`` and
    ``ids``, little-endian unsigned 32-bit numbers.  A null or empty text is the
    end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kept = docs.select(*keep)
    schema = StructType(
        kept.schema.fields + StructType.fromDDL("piece int, start long, length long, ids binary").fields
    )
    last, width = end.to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        encode = piece_ids(tokenizer_json).encode
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                rows, pieces, starts, ids = [], [], [], []
                for row, own in enumerate(map(encode, batch.column(len(keep)).to_pylist())):
                    own += last
                    for piece, start in enumerate(range(0, len(own), width)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start // 4)
                        ids.append(own[start : start + width])
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(column.take(rows) for column in batch.columns[: len(keep)]),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(one) // 4 for one in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=schema.names,
                )

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(cut, schema)


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of ``PLACES``.

    Best fit in order of falling length: the pieces of one length with ranks from
    ``first_rank`` to ``last_rank`` fill neighbouring sequences, ``each`` of them
    in one, starting at ``first_offset``.
    """
    gaps: list[int] = []  # sizes of the open gaps, rising
    open_at: dict[int, list[tuple[int, int]]] = {}  # by gap size: first sequence and number of sequences
    places, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_at:
                insort(gaps, gap)
                open_at[gap] = []
            open_at[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap], gaps[at]
            else:
                gap, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = gap // length
            used = min(number, -(-left // each))
            placed = min(left, used * each)
            places.append((length, rank, rank + placed - 1, each, first, capacity - gap))
            in_last = placed - (used - 1) * each
            leave(gap - each * length, first, used - 1)
            leave(gap - in_last * length, first + used - 1, 1)
            leave(gap, first + used, number - used)
            rank, left = rank + placed, left - placed
    return places


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, as few sequences as best fit finds.

    ``pieces`` should be a stored table with a ``length`` from 1 to ``capacity``;
    ``order`` names columns that tell its rows apart (rows alike in them are
    interchangeable).  No rows give no rows.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(SALTS)))
    sizes = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_salt").orderBy(*order)
    ranked = (
        salted.withColumn("_own", F.row_number().over(own) - 1)
        .join(firsts, ["length", "_salt"])
        .withColumn("_rank", F.col("_before") + F.col("_own"))
    )
    # At most a few rows for each length, whatever the number of pieces.
    places = pieces.sparkSession.createDataFrame(plan_places(counts, capacity), PLACES)
    within = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where(F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(within / F.col("each")))
        .withColumn("offset", F.col("first_offset") + within % F.col("each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes: one row per piece, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file(TOKENIZER), ["doc_id"])
    named = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(named, "token-pieces"), ["doc_id", "piece", "start", "ids_crc32"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
