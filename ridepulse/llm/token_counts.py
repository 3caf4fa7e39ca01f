"""Token counts of whole texts without their token ids.

A text has as many tokens as its pre-tokens have together.  So every distinct
pre-token of the corpus is tokenized once, and the counts join the frequencies of
each text's pre-tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.frames import stored, table
from ridepulse.llm.pretokens import Splitter, piece_ids
from ridepulse.llm.vocabulary import sums_over_words, word_counts

TOKENIZER = "word_bpe_49k.json"
#: Tokens beyond which a text is over the limit.
LIMIT = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces_added(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[pa.RecordBatch]:
    """The batches with the number of tokens of the word in their first column.

    All tasks of a process use one tokenizer, one word at a time: the memory that a
    tokenizer takes for many words together stays taken after it has gone.
    """
    tokenized = piece_ids(tokenizer_json).tokenized
    for batch in batches:
        pieces = [float(len(tokenized(word.decode("utf-8")))) for word in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.float64())], names=["word", "n", "pieces"])


def with_pieces(counts: DataFrame, tokenizer_json: str) -> DataFrame:
    """Counts of pre-tokens with ``pieces``, the number of tokens of each."""
    return counts.mapInArrow(
        lambda batches: pieces_added(batches, tokenizer_json), "word binary, n long, pieces double"
    )


def token_counts(docs: DataFrame, tokenizer_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and its ``n_tokens``.

    The tokenizer must be one that ``Splitter`` takes.  A null or empty text has 0
    tokens; repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pretokens = Splitter(tokenizer_json)

    def split(text: str | None) -> list[bytes]:
        return [piece.encode("utf-8") for piece in pretokens(text)]

    pieces = stored(with_pieces(word_counts(docs, text, split), tokenizer_json), "pre-token-pieces")
    return sums_over_words(docs, keep, pieces, ["pieces"], text, split).select(
        *keep, F.col("pieces").cast("long").alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counts = token_counts(docs, tokenizer_file(TOKENIZER), ["doc_id", "n_bytes"])
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
